"""Incremental load jobs that merge one batch into a target table.

``data_dir`` holds the input batch and ``output`` the target table, which the first load creates.
Every load is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from daymark.accounts.incremental import AccountIngest
from daymark.audience.contacts import ContactRegistry
from daymark.audience.pairing import read_audience
from daymark.identity.store import IdentityStore, get_cluster_changes
from daymark.reports.restatement import DailyRegistrations, classify_restatements
from daymark.snapshots.current import CurrentState
from daymark.sources import files
from daymark.sources.tables import SNAPSHOTS, USERS, read_table


def load_accounts(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Ingest accounts above the stored high-water mark and return all accounts ingested so far.

    If ``output`` is the accounts table in ``data_dir`` itself, the source is the plain file next to
    that table.
    """
    is_in_place = files.qualify_path(spark, output) == files.qualify_path(
        spark, f"{data_dir}/{USERS}"
    )
    target = AccountIngest(spark, output)
    target.run(read_table(spark, data_dir, USERS, plain=is_in_place))
    return target.read()


def load_current_state(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Merge snapshots into the current-state table of key/value rows and return the table."""
    state = CurrentState(spark, output)
    state.load(read_table(spark, data_dir, SNAPSHOTS))
    return state.read()


def load_daily_registrations(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Merge accounts into the daily registration counts and report which counts were restated."""
    registrations = DailyRegistrations(spark, output)
    previous_df = registrations.read()
    registrations.load(read_table(spark, data_dir, USERS))
    return classify_restatements(previous_df, registrations.read())


def load_contacts(
    spark: SparkSession, data_dir: str, output: str, load_no: int
) -> DataFrame:
    """Join new sign-ins to all accounts and merge them into the per-platform contact registry."""
    registry = ContactRegistry(spark, output)
    registry.load(*read_audience(spark, data_dir), load_no)
    return registry.read()


def load_identities(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Add accounts to the stored identity clusters and return the new or reassigned rows."""
    store = IdentityStore(spark, output)
    previous_df = store.read()
    store.add(read_table(spark, data_dir, USERS))
    return get_cluster_changes(previous_df, store.read())
