"""Tests that incremental loads produce the same tables as a single full load."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from daymark.accounts.incremental import AccountIngest
from daymark.audience.contacts import ContactRegistry
from daymark.identity.cross_check import cluster_ids_sql
from daymark.identity.store import IdentityStore
from daymark.plans import loads
from daymark.reports.restatement import DailyRegistrations
from daymark.sinks.commit_log import CommitLog
from daymark.sinks.tables import AppendTable, KeyedTable
from daymark.sources.tables import DEVICES, USERS
from tests.comparison import assert_matches_sql
from tests.tables import (
    DAY,
    TODAY,
    YESTERDAY,
    at,
    counter,
    with_failing_task,
    make_df,
    make_adversarial_tables,
    sign_in,
    sorted_rows,
    user,
    write_tables,
)

MARCH_8, MARCH_9, MARCH_10 = (date(2024, 3, day) for day in (8, 9, 10))


@pytest.fixture
def deliver(spark, tmp_path_factory):
    """Return a function that runs a load job on a new batch, always into the same target table."""
    output_dir = str(tmp_path_factory.mktemp("table"))

    def run_load(job, *args, **tables):
        data_dir = write_tables(tmp_path_factory.mktemp("delivery"), **tables)
        return sorted_rows(job(spark, data_dir, output_dir, *args))

    return run_load


def stop(*_, **__):
    raise InterruptedError


def test_account_ingest_resumes_from_bookmark(deliver):
    initial_users = [user(-5), user(0)]
    new_users = [user(7, created_at=None)]
    for source_rows in (
        [],
        initial_users,
        initial_users + new_users,
        initial_users + new_users,
    ):
        target_rows = deliver(loads.load_accounts, app_users=source_rows)
    assert target_rows == [
        (*initial_users[0], 2),
        (*initial_users[1], 2),
        (*new_users[0], 3),
    ]


def test_retry_after_failed_bookmark_commit_loads_rows_exactly_once(
    spark, tmp_path, monkeypatch
):
    source_df = make_df(spark, USERS, [user(1), user(2)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        AccountIngest(spark, str(tmp_path)).run(source_df)
    ingest = AccountIngest(spark, str(tmp_path))
    assert list(tmp_path.rglob("*.parquet")) and ingest.read().isEmpty()
    ingest.run(source_df)
    assert sorted_rows(ingest.read().select("id", "run_no")) == [(1, 1), (2, 1)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_current_state_load_is_order_independent_and_idempotent(deliver, order):
    monthly_batches = [
        [counter(1, "old", "2024-01-01"), counter(2, "gone", "2024-01-01")] * 2,
        [counter(1, "newer", "2024-02-01")],
        [counter(1, None, "2024-03-01", name=None)],
    ]
    for batch_index in order:
        state = deliver(
            loads.load_current_state, meta_snapshots=monthly_batches[batch_index]
        )
    assert state == [
        (1, None, None, at("2024-01-01"), at("2024-03-01"), True),
        (2, "APP_DOWNLOADS", "gone", at("2024-01-01"), at("2024-01-01"), False),
    ]


def test_late_arriving_rows_restate_affected_days(deliver):
    first_batch = [
        user(1, "a", created_at=YESTERDAY - DAY),
        user(2, "b", created_at=YESTERDAY),
    ]
    second_batch = [
        *first_batch,
        user(3, "c", created_at=YESTERDAY),
        user(4, "a"),
        user(5, None, "BBNL"),
    ]
    deliver(loads.load_daily_registrations, app_users=first_batch)
    assert deliver(loads.load_daily_registrations, app_users=second_batch) == [
        (MARCH_8, "BSNL", 1, 1, "unchanged"),
        (MARCH_9, "BSNL", 2, 1, "restated"),
        (MARCH_10, "BSNL", 1, None, "inserted"),
    ]
    rerun_rows = deliver(loads.load_daily_registrations, app_users=second_batch)
    assert [row[-1] for row in rerun_rows] == ["unchanged"] * 3


def test_retry_completes_load_interrupted_between_table_writes(
    spark, tmp_path, monkeypatch
):
    DailyRegistrations(spark, str(tmp_path)).load(make_df(spark, USERS, [user(1, "a")]))
    late_df = make_df(spark, USERS, [user(2, "b")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        DailyRegistrations(spark, str(tmp_path)).load(late_df)
    registrations = DailyRegistrations(spark, str(tmp_path))
    assert sorted_rows(registrations.read()) == [(MARCH_10, "BSNL", 1)]
    registrations.load(late_df)
    assert sorted_rows(registrations.read()) == [(MARCH_10, "BSNL", 2)]


def test_later_load_backdates_contact_first_day(deliver):
    users = [
        user(1, "a", created_at=None),
        user(2, "b"),
        user(3, "c", created_at=TODAY - 1),
    ]
    sign_in_batches = [
        [sign_in("a")],
        [sign_in("c"), sign_in("b", 2)],
        [sign_in("b"), sign_in("a", 2)],
    ]
    for load_no, batch in enumerate(sign_in_batches, 1):
        registry_rows = deliver(
            loads.load_contacts, load_no, app_users=users, user_devices=batch
        )
    assert registry_rows == [(1, "_", MARCH_9, 1), (2, "_", MARCH_10, 2)]


def test_failed_load_leaves_contact_registry_readable(spark, tmp_path):
    users_df = make_df(spark, USERS, [user(1, "a")])
    registry = ContactRegistry(spark, str(tmp_path))
    registry.load(users_df, make_df(spark, DEVICES, [sign_in("a")]), 1)
    with pytest.raises(SparkRuntimeException):
        registry.load(
            users_df, with_failing_task(make_df(spark, DEVICES, [sign_in("a", 2)])), 2
        )
    assert sorted_rows(ContactRegistry(spark, str(tmp_path)).read()) == [
        (1, "_", MARCH_10, 1)
    ]


def test_new_account_merges_clusters_it_connects(deliver):
    # Phone numbers and email addresses are synthetic.
    existing_users = [
        user(2, mobile="+9 1"),
        user(3, "x", email="a@b.test"),
        user(4, "x"),
        user(5, "y"),
    ]
    new_users = [
        user(9, mobile="91", email=" A@B.test"),
        user(1, "y"),
        user(8, "", mobile="_"),
    ]
    deliver(loads.load_identities, app_users=existing_users)
    assert deliver(loads.load_identities, app_users=new_users) == [
        (1, None, 1),
        (3, 3, 2),
        (4, 3, 2),
        (5, 5, 1),
        (8, None, 8),
        (9, None, 2),
    ]
    assert deliver(loads.load_identities, app_users=new_users) == []


def test_incremental_identities_match_full_clustering_after_interrupted_load(
    spark, hostile_dir, tmp_path, monkeypatch
):
    rows = make_adversarial_tables(seed=1)[USERS]
    first_df, second_df, third_df = (
        make_df(spark, USERS, rows[start::3]) for start in range(3)
    )
    IdentityStore(spark, str(tmp_path)).add(first_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", stop)
        IdentityStore(spark, str(tmp_path)).add(second_df)
    store = IdentityStore(spark, str(tmp_path))
    store.add(third_df)
    store.add(second_df)
    assert_matches_sql(store.read(), f"FROM {cluster_ids_sql(USERS)}", hostile_dir)


def test_load_still_reads_source_when_target_is_inside_data_dir(spark, tmp_path):
    for user_count in (1, 2):
        data_dir = write_tables(
            tmp_path, app_users=[user(n) for n in range(user_count)]
        )
        assert (
            loads.load_accounts(spark, data_dir, f"{data_dir}/{USERS}").count()
            == user_count
        )
