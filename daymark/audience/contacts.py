"""Detail rows for the users-per-platform section, as a full extract and an incremental registry."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.audience.pairing import join_account_platforms, explode_platforms
from daymark.defaults import COUNTED_TYPES, PLATFORM_NAMES
from daymark.functions.contacts import SEPARATOR, contact_key, is_active
from daymark.functions.days import epoch_day
from daymark.functions.platforms import platform_name
from daymark.operators.joins import lookup_join
from daymark.sinks.results import stage
from daymark.sinks.tables import StagedPart, KeyedTable
from daymark.sources.tables import DEVICES, USERS, read_table


def build_account_contacts(
    users: DataFrame,
    devices: DataFrame,
    platform_names: Mapping[int, str] = PLATFORM_NAMES,
) -> DataFrame:
    """Return one row per active account record and non-zero device type, with its sign-in count."""
    sign_in_counts = (
        devices.where("device_type != 0")
        .groupBy(F.col("user_id").alias("uuid"), "device_type")
        .agg(F.count("*").alias("links"))
    )
    return lookup_join(users.where(is_active()), sign_in_counts, "uuid").select(
        "id",
        "device_type",
        "uuid",
        platform_name(platform_names).alias("platform"),
        F.concat_ws(SEPARATOR, "device_type", contact_key()).alias("contact_key"),
        epoch_day("created_at").alias("reg_day"),
        "links",
    )


class ContactRegistry:
    """Track each contact's first registration day per platform incrementally from new sign-ins."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        device_types: Collection[int] = COUNTED_TYPES,
    ) -> None:
        self._types = device_types
        self._table = KeyedTable(
            spark,
            folder,
            "device_type int, contact string, first_day date, first_load int",
            ["device_type", "contact"],
        )

    def read(self) -> DataFrame:
        """Return one row per platform and contact, with the number of the load that inserted it."""
        return self._table.read()

    def load(self, users: DataFrame, new_sign_ins: DataFrame, load_no: int) -> None:
        """Upsert contacts, keeping the earliest ``first_day``. This operation is idempotent."""
        self.apply(
            self.changes(
                join_account_platforms(users, new_sign_ins, self._types), load_no
            )
        )

    def changes(self, account_platforms: DataFrame, load_no: int) -> DataFrame:
        """Compute the rows to upsert from the output of ``join_account_platforms``.

        The result includes ``is_known`` and ``old_day``. The registry is scanned once and is not
        shuffled for small loads.
        """
        keys = self._table.keys
        by_contact = explode_platforms(account_platforms, self._types).groupBy(*keys)
        incoming = by_contact.agg(F.min(epoch_day("created_at")).alias("day"))
        if self._table.parts:
            incoming = stage(incoming, "first_seen")
            existing = self._table.read_matching(incoming, keys)
        else:
            # The initial load has no matches, so Spark can drop the join and read the input once.
            existing = self.read().limit(0)
        return (
            incoming.join(existing, keys, "left")
            .selectExpr(
                *keys,
                "first_load IS NOT NULL AS is_known",
                "first_day AS old_day",
                "least(first_day, day) AS first_day",
                f"coalesce(first_load, {load_no:d}) AS first_load",
            )
            .where("NOT is_known OR NOT first_day <=> old_day")
        )

    def draft(self, changes: DataFrame) -> StagedPart:
        """Stage ``changes`` in their final location so they can be read before ``apply``."""
        return self._table.draft(changes)

    def apply(self, changes: DataFrame | StagedPart) -> None:
        """Upsert ``changes`` into the registry."""
        self._table.upsert(changes)


def user_device_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each active account's platforms and contact key, showing unmapped codes as Unknown."""
    users = read_table(spark, data_dir, USERS)
    devices = read_table(spark, data_dir, DEVICES)
    return build_account_contacts(users, devices)
