"""Detect returning users counted as new by linking them to closed accounts via shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.functions.contacts import is_active
from daymark.operators.graphs import find_nearest_sources
from daymark.operators.joins import lookup_join, drop_singleton_keys
from daymark.sources.tables import DEVICES, USERS, read_table


def compute_distance_to_closed(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Find each account's nearest closed account and the distance in shared-device ``hops``.

    Accounts with no path to a closed account are omitted. Nearly all devices have a single user
    and cannot link accounts, so they are filtered out before the search.
    """
    device_links = (
        devices.where("user_id IS NOT NULL AND device_id != ''")
        .selectExpr("user_id AS node", "device_id AS key")
        .distinct()
    )
    is_closed = F.bool_or(~is_active()).alias("closed")
    accounts = users.groupBy(F.col("uuid").alias("node")).agg(is_closed)
    memberships = lookup_join(
        drop_singleton_keys(device_links, "key"), accounts, "node"
    ).selectExpr("node", "key", "CASE WHEN closed THEN node END AS source")
    closed_accounts = users.where(~is_active()).select("uuid").dropna().distinct()
    return closed_accounts.selectExpr(
        "uuid", "0 AS hops", "uuid AS nearest_closed"
    ).union(find_nearest_sources(memberships))


def closed_account_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance to the nearest closed account via shared devices."""
    users = read_table(spark, data_dir, USERS, ["uuid", "status"])
    return compute_distance_to_closed(users, read_table(spark, data_dir, DEVICES))
