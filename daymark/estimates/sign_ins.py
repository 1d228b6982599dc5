"""Sketch-based sign-in statistics: time to first sign-in and heavy-hitter accounts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.accounts.registrations import matches_providers, read_registrations
from daymark.audience.adoption import get_first_sign_ins
from daymark.functions.days import is_valid_time
from daymark.operators.joins import lookup_join
from daymark.sources.tables import DEVICES, read_table

PERCENTILES = (50, 90, 99)
# Each percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the channel's row count.
PERCENTILE_ACCURACY = 2000

# Number of intermediate groups for merging per-task sketches, so no single task merges them all.
MERGE_GROUPS = 128


def estimate_activation_quantiles(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from registration to first sign-in, per channel."""
    registrations = users.where(matches_providers(None) & is_valid_time("created_at"))
    delay = F.expr("first_linked_at - created_at")
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        lookup_join(registrations, get_first_sign_ins(devices), "uuid")
        .groupBy("reg_platform")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "reg_platform",
            "row_count",
            *(f"quantiles[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)),
        )
    )


def find_heavy_hitters(devices: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every account with at least ``share`` of all sign-ins, and none below ``share / 2``.

    Frequent-items sketches are built in a single pass without shuffling input rows. A sketch that
    tracks and reports m items has an error of at most 4 / m of its row count. With m = 20 / share,
    that is ``share / 5``, so a threshold of ``0.75 * share`` separates the two cases. The
    unpartitioned window processes only m rows per merge group.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and not above 1")
    max_items = math.ceil(20 / share)
    total_count_sql = "struct(string(NULL) AS item, count(*) AS count)"
    counts_sql = f"array_append(approx_top_k(user_id, {max_items}, {max_items}), {total_count_sql})"
    return (
        devices.where("user_id IS NOT NULL")
        .select("user_id", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(F.expr(counts_sql).alias("counts"))
        .selectExpr("inline(counts)")
        .groupBy(F.col("item").alias("user_id"))
        .agg(F.sum("count").alias("rows_estimate"))
        .withColumn(
            "total_rows", F.expr("max(if(user_id IS NULL, rows_estimate, 0)) OVER ()")
        )
        .where(f"user_id IS NOT NULL AND rows_estimate >= total_rows * {0.75 * share}")
    )


def approx_activation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time to first sign-in, per sign-up channel."""
    users = read_registrations(spark, data_dir)
    return estimate_activation_quantiles(users, read_table(spark, data_dir, DEVICES))


def approx_heavy_accounts(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter accounts with a large share of all device rows."""
    return find_heavy_hitters(read_table(spark, data_dir, DEVICES, ["user_id"]), share)
