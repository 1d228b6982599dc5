"""Estimate distinct user and account counts by shuffling sketches instead of user rows."""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import read_registrations, select_registrations
from daymark.audience.pairing import (
    join_account_platforms,
    explode_platforms,
    explode_platforms_with_overall,
    read_audience,
)
from daymark.defaults import (
    ALL_TYPES,
    COUNTED_TYPES,
    PROVIDERS,
    REPORT_DATE,
    SERVICE_START,
)
from daymark.functions.days import epoch_day
from daymark.operators.series import daily_window, fill_missing_days
from daymark.sinks.results import save
from daymark.sinks.tables import AppendTable
from daymark.sinks.workspace import new_work_folder

# Sketches use 2**14 slots, giving a standard error below 1%. That takes 8 KB for HyperLogLog and
# 128 KB for Theta sketches, which also support intersection.
LG_SLOTS = 14


def estimate_platform_users(
    users: DataFrame,
    devices: DataFrame,
    as_of: date,
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Estimate distinct contacts before ``as_of`` and in total, per device type and overall."""
    accounts = join_account_platforms(users, devices, device_types).withColumn(
        "earlier_contact", F.when(epoch_day("created_at") < as_of, F.col("contact"))
    )
    empty_total_row = users.sparkSession.sql(f"SELECT {ALL_TYPES} AS device_type")
    return (
        explode_platforms_with_overall(accounts, device_types)
        .unionByName(empty_total_row, allowMissingColumns=True)
        .groupBy("device_type")
        .agg(
            _estimate_cardinality(
                F.theta_sketch_agg("earlier_contact", LG_SLOTS)
            ).alias("yesterday_estimate"),
            _estimate_cardinality(F.theta_sketch_agg("contact", LG_SLOTS)).alias(
                "users_estimate"
            ),
        )
    )


def build_platform_sketches(
    users: DataFrame, devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Build a Theta ``sketch`` of contacts for each device type."""
    account_platforms = explode_platforms(
        join_account_platforms(users, devices, device_types), device_types
    )
    return account_platforms.groupBy("device_type").agg(
        F.theta_sketch_agg("contact", LG_SLOTS).alias("sketch")
    )


def estimate_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the contacts for each platform pair.

    Requires only the output of ``build_platform_sketches``. The unpartitioned window holds just
    one sketch per counted device type.
    """
    following_window = Window.orderBy("device_type").rowsBetween(
        1, Window.unboundedFollowing
    )
    other_platform = F.expr("struct(device_type AS type_b, sketch AS sketch_b)")
    union_size = _estimate_cardinality(F.theta_union("sketch", "sketch_b", LG_SLOTS))
    intersection_size = _estimate_cardinality(
        F.theta_intersection("sketch", "sketch_b")
    )
    return (
        sketches.withColumn(
            "partners", F.collect_list(other_platform).over(following_window)
        )
        .selectExpr("device_type AS type_a", "sketch", "inline(partners)")
        .select(
            "type_a",
            "type_b",
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )
    )


def build_daily_sketches(
    users: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of accounts per provider and (nullable) ``day``."""
    # Sketches ignore empty strings, so add a suffix to count an empty uuid as an account.
    account_key = F.expr("concat(uuid, '.')")
    return (
        select_registrations(users, providers)
        .groupBy("reg_platform", "day")
        .agg(F.hll_sketch_agg(account_key, LG_SLOTS).alias("sketch"))
    )


def estimate_registrations(
    sketches: DataFrame, first: date, last: date, trailing_days: int = 28
) -> DataFrame:
    """Estimate cumulative and trailing account counts per date and provider.

    Expects the output of ``build_daily_sketches``.
    """
    # Merge all sketches older than the first date's trailing window into the day before that window.
    start_date = first - timedelta(days=trailing_days)
    within_cutoff = F.col("day") <= last
    merged_sketches = sketches.groupBy(
        "reg_platform",
        F.greatest(F.when(within_cutoff, F.col("day")), F.lit(start_date)).alias("day"),
    ).agg(F.hll_union_agg(F.when(within_cutoff, F.col("sketch")), True).alias("sketch"))
    window = daily_window(["reg_platform"])
    sketch_union = F.hll_union_agg("sketch", True)
    return (
        fill_missing_days(
            merged_sketches, ["reg_platform"], start_date, last, filler=None
        )
        .withColumn(
            "sketch",
            F.expr("CASE WHEN hll_sketch_estimate(sketch) > 0 THEN sketch END"),
        )
        .select(
            F.col("day").alias("as_of"),
            "reg_platform",
            F.hll_sketch_estimate(sketch_union.over(window)).alias("until_estimate"),
            F.hll_sketch_estimate(
                sketch_union.over(window.rowsBetween(1 - trailing_days, 0))
            ).alias(f"last_{trailing_days}d_estimate"),
        )
        .where(F.col("as_of") >= first)
    )


def approx_platform_users(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the distinct active users per platform and overall."""
    return estimate_platform_users(*read_audience(spark, data_dir), as_of)


def approx_platform_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one sketch per platform and use them to estimate pairwise reach and overlap."""
    sketches = build_platform_sketches(*read_audience(spark, data_dir))
    return estimate_overlaps(
        save(sketches, output or new_work_folder(spark, "platform_sketches"))
    )


def approx_registered_until(
    spark: SparkSession,
    data_dir: str,
    first: date = SERVICE_START,
    last: date = REPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Store daily account sketches and use them to estimate cumulative and trailing counts.

    Sketches are appended to those already in the output table, so later runs only need the new
    accounts. Reprocessed accounts are not double-counted.
    """
    sketches = build_daily_sketches(read_registrations(spark, data_dir))
    folder = output or new_work_folder(spark, "registration_sketches")
    sketch_table = AppendTable(spark, folder, sketches.schema)
    sketch_table.append(sketches)
    sketch_table.compact(order=["day"])
    return estimate_registrations(sketch_table.read(), first, last)


def _estimate_cardinality(theta_sketch: Column) -> Column:
    return F.theta_sketch_estimate(theta_sketch)
