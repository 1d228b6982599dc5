"""Account activation, platform adoption paths and top accounts by device count."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import matches_providers, read_registrations
from daymark.defaults import COUNTED_TYPES, PROVIDERS
from daymark.functions.days import SECONDS_PER_DAY, epoch_day, is_valid_time
from daymark.functions.platforms import is_counted
from daymark.sources.tables import DEVICES, read_table


def get_first_sign_ins(devices: DataFrame) -> DataFrame:
    """Return the earliest valid sign-in timestamp per ``uuid`` as ``first_linked_at``."""
    return (
        devices.where(is_valid_time("linked_at"))
        .groupBy(F.col("user_id").alias("uuid"))
        .agg(F.min("linked_at").alias("first_linked_at"))
    )


def compute_activation_by_cohort(
    users: DataFrame,
    devices: DataFrame,
    providers: Sequence[str] = PROVIDERS,
    window_days: Sequence[int] = (1, 7, 28),
    device_types: Collection[int] = COUNTED_TYPES,
) -> DataFrame:
    """Count accounts that sign in within n days or at all, per provider and registration week."""
    accounts = (
        users.where(matches_providers(providers) & is_valid_time("created_at"))
        .where("uuid IS NOT NULL")
        .groupBy("uuid", "reg_platform")
        .agg(F.min("created_at").alias("start"))
    )
    activation_aggs = (
        F.expr(
            f"count_if(first_linked_at - start <= {days * SECONDS_PER_DAY}) AS within_{days}d"
        )
        for days in window_days
    )
    return (
        accounts.join(
            get_first_sign_ins(devices.where(is_counted(device_types))), "uuid", "left"
        )
        .groupBy(
            "reg_platform", F.trunc(epoch_day("start"), "week").alias("cohort_week")
        )
        .agg(
            F.expr("count(*) AS accounts"),
            *activation_aggs,
            F.expr("count(first_linked_at) AS activated"),
        )
    )


def compute_adoption_paths(
    devices: DataFrame, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Compute the account count and mean time gap for each pair of consecutively adopted platforms.

    A single aggregation finds each account's first sign-in on every platform. These few values are
    sorted in an array, which avoids a window or a second shuffle by account.
    """
    adoption_structs = ", ".join(
        f"struct(min(linked_at) FILTER (WHERE device_type = {code:d}) AS at, {code:d} AS type)"
        for code in sorted(set(device_types))
    )
    return (
        devices.where(is_counted(device_types) & is_valid_time("linked_at"))
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr(
                f"sort_array(filter(array({adoption_structs}), a -> a.at IS NOT NULL)) AS path"
            )
        )
        .selectExpr(
            "path", "posexplode_outer(slice(path, 2, size(path))) AS (step, next)"
        )
        .groupBy(F.expr("path[step].type AS from_type"), F.expr("next.type AS to_type"))
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("count_if(step = 0) AS first_steps"),
            F.expr("avg(next.at - path[step].at) AS mean_gap_seconds"),
        )
        .where("to_type IS NOT NULL")
    )


def rank_accounts_by_device_count(
    devices: DataFrame, places: int = 10, device_types: Collection[int] = COUNTED_TYPES
) -> DataFrame:
    """Return the top accounts per platform by distinct device count, breaking ties by user id.

    Spark pushes the limit on ``place`` into each task before the window's shuffle.
    """
    rank_window = Window.partitionBy("device_type").orderBy(
        F.desc("devices"), "user_id"
    )
    return (
        devices.where(is_counted(device_types))
        .where("user_id IS NOT NULL AND device_id != ''")
        .groupBy("device_type", "user_id")
        .agg(
            F.expr("count(DISTINCT device_id) AS devices"), F.expr("count(*) AS links")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("device_type", "place", "user_id", "devices", "links")
    )


def cohort_activation(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Report activation (first device sign-in) for weekly cohorts of provisioned accounts."""
    users = read_registrations(spark, data_dir)
    return compute_activation_by_cohort(
        users, read_table(spark, data_dir, DEVICES), providers
    )


def platform_adoption_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the order in which accounts adopt platforms and the time between adoptions."""
    return compute_adoption_paths(read_table(spark, data_dir, DEVICES))


def top_accounts_by_devices(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Find the accounts with the most devices per platform: guest, demo and shared accounts."""
    return rank_accounts_by_device_count(read_table(spark, data_dir, DEVICES), places)
