"""Detection of late-arriving and bulk-loaded registrations that distort daily growth metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.accounts.registrations import matches_providers, read_registrations
from daymark.defaults import PROVIDERS, REPORT_DATE
from daymark.functions.days import SECONDS_PER_DAY, epoch_day, is_valid_time
from daymark.sources.tables import USERS, read_table

SLOT_SECONDS = 15 * 60
# A burst slot must reach both a minimum row count and a 1/N share of its provider's daily rows.
BURST_MIN_ROWS = 5
BURST_SHARE_DENOMINATOR = 10


def compute_late_arrivals(users: DataFrame, as_of: date) -> DataFrame:
    """Compute the number of late-arriving rows and the maximum delay for each day.

    A row is late if it was inserted after a row from a later day. This is equivalent to a running
    maximum over the whole table in id order, but avoids sorting or shuffling the input rows. A day
    closes at the first id of any later day and its last row has the longest delay, so only each
    day's minimum and maximum id are needed. Valid timestamps span fewer than 25,000 days, which
    bounds the size of the windows and the broadcast.
    """
    registrations = users.select("id", epoch_day("created_at").alias("reg_day")).where(
        F.col("reg_day") <= as_of
    )
    later_days_window = Window.orderBy(F.desc("reg_day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_max_day = F.max("reg_day").over(Window.orderBy("id"))
    daily_cutoffs = (
        registrations.groupBy("reg_day")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .withColumn("closed_at", F.min("first_id").over(later_days_window))
        .selectExpr("*", "stack(2, first_id, false, last_id, true) AS (id, is_last)")
        .withColumn("max_delay_days", F.datediff(running_max_day, "reg_day"))
        .where("is_last")
        .select("reg_day", "closed_at", "max_delay_days")
    )
    return (
        registrations.join(F.broadcast(daily_cutoffs), "reg_day")
        .groupBy("reg_day")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(id > closed_at) AS late_rows"),
            F.expr("max(max_delay_days) AS max_delay_days"),
        )
    )


def detect_registration_bursts(
    users: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Group each provider's consecutive 15-minute burst slots and count their rows and accounts.

    A provider has at most ``BURST_SHARE_DENOMINATOR`` burst slots per day, over fewer than 25,000
    valid days, which bounds the size of the second window and the broadcast. Only rows within a
    burst are shuffled.
    """
    registrations = users.where(
        matches_providers(providers) & is_valid_time("created_at")
    ).selectExpr("reg_platform", "uuid", f"created_at div {SLOT_SECONDS} AS slot")
    day = F.expr(f"slot div {SECONDS_PER_DAY // SLOT_SECONDS}")
    slot_rank = F.row_number().over(Window.partitionBy("reg_platform").orderBy("slot"))
    burst_slots = (
        registrations.groupBy("reg_platform", "slot")
        .count()
        .withColumn(
            "day_rows", F.sum("count").over(Window.partitionBy("reg_platform", day))
        )
        .where(
            f"count >= {BURST_MIN_ROWS} AND count * {BURST_SHARE_DENOMINATOR} >= day_rows"
        )
        .select("reg_platform", "slot", (F.col("slot") - slot_rank).alias("burst"))
    )
    return (
        registrations.join(F.broadcast(burst_slots), ["reg_platform", "slot"])
        .groupBy("reg_platform", "burst")
        .agg(
            F.expr(f"timestamp_seconds(min(slot) * {SLOT_SECONDS}) AS burst_start"),
            F.expr(f"timestamp_seconds((max(slot) + 1) * {SLOT_SECONDS}) AS burst_end"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT uuid) AS accounts"),
        )
        .drop("burst")
    )


def late_registrations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report late-arriving registrations, which change historical metrics."""
    return compute_late_arrivals(
        read_table(spark, data_dir, USERS, ["id", "created_at"]), as_of
    )


def provisioning_bursts(
    spark: SparkSession, data_dir: str, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Detect bulk loads by providers, which inflate a day's growth without real sign-ups."""
    return detect_registration_bursts(read_registrations(spark, data_dir), providers)
