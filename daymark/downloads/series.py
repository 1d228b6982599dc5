"""Download counter time series: daily gains and downward corrections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.defaults import DOWNLOADS_ROW
from daymark.downloads.readings import (
    select_counter_rows,
    compute_daily_max,
    deduplicate_counters,
    parse_readings,
)
from daymark.operators.series import daily_window, forward_fill
from daymark.sources.tables import SNAPSHOTS, read_table


def compute_daily_gains(
    snapshots: DataFrame, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Compute each platform's daily counter value and ``gain`` from its first to last reading.

    Days without a reading are forward-filled and flagged as ``carried``, so a missing snapshot
    does not look like a drop to zero.
    """
    daily_max = compute_daily_max(select_counter_rows(snapshots, meta_name)).where(
        "downloads IS NOT NULL"
    )
    gain = F.col("downloads") - F.lag("downloads").over(daily_window(["platform"]))
    return forward_fill(daily_max, ["platform"]).select(
        "platform",
        F.col("day").alias("record_date"),
        "downloads",
        "carried",
        gain.alias("gain"),
    )


def detect_counter_drops(
    snapshots: DataFrame, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Return readings lower than the previous reading for the same collector and platform.

    Deduplication leaves at most one payload per collector and ingest run. Payloads are then
    repartitioned by collector before parsing, which avoids shuffling the many exploded readings.
    """
    payloads = deduplicate_counters(
        select_counter_rows(snapshots, meta_name), "meta_id", "modified_at"
    )
    window = Window.partitionBy("meta_id", "platform").orderBy("modified_at")
    return (
        parse_readings(payloads.repartition("meta_id"))
        .groupBy("meta_id", "platform", "modified_at")
        .agg(F.max("downloads").alias("downloads"))
        .where("downloads IS NOT NULL")
        .select(
            "*",
            F.lag("modified_at").over(window).alias("previous_at"),
            F.lag("downloads").over(window).alias("previous_downloads"),
        )
        .where("downloads < previous_downloads")
    )


def downloads_daily_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative download counters into a gap-filled daily time series."""
    return compute_daily_gains(read_table(spark, data_dir, SNAPSHOTS))


def download_counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter decreases, which the report's daily maximum hides."""
    return detect_counter_drops(read_table(spark, data_dir, SNAPSHOTS))
