"""Measure how far each collector's download counts lag behind the reported values."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import DOWNLOADS_ROW, REPORT_DATE, UNREPORTED_PLATFORMS
from daymark.downloads.readings import (
    select_counter_rows,
    deduplicate_counters,
    is_reported,
    parse_readings,
)
from daymark.functions.growth import growth_percent
from daymark.operators.joins import lookup_join
from daymark.sinks.history import filter_by_date_range
from daymark.sinks.results import stage
from daymark.sources.tables import SNAPSHOTS, read_table


def compute_collector_daily_max(
    counters: DataFrame, excluded_platforms: Collection[str] = UNREPORTED_PLATFORMS
) -> DataFrame:
    """Compute each collector's maximum ``downloads`` per reported ``platform`` and ``record_date``.

    The few payloads per collector and day are repartitioned before parsing, which avoids shuffling
    the exploded readings.
    """
    return (
        parse_readings(
            deduplicate_counters(counters, "meta_id").repartition(
                "meta_id", "record_date"
            )
        )
        .where(is_reported(excluded_platforms))
        .groupBy("meta_id", "platform", "record_date")
        .agg(F.max("downloads").alias("downloads"))
        .where("downloads IS NOT NULL")
    )


def compute_collector_lag(
    snapshots: DataFrame, as_of: date, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Count the reported ``platforms`` each collector read that day, and how many were ``behind``.

    The report uses the maximum across collectors, which hides a lagging or stalled collector.
    ``worst_gap_pct`` is the collector's lowest percentage difference from that maximum (0 or less).
    """
    collector_max = stage(
        compute_collector_daily_max(
            select_counter_rows(
                filter_by_date_range(snapshots, as_of, as_of), meta_name
            )
        ),
        "highs",
    )
    # Staging gives Spark size statistics for this small table, so the join can avoid a shuffle.
    platform_max = stage(
        collector_max.groupBy("platform").agg(F.max("downloads").alias("highest")),
        "reported",
    )
    gap_pct = F.when(F.col("highest") > 0, growth_percent("highest", "downloads"))
    return (
        lookup_join(collector_max, platform_max, "platform")
        .groupBy("meta_id")
        .agg(
            F.expr("count(*) AS platforms"),
            F.expr("count_if(downloads < highest) AS behind"),
            F.min(gap_pct).alias("worst_gap_pct"),
        )
    )


def download_collector_lag(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Show which collectors lag behind the day's reported download counts, and by how much."""
    return compute_collector_lag(read_table(spark, data_dir, SNAPSHOTS), as_of)
