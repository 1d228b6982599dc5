"""Parse download counters into typed readings.

A counter row's payload is a JSON object mapping platforms to running totals, such as
``{"Android": "7305", "Apple_TV": 461}``. Each entry is one reading. A payload is malformed if it is
not a standard JSON object. A value is malformed if it is neither null nor a 64-bit integer.
"""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import DOWNLOADS_ROW, UNREPORTED_PLATFORMS
from daymark.functions.days import utc_date
from daymark.functions.json_values import parse_integer
from daymark.operators.json_objects import explode_entries
from daymark.operators.tally import ObservedMetrics
from daymark.sinks.results import repartition_evenly, save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import SNAPSHOTS, read_table

log = logging.getLogger(__name__)

_BAD_VALUE = "value IS NOT NULL AND downloads IS NULL"
_MALFORMED_COUNTER_MESSAGE = """
    concat('Damaged download counter in the snapshot of ', string(record_date), ': ',
           if(is_object, concat('the value of "', key, '" is not an integer'), 'not a JSON object'),
           ': ', meta_value)"""


def select_counter_rows(
    snapshots: DataFrame, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Select the snapshot rows that contain download counters and add ``record_date``."""
    counters = snapshots.where(F.col("meta_name") == meta_name).where(
        "meta_value IS NOT NULL"
    )
    return counters.withColumn("record_date", utc_date("modified_at"))


def deduplicate_counters(counters: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate payloads per day and ``group_cols``, adding ``copies`` and ``last_read_at``.

    Parsing a payload costs far more than shuffling it. Identical payloads from retried writes or
    different collectors are parsed only once, and the shuffle distributes a run's payloads across
    tasks even when they come from only a few files.
    """
    return counters.groupBy(*group_cols, "record_date", "meta_value").agg(
        F.expr("count(*) AS copies"), F.expr("max(modified_at) AS last_read_at")
    )


def is_reported(excluded_platforms: Collection[str] = UNREPORTED_PLATFORMS) -> Column:
    """Return whether ``platform`` is included in the downloads report."""
    return ~F.col("platform").isin(list(excluded_platforms))


def parse_readings(
    counters: DataFrame, skip_metrics: ObservedMetrics | None = None
) -> DataFrame:
    """Parse counters into one row per valid reading, adding ``platform`` and ``downloads``.

    A JSON null yields null ``downloads``. Malformed payloads and values are skipped. If given,
    ``skip_metrics`` counts them, weighted by each row's ``copies``.
    """
    # Observing metrics blocks column pruning, so drop the payload to avoid copying it to each entry.
    entries = _entries(counters).drop("meta_value")
    if skip_metrics is not None:
        entries = skip_metrics.watch(
            entries,
            F.expr("sum(if(is_object, 0, copies)) AS texts"),
            F.expr(f"sum(if({_BAD_VALUE}, copies, 0)) AS values"),
        )
    return entries.where(f"key IS NOT NULL AND NOT ({_BAD_VALUE})")


def parse_readings_strict(counters: DataFrame) -> DataFrame:
    """Like ``parse_readings``, but fail on malformed data with an error that includes the payload.

    Validation is part of the ``platform`` expression, so a downstream filter on that column cannot
    be pushed down past it.
    """
    validated_platform_sql = f"if(NOT is_object OR {_BAD_VALUE}, raise_error({_MALFORMED_COUNTER_MESSAGE}), platform)"
    entries = _entries(counters).withColumn("platform", F.expr(validated_platform_sql))
    return entries.where("key IS NOT NULL OR NOT is_object")


def compute_daily_max(
    counters: DataFrame, skip_metrics: ObservedMetrics | None = None
) -> DataFrame:
    """Compute the maximum ``downloads`` and latest read time per ``platform`` and ``day``.

    Different collectors read the same counters, so their values must not be summed.
    Both aggregates are null if the platform has only JSON nulls that day.
    """
    return (
        parse_readings(deduplicate_counters(counters), skip_metrics)
        .groupBy("platform", F.col("record_date").alias("day"))
        .agg(
            F.expr("max(downloads) AS downloads"),
            F.expr(
                "max(last_read_at) FILTER (WHERE downloads IS NOT NULL) AS last_read_at"
            ),
        )
    )


def log_skipped(skip_metrics: ObservedMetrics) -> None:
    """Log the skip counts from ``parse_readings``. Call after running an action on the readings."""
    counts = {name: count or 0 for name, count in skip_metrics.result().items()}
    log.log(
        logging.WARNING if any(counts.values()) else logging.INFO,
        "skipped %d damaged counter texts and %d damaged values",
        counts["texts"],
        counts["values"],
    )


def write_readings(
    snapshots: DataFrame, folder: str, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Write all valid readings to a table partitioned by ``record_date`` and return it.

    Duplicate rows are preserved. Counters are repartitioned by day before parsing because the
    payloads are smaller than the exploded readings. Large days are split across several tasks.
    """
    skip_metrics = ObservedMetrics()
    repartitioned = repartition_evenly(
        select_counter_rows(snapshots, meta_name), "record_date"
    )
    readings = parse_readings(
        repartitioned.withColumn("copies", F.lit(1)), skip_metrics
    ).select("meta_id", "modified_at", "record_date", "platform", "downloads")
    table = save(readings, folder, partition_by="record_date")
    log_skipped(skip_metrics)
    return table


def download_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all download counters in the snapshot history into a typed table."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    return write_readings(
        snapshots, output or new_work_folder(spark, "download_readings")
    )


def _entries(counters: DataFrame) -> DataFrame:
    return explode_entries(counters, "meta_value").withColumns(
        {
            "platform": F.expr("replace(key, '_', ' ')"),
            "downloads": parse_integer(F.col("value")),
        }
    )
