"""Data quality checks for snapshot ingestion runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.defaults import HISTORY_START, REPORT_DATE
from daymark.functions.days import utc_date
from daymark.operators.series import build_date_spine
from daymark.sinks.history import SNAPSHOT_DATE_COL, TIMESTAMP_COL, filter_by_date_range
from daymark.sources.tables import SNAPSHOTS, read_table


def audit_runs(
    snapshots: DataFrame, first: date, last: date, short_threshold_pct: int = 90
) -> DataFrame:
    """Return the run, row and duplicate counts for each day, with a status in ``verdict``.

    A day is ``missing`` if it has no runs, and ``short`` if its largest run is below
    ``short_threshold_pct`` percent of the largest run on the most recent earlier day with a run.
    The unpartitioned window processes only one row per day.
    """
    run_stats = (
        filter_by_date_range(snapshots, first, last)
        .groupBy(TIMESTAMP_COL)
        .agg(F.expr("count(*) AS rows"), F.expr("count(DISTINCT meta_id) AS ids"))
        .withColumn(SNAPSHOT_DATE_COL, utc_date(TIMESTAMP_COL))
    )
    date_spine = build_date_spine(
        snapshots.sparkSession, first, last, SNAPSHOT_DATE_COL
    )
    daily_stats = (
        run_stats.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(SNAPSHOT_DATE_COL)
        .agg(
            F.expr(f"count({TIMESTAMP_COL}) AS runs"),
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(rows - ids) AS repeated_rows"),
            F.expr("min(ids) AS smallest_run"),
            F.expr("max(ids) AS largest_run"),
        )
    )
    prior_days_window = Window.orderBy(SNAPSHOT_DATE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    verdict_sql = f"""CASE
      WHEN runs = 0 THEN 'missing'
      WHEN largest_run * 100 < usual_run * {int(short_threshold_pct)} THEN 'short'
      ELSE 'ok'
    END"""
    return (
        daily_stats.withColumn(
            "usual_run", F.last("largest_run", ignorenulls=True).over(prior_days_window)
        )
        .withColumn("verdict", F.expr(verdict_sql))
        .drop("usual_run")
        .fillna(0)
    )


def snapshot_run_audit(
    spark: SparkSession,
    data_dir: str,
    first: date = HISTORY_START,
    last: date = REPORT_DATE,
) -> DataFrame:
    """Audit daily ingestion for missing, repeated or incomplete runs and duplicate rows."""
    return audit_runs(read_table(spark, data_dir, SNAPSHOTS), first, last)
