"""Snapshot history queries: point-in-time state, daily diffs and row versions."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.defaults import REPORT_DATE
from daymark.functions.days import ONE_DAY, as_utc, from_micros, start_of_day
from daymark.sinks.history import (
    SNAPSHOT_DATE_COL,
    TIMESTAMP_COL,
    filter_by_date_range,
    list_partition_dates,
)
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import LIVE_META, SNAPSHOTS, read_table

AS_OF_TIMESTAMPS = (
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 2, 15, 12, tzinfo=UTC),
    datetime(2024, 3, 9, 23, 59, 59, tzinfo=UTC),
    datetime(2024, 3, 10, tzinfo=UTC),
)

_SNAPSHOT_COLUMNS = ("meta_id", "meta_name", "meta_value", TIMESTAMP_COL)


def get_state_as_of(snapshots: DataFrame, moments: Sequence[datetime]) -> DataFrame:
    """For each timestamp (``as_of``), return the rows of the latest run at or before it."""
    moments = sorted({as_utc(ts) for ts in moments})
    snapshots = _prune_date_partitions(snapshots, [ts.date() for ts in moments])
    ts_col = F.col(TIMESTAMP_COL)
    run_timestamps = _get_last_run_timestamps(
        snapshots.where(ts_col <= moments[-1]), [ts_col <= ts for ts in moments]
    )
    as_of_array = F.array(
        *(F.when(ts_col == run_ts, ts) for run_ts, ts in zip(run_timestamps, moments))
    )
    return (
        snapshots.where(ts_col.isin([run_ts for run_ts in run_timestamps if run_ts]))
        .select(*_SNAPSHOT_COLUMNS)
        .distinct()
        .select(F.explode(as_of_array).alias("as_of"), *_SNAPSHOT_COLUMNS)
        .where("as_of IS NOT NULL")
    )


def get_day_changes(snapshots: DataFrame, day: date) -> DataFrame:
    """Return rows added, removed or changed between the last runs of the prior day and ``day``."""
    both_days = filter_by_date_range(snapshots, day - ONE_DAY, day)
    ts_col = F.col(TIMESTAMP_COL)
    old_ts, new_ts = _get_last_run_timestamps(
        both_days, [ts_col < start_of_day(day), ts_col >= start_of_day(day)]
    )
    return diff_snapshots(
        both_days.where(ts_col == old_ts), both_days.where(ts_col == new_ts)
    )


def get_pending_changes(snapshots: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return rows added, removed or changed in the live table since the last run."""
    snapshots = _prune_date_partitions(snapshots, [date.max])
    (last_run_ts,) = _get_last_run_timestamps(snapshots, [F.lit(True)])
    return diff_snapshots(snapshots.where(F.col(TIMESTAMP_COL) == last_run_ts), live_df)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per ``meta_id`` that differs between two snapshots, ignoring duplicates."""
    old_df, new_df = (
        df.select("meta_id", F.struct("meta_name", "meta_value").alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    return (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy("meta_id")
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
        .where("NOT old <=> new")
        .selectExpr(
            "meta_id",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
               ELSE 'changed' END AS change_kind""",
            "old.meta_name AS old_name",
            "old.meta_value AS old_value",
            "new.meta_name AS new_name",
            "new.meta_value AS new_value",
        )
    )


def build_row_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions per ``meta_id`` from consecutive runs with the same name and value.

    Rows are deduplicated first, so each window partition holds one row per ingestion run.
    """
    ordered_window = Window.partitionBy("meta_id").orderBy(TIMESTAMP_COL)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct("meta_name", "meta_value")
    version_starts = (
        snapshots.select(*_SNAPSHOT_COLUMNS)
        .distinct()
        .select(
            "*",
            F.lag(tracked_values)
            .over(ordered_window)
            .eqNullSafe(tracked_values)
            .alias("unchanged"),
            F.row_number().over(ordered_window).alias("run_no"),
            F.count("*").over(unbounded_window).alias("runs"),
        )
        .where("NOT unchanged")
    )
    next_version_start = F.coalesce(
        F.lead("run_no").over(ordered_window), F.expr("runs + 1")
    )
    return version_starts.select(
        "meta_id",
        F.row_number().over(ordered_window).alias("version_no"),
        "meta_name",
        "meta_value",
        F.col(TIMESTAMP_COL).alias("valid_from"),
        F.lead(TIMESTAMP_COL).over(ordered_window).alias("valid_to"),
        (next_version_start - F.col("run_no")).alias("runs_seen"),
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = AS_OF_TIMESTAMPS
) -> DataFrame:
    """Return the latest snapshot of the key/value table as of each given timestamp."""
    return get_state_as_of(read_table(spark, data_dir, SNAPSHOTS), moments)


def snapshot_day_diff(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the key/value rows that differ between the ``as_of`` snapshot and the prior day's."""
    return get_day_changes(read_table(spark, data_dir, SNAPSHOTS), as_of)


def snapshot_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next ingestion run: list the live rows that differ from the last snapshot."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    return get_pending_changes(snapshots, read_table(spark, data_dir, LIVE_META))


def snapshot_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert full snapshots into an SCD Type 2 table of row versions with validity intervals."""
    versions = build_row_versions(read_table(spark, data_dir, SNAPSHOTS))
    return save(versions, output or new_work_folder(spark, "meta_versions"))


def _prune_date_partitions(snapshots: DataFrame, days: Sequence[date]) -> DataFrame:
    """Prune a date-partitioned history to ``days`` and the latest partition before each of them."""
    if not (partition_dates := list_partition_dates(snapshots)):
        return snapshots
    prior_dates = (
        max((d for d in partition_dates if d < day), default=day) for day in days
    )
    return snapshots.where(
        F.col(SNAPSHOT_DATE_COL).isin(
            sorted({*days, *prior_dates}.intersection(partition_dates))
        )
    )


def _get_last_run_timestamps(
    snapshots: DataFrame, conditions: Sequence[Column]
) -> list[datetime | None]:
    """Collect the latest run timestamp per condition, as literals enable predicate pushdown."""
    max_ts_exprs = (
        F.unix_micros(F.max(F.when(condition, F.col(TIMESTAMP_COL))))
        for condition in conditions
    )
    return [
        None if micros is None else from_micros(micros)
        for micros in snapshots.agg(*max_ts_exprs).first()
    ]
