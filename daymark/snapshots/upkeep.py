"""Snapshot history maintenance: compaction and retention."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.functions.days import as_utc, utc_date
from daymark.operators.joins import lookup_join
from daymark.sinks.catalog import TableLocation
from daymark.sinks.history import (
    COPIES_COL,
    SNAPSHOT_DATE_COL,
    TIMESTAMP_COL,
    SnapshotHistory,
    clustered_by_day,
)
from daymark.sinks.results import save
from daymark.sinks.workspace import new_work_folder
from daymark.snapshots.ingest import open_history
from daymark.sources.tables import SNAPSHOTS, read_table

log = logging.getLogger(__name__)

RETENTION_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)


def compact(snapshots: DataFrame, location: TableLocation) -> DataFrame:
    """Deduplicate unpartitioned snapshots into a new history, counting occurrences in ``copies``.

    The table is registered in the catalog only after the sum of ``copies`` is validated against
    the input row count. Ingestion can then append to it as usual; each new row counts as one copy.
    """
    columns = snapshots.drop(SNAPSHOT_DATE_COL, COPIES_COL).columns
    total_copies = F.sum(
        COPIES_COL if COPIES_COL in snapshots.columns else F.lit(1)
    ).alias(COPIES_COL)

    def validate_row_count(written_df: DataFrame) -> None:
        actual = written_df.agg(F.sum(COPIES_COL)).first()[0]
        expected = snapshots.agg(total_copies).first()[0]
        if actual != expected:
            raise RuntimeError(
                f"{location.folder} accounts for {actual or 0} of {expected} rows"
            )

    deduped_df = clustered_by_day(snapshots.groupBy(*columns).agg(total_copies))
    return (
        SnapshotHistory.create(location, deduped_df, validate_row_count)
        .read()
        .select(*columns, SNAPSHOT_DATE_COL, COPIES_COL)
    )


def build_retention_plan(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per run with its ``rows_before`` count and a ``kept`` flag.

    All runs at or after the cutoff are retained, plus the last earlier run of each UTC week.
    """
    is_before_cutoff = F.col(TIMESTAMP_COL) < as_utc(cutoff)
    week_window = Window.partitionBy(
        F.trunc(utc_date(TIMESTAMP_COL), "week"), is_before_cutoff
    )
    is_retained = ~is_before_cutoff | (
        F.col(TIMESTAMP_COL) == F.max(TIMESTAMP_COL).over(week_window)
    )
    runs = snapshots.groupBy(TIMESTAMP_COL).agg(F.count("*").alias("rows_before"))
    return runs.select(TIMESTAMP_COL, is_retained.alias("kept"), "rows_before")


def apply_retention(history: SnapshotHistory, cutoff: datetime) -> DataFrame:
    """Remove expired runs and return the retention plan with each run's ``rows_after`` count.

    Fully expired date partitions are dropped without being read, and only partially expired ones
    are rewritten. Both changes are applied in a single commit, followed by ``free_space``.
    """
    plan = save(
        build_retention_plan(history.read(), cutoff),
        new_work_folder(history.spark, "retention"),
    )
    affected_days = (
        plan.groupBy(utc_date(TIMESTAMP_COL).alias("day"))
        .agg(
            F.bool_or("kept").alias("keeps_some"), F.bool_and("kept").alias("keeps_all")
        )
        .where("NOT keeps_all")
        .collect()
    )
    if affected_days:
        days_to_rewrite = [row.day for row in affected_days if row.keeps_some]
        retained_df = lookup_join(
            history.read_days(days_to_rewrite),
            plan.where("kept"),
            TIMESTAMP_COL,
            "semi",
        )
        history.replace_days(
            [row.day for row in affected_days], retained_df if days_to_rewrite else None
        )
        log.info("thinned %d days of %s", len(affected_days), history.location.name)
    history.free_space()
    remaining_counts = (
        history.read().groupBy(TIMESTAMP_COL).agg(F.count("*").alias("rows_after"))
    )
    return plan.join(remaining_counts, TIMESTAMP_COL, "left").fillna(0, "rows_after")


def snapshot_compact_by_day(
    spark: SparkSession, data_dir: str, location: TableLocation | None = None
) -> DataFrame:
    """Migrate the history to a date-partitioned table, removing duplicates from retried writes."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    return compact(snapshots, location or TableLocation.scratch(spark, "meta_by_day"))


def snapshot_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    location: TableLocation | None = None,
) -> DataFrame:
    """Apply the retention policy: keep all recent runs and one run per week before the cutoff."""
    return apply_retention(open_history(spark, data_dir, location), cutoff)
