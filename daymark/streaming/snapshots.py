"""Structured Streaming jobs that ingest snapshot files.

State lives in the target table and every merge is idempotent, so no state accumulates on the
executors and micro-batches are safe to replay.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.defaults import DOWNLOADS_ROW, UNREPORTED_PLATFORMS
from daymark.downloads.quarantine import QUARANTINE_SCHEMA, get_malformed_rows
from daymark.downloads.readings import (
    select_counter_rows,
    compute_daily_max,
    is_reported,
)
from daymark.functions.days import utc_date
from daymark.sinks.history import TIMESTAMP_COL, SnapshotHistory, clustered_by_day
from daymark.sinks.results import stage
from daymark.sinks.tables import AppendTable, KeyedTable
from daymark.streaming.job import StreamJob

STALE_AFTER = timedelta(hours=48)

_OBSERVATION_SCHEMA = "meta_id bigint, at timestamp, digest binary"


class SnapshotStream(StreamJob):
    """Appends each snapshot row to a history table exactly once, even if it is redelivered."""

    def start(self, snapshots: DataFrame, history: SnapshotHistory) -> StreamingQuery:
        """Start ingestion, deduplicating each batch only against keys from the days it covers."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            days = batch_df.agg(F.collect_set(utc_date(TIMESTAMP_COL))).first()[0]
            keys = ["meta_id", TIMESTAMP_COL]
            new_rows = batch_df.dropDuplicates(keys).join(
                history.read_days(days), keys, "anti"
            )
            history.append(clustered_by_day(new_rows))
            history.compact()

        return self._start(snapshots.writeStream.foreachBatch(process_batch))


class DailyDownloadsStream(StreamJob):
    """Tracks the daily maximum download count per platform and quarantines malformed counters."""

    def start(
        self,
        snapshots: DataFrame,
        row_name: str = DOWNLOADS_ROW,
        excluded_platforms: Sequence[str] = UNREPORTED_PLATFORMS,
    ) -> StreamingQuery:
        """Start aggregating download counters from a stream of snapshot rows."""
        daily_table = self._figures()
        quarantine = self._quarantine()
        update_exprs = {
            name: f"greatest(old.{name}, new.{name})"
            for name in ("downloads", "last_read_at")
        }

        def process_batch(batch_df: DataFrame, _: int) -> None:
            quarantine.upsert(get_malformed_rows(batch_df))
            daily_max = (
                compute_daily_max(batch_df)
                .where(is_reported(excluded_platforms))
                .dropna()
            )
            daily_table.merge(
                daily_max.withColumnRenamed("day", "record_date"), update_exprs
            )

        return self._start(
            select_counter_rows(snapshots, row_name).writeStream.foreachBatch(
                process_batch
            )
        )

    def read(self) -> DataFrame:
        """Return the daily download counts as of the last completed batch."""
        return self._figures().read()

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined counter rows with their validation errors."""
        return self._quarantine().read()

    def _figures(self) -> KeyedTable:
        schema = "platform string, record_date date, downloads bigint, last_read_at timestamp"
        return KeyedTable(
            self.spark, f"{self.folder}/table", schema, ["platform", "record_date"]
        )

    def _quarantine(self) -> KeyedTable:
        path = f"{self.folder}/quarantine"
        return KeyedTable(
            self.spark, path, QUARANTINE_SCHEMA, ["meta_id", TIMESTAMP_COL]
        )


class StaleCounterStream(StreamJob):
    """Tracks when each counter's value last changed and flags stale counters.

    A late-arriving row can split an interval that appeared unchanged, so storing only the start
    of the interval is not enough. Every observation is therefore persisted with a digest of its
    value. That history is reread only for counters that receive late data.
    """

    def start(
        self,
        snapshots: DataFrame,
        row_name: str = DOWNLOADS_ROW,
        stale_after: timedelta = STALE_AFTER,
    ) -> StreamingQuery:
        """Start monitoring a stream of snapshot rows for stale counters."""
        status_table = self._table()
        history_table = AppendTable(
            self.spark, f"{self.folder}/sightings", _OBSERVATION_SCHEMA
        )
        observation_stream = snapshots.where(F.col("meta_name") == row_name).selectExpr(
            "meta_id",
            f"{TIMESTAMP_COL} AS at",
            "unhex(sha2(meta_value, 256)) AS digest",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            incoming = stage(batch_df.distinct(), "sightings")
            statuses = stage(
                status_table.read_matching(incoming, ["meta_id"]), "statuses"
            )
            interval_bounds = statuses.selectExpr(
                "meta_id", "explode(array(unchanged_since, last_seen))", "digest"
            )
            observations = incoming.union(interval_bounds)
            late_ids = (
                incoming.join(statuses, "meta_id")
                .where("at < last_seen")
                .select("meta_id")
            )
            if not late_ids.isEmpty():
                late_ids = stage(late_ids.distinct(), "late_counters")
                observations = observations.union(
                    history_table.read_matching(late_ids, ["meta_id"])
                )
            status_table.upsert(_compute_counter_status(observations, stale_after))
            if history_table.bookmark != batch_id:
                history_table.append(incoming, batch_id)
            history_table.compact(order=["meta_id", "at"])

        return self._start(observation_stream.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        """Return the status of every counter as of the last completed batch."""
        return self._table().read().drop("digest")

    def _table(self) -> KeyedTable:
        schema = (
            "meta_id bigint, last_seen timestamp, unchanged_since timestamp, stale boolean, "
            "digest binary"
        )
        return KeyedTable(self.spark, f"{self.folder}/table", schema, ["meta_id"])


def _compute_counter_status(
    observations: DataFrame, stale_after: timedelta
) -> DataFrame:
    """Compute each counter's status. A window partition holds about one observation per run."""
    digest = F.struct("digest")
    is_change = (
        ~F.lag(digest)
        .over(Window.partitionBy("meta_id").orderBy("at"))
        .eqNullSafe(digest)
    )
    unchanged_micros = F.expr("unix_micros(last_seen) - unix_micros(unchanged_since)")
    return (
        observations.withColumn("changed_at", F.when(is_change, F.col("at")))
        .groupBy("meta_id")
        .agg(
            F.max("at").alias("last_seen"),
            F.max("changed_at").alias("unchanged_since"),
            F.max_by("digest", "at").alias("digest"),
        )
        .withColumn(
            "stale", unchanged_micros >= stale_after // timedelta(microseconds=1)
        )
    )
