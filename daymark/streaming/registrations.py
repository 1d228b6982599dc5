"""Streaming jobs for account registrations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daymark.accounts.registrations import matches_providers
from daymark.defaults import PROVIDERS
from daymark.functions.contacts import is_active
from daymark.functions.days import epoch_day, is_valid_time
from daymark.reports.restatement import DailyRegistrations
from daymark.sinks.tables import KeyedTable
from daymark.streaming.job import StreamJob


class DailyRegistrationStream(StreamJob):
    """Count distinct accounts per provider and day.

    Each micro-batch is loaded into ``DailyRegistrations``. Unlike streaming deduplication, this
    pre-aggregates heavily duplicated accounts before the shuffle and keeps no executor state.
    """

    def start(
        self, users: DataFrame, providers: Sequence[str] = PROVIDERS
    ) -> StreamingQuery:
        """Start counting daily registrations from a stream of account rows."""
        registrations = DailyRegistrations(
            self.spark, f"{self.folder}/table", providers
        )
        stream_df = users.where(matches_providers(providers)).select(
            "reg_platform", "uuid", "created_at"
        )
        return self._start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: registrations.load(batch_df)
            )
        )

    def read(self) -> DataFrame:
        """Return the stored counts with growth over the previous calendar day."""
        return DailyRegistrations(self.spark, f"{self.folder}/table").growth()


class _UpsertAggregateStream(StreamJob):
    """Base class for streaming aggregations that upsert changed groups after each micro-batch.

    Aggregation state is held in Spark's state store, and each batch emits full values rather than
    deltas, so replaying a batch after a restart is idempotent.
    """

    schema: str
    keys: tuple[str, ...]

    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""
        return self._table().read()

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/table", self.schema, self.keys)

    def _keep_stored(self, aggregated_df: DataFrame) -> StreamingQuery:
        table = self._table()
        writer = aggregated_df.writeStream.outputMode("update")
        return self._start_with_state(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df))
        )


class FirstRegistrationStream(_UpsertAggregateStream):
    """Track each provisioned account's first registration, correcting it for late-arriving rows."""

    schema = "reg_platform string, uuid string, first_id bigint, first_day date, row_count bigint"
    keys = ("reg_platform", "uuid")

    def start(
        self, users: DataFrame, providers: Sequence[str] = PROVIDERS
    ) -> StreamingQuery:
        """Start tracking first registrations from a stream of account rows."""
        return self._keep_stored(
            users.where(matches_providers(providers) & is_valid_time("created_at"))
            .where("uuid IS NOT NULL")
            .groupBy(*self.keys)
            .agg(
                F.expr("min(struct(created_at, id)) AS earliest"),
                F.expr("count(*) AS row_count"),
            )
            .withColumns(
                {
                    "first_id": F.col("earliest.id"),
                    "first_day": epoch_day("earliest.created_at"),
                }
            )
        )


class RegistrationRateStream(_UpsertAggregateStream):
    """Count registrations per provider in sliding event-time windows."""

    schema = (
        "reg_platform string, window_start timestamp, window_end timestamp, "
        "row_count bigint, active_rows bigint"
    )
    keys = ("reg_platform", "window_start")

    def start(
        self,
        users: DataFrame,
        providers: Sequence[str] = PROVIDERS,
        window_duration: str = "60 minutes",
        slide_duration: str = "15 minutes",
    ) -> StreamingQuery:
        """Start the windowed aggregation over a stream of account rows."""
        return self._keep_stored(
            users.where(matches_providers(providers) & is_valid_time("created_at"))
            .groupBy(
                "reg_platform",
                F.window(
                    F.timestamp_seconds("created_at"), window_duration, slide_duration
                ),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_active()).alias("active_rows"),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )
