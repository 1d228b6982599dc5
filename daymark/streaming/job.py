"""Shared file source, trigger, checkpoint and state store setup for streaming jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daymark.sources.tables import SCHEMAS

# Late data is never dropped, so state is never evicted. Store it off-heap in RocksDB with
# changelog checkpointing, unless the session overrides these settings.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the schema of ``table``.

    Files are ingested regardless of age; Spark's default would skip late files over a week old.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFilesPerTrigger=max_files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )
    return reader.parquet(folder)


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it
    processes all available data and exits (``availableNow``), which suits scheduled runs.

    ``state_partitions`` defaults to the session's shuffle partition count. It cannot change after
    the first start, so choose it for the eventual size of the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._state_partitions = state_partitions

    @property
    def keeps_running(self) -> bool:
        """Whether the job waits for new files after processing the backlog."""
        return "processingTime" in self._trigger

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**self._trigger).start()

    def _start_with_state(self, writer: DataStreamWriter) -> StreamingQuery:
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_CONF.items()
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        with _temporary_settings(self.spark, settings):
            return self._start(writer)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings temporarily. Queries copy them at start, so restoring is safe."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
