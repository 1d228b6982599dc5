"""Entry points for streaming jobs that process new files as they arrive in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daymark.sinks.catalog import TableLocation
from daymark.sinks.history import SnapshotHistory
from daymark.sources.tables import (
    DEVICES,
    SCHEMAS,
    SNAPSHOTS,
    USERS,
    read_table,
    table_path,
)
from daymark.streaming.job import read_file_stream
from daymark.streaming.registrations import (
    DailyRegistrationStream,
    FirstRegistrationStream,
    RegistrationRateStream,
)
from daymark.streaming.sign_ins import ActivationStream, PlatformUsersStream
from daymark.streaming.snapshots import (
    DailyDownloadsStream,
    SnapshotStream,
    StaleCounterStream,
)

# Jobs that have only streaming inputs, with their source tables.
STREAMS = {
    "registered-daily": (DailyRegistrationStream, [USERS]),
    "first-registration": (FirstRegistrationStream, [USERS]),
    "registration-rate": (RegistrationRateStream, [USERS]),
    "signup-activation": (ActivationStream, [USERS, DEVICES]),
    "downloads-daily": (DailyDownloadsStream, [SNAPSHOTS]),
    "stale-counters": (StaleCounterStream, [SNAPSHOTS]),
}


def watch(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job; without an interval, process the available data and return its table.

    The streams are registered-daily, first-registration, registration-rate, signup-activation,
    downloads-daily and stale-counters.
    """
    if stream not in STREAMS:
        raise ValueError(
            f"unknown stream {stream!r}; choose one of {', '.join(STREAMS)}"
        )
    job_cls, tables = STREAMS[stream]
    job = job_cls(spark, output, interval)
    job.start(
        *(_read_table_stream(spark, data_dir, table) for table in tables)
    ).awaitTermination()
    return job.read()


def watch_platform_users(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the user counts per platform as sign-ins arrive."""
    job = PlatformUsersStream(spark, output, interval)
    users = read_table(spark, data_dir, USERS)
    job.start(
        _read_table_stream(spark, data_dir, DEVICES), users, as_of
    ).awaitTermination()
    return job.read()


def watch_snapshots(
    spark: SparkSession,
    data_dir: str,
    location: TableLocation,
    interval: str | None = None,
) -> DataFrame:
    """Append each incoming snapshot row exactly once to a history table in the catalog."""
    history = SnapshotHistory(spark, location, SCHEMAS[SNAPSHOTS])
    job = SnapshotStream(spark, f"{location.folder}/_stream", interval)
    job.start(
        _read_table_stream(spark, data_dir, SNAPSHOTS), history
    ).awaitTermination()
    return history.read()


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, table), table)
