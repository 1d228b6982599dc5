"""Jobs that inspect stored tables. Unused folders from earlier runs are listed, never deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.sinks.catalog import TableLocation
from daymark.sinks.history import SnapshotHistory
from daymark.sinks.tables import open_table
from daymark.sources.kept import read_committed
from daymark.sources.tables import SCHEMAS, SNAPSHOTS


def stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of a table written by an ingest, backfill, load or streaming job."""
    return read_committed(spark, folder)


def stored_table_unused_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the folders a stored table no longer references, for the storage owner to purge."""
    return _folders_to_df(spark, open_table(spark, folder).unused_folders())


def snapshot_unused_folders(spark: SparkSession, location: TableLocation) -> DataFrame:
    """List the folders a snapshot history no longer references, for the storage owner to purge."""
    return _folders_to_df(
        spark, SnapshotHistory(spark, location, SCHEMAS[SNAPSHOTS]).unused_folders()
    )


def _folders_to_df(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.tvf.explode(F.lit(list(folders)).cast("array<string>")).toDF("folder")
