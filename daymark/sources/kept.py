"""Path-based readers for the tables maintained by ingestion and load jobs."""

from pyspark.sql import DataFrame, SparkSession

from daymark.sinks.commit_log import open_table_log
from daymark.sinks.history import read_history
from daymark.sinks.tables import open_table


def has_committed_load(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` holds a snapshot history or table with at least one commit."""
    return open_table_log(spark, folder).version > 0


def read_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot history or table, excluding superseded and uncommitted files."""
    if "partitions" in open_table_log(spark, folder).state:
        return read_history(spark, folder)
    return open_table(spark, folder).read()
