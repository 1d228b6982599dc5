"""Write results as plain Snappy-compressed Parquet folders that any engine can read."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.session import settings
from daymark.sinks.workspace import new_work_folder
from daymark.sources import files

CLEAN = "clean"
QUARANTINE = "quarantine"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def rebalance_by(df: DataFrame, partition_expr: Column) -> DataFrame:
    """Rebalance rows by ``partition_expr`` for a partitioned write.

    A small partition is written as one file, and a large one is split across tasks according to
    its size.
    """
    return (
        df.withColumn("_cluster", partition_expr)
        .hint("rebalance", "_cluster")
        .drop("_cluster")
    )


def repartition_evenly(df: DataFrame, partition_col: str) -> DataFrame:
    """Spread scanned rows evenly across tasks for expensive processing before a partitioned write.

    ``rebalance_by`` balances compressed bytes, so it misses skew from heavily duplicated rows.
    Range partitioning with a row ID balances by row count and splits duplicates across tasks too.
    """
    num_partitions = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(num_partitions, partition_col, "_row").drop(
        "_row"
    )


def write_parquet(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to a new folder, optionally partitioned by a column."""
    df.write.parquet(folder, partitionBy=partition_by, compression="snappy")


def save(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    This truncates the lineage: the result depends only on the files and survives executor loss.
    """
    write_parquet(df, folder, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an intermediate result in the shared work folder to avoid recomputing it.

    The upstream shuffle files are no longer needed, so Spark is set to clean them up immediately.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save(df, new_work_folder(df.sparkSession, prefix))


def write_clean_and_quarantine(
    df: DataFrame, is_clean: Column, folder: str
) -> DataFrame:
    """Split ``df`` into the ``table=clean`` and ``table=quarantine`` partitions of a new folder.

    One job writes both, so each row lands in exactly one. Reads both back as a single DataFrame.
    """
    routed_df = df.withColumn("table", F.when(is_clean, CLEAN).otherwise(QUARANTINE))
    routed_df.write.parquet(folder, partitionBy="table", compression="snappy")
    for table in (CLEAN, QUARANTINE):
        if not files.exists(df.sparkSession, f"{folder}/table={table}"):
            write_parquet(df.where("false"), f"{folder}/table={table}")
    return df.sparkSession.read.schema(routed_df.schema).parquet(folder)
