"""Compare the reported (maximum) download count with the median across collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import DOWNLOADS_ROW
from daymark.downloads.collectors import compute_collector_daily_max
from daymark.downloads.readings import select_counter_rows
from daymark.sources.tables import SNAPSHOTS, read_table

# The median's rank error is at most 1 / PERCENTILE_ACCURACY of the day's collector count.
PERCENTILE_ACCURACY = 1000


def estimate_collector_consensus(
    snapshots: DataFrame, factor: float, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Compute collectors' approximate ``median`` and ``highest`` per reported platform and day.

    A single outlier can determine a day's reported value. The day is flagged as ``suspect`` if its
    maximum reading exceeds ``factor`` times the median.
    """
    return (
        compute_collector_daily_max(select_counter_rows(snapshots, meta_name))
        .groupBy("platform", "record_date")
        .agg(
            F.count("*").alias("collectors"),
            F.percentile_approx("downloads", 0.5, PERCENTILE_ACCURACY).alias("median"),
            F.max("downloads").alias("highest"),
        )
        .withColumn(
            "suspect", F.col("highest") > float(factor) * F.greatest("median", F.lit(0))
        )
    )


def approx_download_consensus(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Flag days when a platform's reported downloads far exceed the median across collectors."""
    return estimate_collector_consensus(read_table(spark, data_dir, SNAPSHOTS), factor)
