"""Quarantine malformed download counters, any of which would fail the report in strict mode."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.defaults import DOWNLOADS_ROW
from daymark.downloads.readings import select_counter_rows
from daymark.functions.json_values import parse_integer
from daymark.operators.json_objects import with_entries
from daymark.sinks.results import QUARANTINE, write_clean_and_quarantine
from daymark.sinks.workspace import new_work_folder
from daymark.sources.tables import SNAPSHOTS, read_table

QUARANTINE_SCHEMA = (
    "meta_id bigint, modified_at timestamp, problem string, bad_keys array<string>, "
    "meta_value string"
)


def with_validation_errors(counters: DataFrame) -> DataFrame:
    """Add ``problem`` (``not_object``, ``bad_value`` or null) and the sorted ``bad_keys``."""

    def has_invalid_value(entry: Column) -> Column:
        return entry["value"].isNotNull() & parse_integer(entry["value"]).isNull()

    error_type_sql = """CASE WHEN bad_keys IS NULL THEN 'not_object'
                      WHEN size(bad_keys) > 0 THEN 'bad_value' END"""
    return (
        with_entries(counters, "meta_value")
        .withColumn(
            "bad_keys", F.sort_array(F.filter("entries", has_invalid_value)["key"])
        )
        .withColumns(
            {
                "problem": F.expr(error_type_sql),
                "bad_keys": F.expr("ifnull(bad_keys, array())"),
            }
        )
        .drop("entries")
    )


def get_malformed_rows(counters: DataFrame) -> DataFrame:
    """Return the distinct malformed counter rows, annotated by ``with_validation_errors``."""
    # A plain filter on `problem` would be pushed down, causing the JSON to be parsed again.
    non_null_error = F.explode(F.array_compact(F.array("problem")))
    return with_validation_errors(counters.distinct()).withColumn(
        "problem", non_null_error
    )


def quarantine_malformed_counters(
    snapshots: DataFrame, folder: str, meta_name: str = DOWNLOADS_ROW
) -> DataFrame:
    """Write distinct counter rows to clean and quarantine tables; return the quarantined rows."""
    validated = with_validation_errors(
        select_counter_rows(snapshots, meta_name).distinct()
    )
    return (
        write_clean_and_quarantine(validated, F.col("problem").isNull(), folder)
        .where(F.col("table") == QUARANTINE)
        .select("meta_id", "modified_at", "problem", "bad_keys", "meta_value")
    )


def downloads_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine all malformed download counters in the snapshot history."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    return quarantine_malformed_counters(
        snapshots, output or new_work_folder(spark, "screened_counters")
    )
