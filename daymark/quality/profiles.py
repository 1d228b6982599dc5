"""Data profiling for the source tables: column statistics and the implicit schema of JSON values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampType

from daymark.functions.json_values import tag_strings, tagged_type, untag
from daymark.functions.quoting import quote_identifier, text_literal
from daymark.operators.json_objects import explode_entries
from daymark.sources.tables import SCHEMAS, SNAPSHOTS, read_table


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, empty-string and distinct counts, and the range, for each column.

    ``top_count`` is the frequency of the most common value. ``low`` and ``high`` use the value for
    integers, epoch microseconds for timestamps, and string length for all other types. Each table
    is scanned once, and all statistics are derived from a single value frequency aggregation.
    """
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def profile_json_keys(snapshots: DataFrame) -> DataFrame:
    """Profile top-level JSON entries by ``meta_name``, key and value type.

    Returns the occurrence count, distinct ``meta_id`` count, and first and last seen times. Most
    values do not change between snapshots, so each row's distinct values are parsed only once.
    """
    distinct_values = (
        snapshots.where("meta_name IS NOT NULL AND contains(meta_value, '{')")
        .groupBy("meta_id", "meta_name", "meta_value")
        .agg(
            F.expr("count(DISTINCT modified_at) AS runs"),
            F.expr("min(modified_at) AS first_seen"),
            F.expr("max(modified_at) AS last_seen"),
        )
        .withColumn("tagged", tag_strings("meta_value"))
    )
    return (
        explode_entries(distinct_values, "tagged")
        .where("key IS NOT NULL")
        .withColumns({"json_key": untag("key"), "json_type": tagged_type("value")})
        .groupBy("meta_name", "json_key", "json_type")
        .agg(
            F.expr("sum(runs) AS entries"),
            F.expr("count(DISTINCT meta_id) AS id_count"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    )


def meta_json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of each ``meta_name``, with their types and first seen times."""
    return profile_json_keys(read_table(spark, data_dir, SNAPSHOTS))


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{i}, {_number_and_text_exprs(field)}" for i, field in enumerate(df.schema)
    )
    frequencies = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, number, text)"
        )
        .groupBy("position", "number", "text")
        .count()
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS count"
    )
    column_names = ", ".join(map(text_literal, df.columns))
    return (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("size", F.expr("coalesce(number, length(text))"))
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(size IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(text = '', count, 0)) AS empty_count"),
            F.expr("count(size) AS distinct_count"),
            F.expr("max(if(size IS NULL, 0, count)) AS top_count"),
            F.expr("min(size) AS low"),
            F.expr("max(size) AS high"),
        )
        .selectExpr(
            f"{text_literal(table_name)} AS table_name",
            f"array({column_names})[position] AS column_name",
            "*",
        )
        .drop("position")
    )


def _number_and_text_exprs(field: StructField) -> str:
    """Return bigint and string SQL expressions for a column, one of which is always null."""
    column = quote_identifier(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"bigint({column}), string(NULL)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({column}), string(NULL)"
    return f"bigint(NULL), string({column})"
