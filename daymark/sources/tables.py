"""Schemas, readers and schema validation for the four input tables.

Each table is stored as ``<name>.parquet`` in the data directory. A table committed to the
``<name>`` subdirectory by an ingestion or load job takes precedence, so all jobs see later loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from daymark.sources import files
from daymark.sources.kept import has_committed_load, read_committed

USERS = "app_users"
DEVICES = "user_devices"
LIVE_META = "meta_information"
SNAPSHOTS = "meta_snapshots"

_KEY_VALUE_SCHEMA = (
    StructType()
    .add("meta_id", LongType())
    .add("meta_name", StringType())
    .add("meta_value", StringType())
    .add("modified_at", TimestampType())
)

SCHEMAS = {
    USERS: StructType()
    .add("id", LongType())
    .add("uuid", StringType())
    .add("reg_platform", StringType())
    .add("created_at", LongType())
    .add("status", IntegerType())
    .add("mobile", StringType())
    .add("email", StringType()),
    DEVICES: StructType()
    .add("user_id", StringType())
    .add("device_type", IntegerType())
    .add("device_id", StringType())
    .add("linked_at", LongType()),
    LIVE_META: _KEY_VALUE_SCHEMA,
    SNAPSHOTS: _KEY_VALUE_SCHEMA,
}

# The daily report requires only these columns.
REPORT_COLUMNS = {
    USERS: ("uuid", "reg_platform", "created_at", "status", "mobile", "email"),
    DEVICES: ("user_id", "device_type"),
    LIVE_META: ("meta_name", "meta_value"),
    SNAPSHOTS: ("meta_name", "meta_value", "modified_at"),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def check_schema(df: DataFrame, expected: StructType, name: str) -> DataFrame:
    """Validate column names and types, then return ``df``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    return df


def input_schema(
    name: str, required_columns: Sequence[str] | None = None
) -> StructType:
    """Return an input table's schema, limited to ``required_columns`` if given."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown input {name!r}; choose one of {', '.join(SCHEMAS)}")
    schema = SCHEMAS[name]
    return (
        schema
        if required_columns is None
        else StructType([schema[column] for column in required_columns])
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    required_columns: Sequence[str] | None = None,
    physical_name: str | None = None,
    plain: bool = False,
) -> DataFrame:
    """Read an input table from ``data_dir`` and validate ``required_columns`` (default: all).

    Pass ``physical_name`` if the table is stored under a different name. Set ``plain`` to read
    ``<name>.parquet`` even when a committed table supersedes it.
    """
    table = physical_name or name
    if not plain and has_committed_load(spark, f"{data_dir}/{table}"):
        df = read_committed(spark, f"{data_dir}/{table}")
    else:
        df = spark.read.parquet(table_path(data_dir, table))
    return check_schema(df, input_schema(name, required_columns), table)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return files.exists(spark, table_path(data_dir, name)) or has_committed_load(
        spark, f"{data_dir}/{name}"
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"
