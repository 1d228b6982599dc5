"""Helpers for comparing Spark results with DuckDB SQL over the same Parquet files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daymark.sources.tables import SCHEMAS
from tests.tables import nulls_last, sorted_rows

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the four input tables registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{pattern}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = sorted(relation.fetchall(), key=nulls_last)
    actual = sorted_rows(result)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
