"""Helpers for inspecting Spark query plans."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from daymark.session import settings


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan (the final plan, if executed) with untruncated scan filters."""
    return _capture_explain(df, "simple").split("== Initial Plan ==")[0]


def get_plan_operators(df: DataFrame) -> str:
    """Return operator details from the scans upwards, including expressions the plan tree omits."""
    return _capture_explain(df, "formatted").partition("\n\n")[2]


@contextmanager
def plans_of_writes() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the context, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path, **options):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def _capture_explain(df: DataFrame, mode: str) -> str:
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()
