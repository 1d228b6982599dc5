"""Tests for the corpus job CLI."""

from daymark.cli import main
from daymark.llm.__main__ import JOBS
from tests.llm.corpora import TEXTS_SCHEMA
from tests.tables import make_df, sorted_rows


def test_command_writes_output(spark, location, tmp_path):
    make_df(spark, TEXTS_SCHEMA, [(1, "a"), (2, "a ")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    index = f"{location.database}.{location.table}={location.folder}"
    command = f"exact-duplicates --data-dir {tmp_path} --location {index} --save-to {tmp_path}/out"
    main(command.split(), JOBS)
    result = spark.read.parquet(f"{tmp_path}/out").select("doc_id", "kept")
    assert sorted_rows(result) == [(1, False), (2, True)]
