"""Tests for exact deduplication within and across batches."""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daymark.llm.cross_check import EXACT_DUPLICATES_SQL
from daymark.llm.digest_index import DigestIndex
from daymark.llm.queries import exact_duplicates
from daymark.sinks.catalog import TableLocation
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    query_documents,
    make_df_with_conflicting_columns,
    split_ascii_words,
)
from tests.spark_tools import get_physical_plan
from tests.tables import make_df, nulls_last, sorted_rows


@pytest.fixture
def index(spark, location):
    return DigestIndex(spark, location, buckets=3)


def test_keeps_longest_duplicate_including_edge_cases(spark, index):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b"),
        (2, "a\t\tb"),
        (3, "ab  "),
        (4, "a\u00a0b"),
        (5, "A b"),
    ]
    expected = []
    for doc_id, text in rows:
        normalized = "".join(split_ascii_words(text))
        matches = [
            (-len(t or ""), n is None, n)
            for n, t in rows
            if "".join(split_ascii_words(t)) == normalized
        ]
        keep_id = min(matches)[2]
        digest = sha256(normalized.encode()).hexdigest()
        expected.append((doc_id, keep_id, len(matches), doc_id == keep_id, digest))
    assert sorted_rows(
        index.add(make_df_with_conflicting_columns(spark, rows))
    ) == sorted(expected, key=nulls_last)


def test_index_survives_table_drop_and_deduplicates_later_batches(
    spark, index, location
):
    assert index.add(make_df(spark, TEXTS_SCHEMA, [])).isEmpty()
    index.add(make_df(spark, TEXTS_SCHEMA, [(10 + n, f"text{n}") for n in range(30)]))
    spark.sql(f"DROP TABLE {location.name}")
    reopened = DigestIndex(spark, location, buckets=99)
    batch_df = make_df(spark, TEXTS_SCHEMA, [(1, "text   0"), (2, "new"), (3, "new ")])
    for _ in range(2):
        result = reopened.add(batch_df).select("doc_id", "keep_id", "kept")
        assert sorted_rows(result) == [(1, 10, False), (2, 3, False), (3, 3, True)]
    assert (reopened.buckets, reopened.read().count()) == (3, 31)

    target = TableLocation(
        f"{location.folder}-copy", location.database, f"{location.table}_copy"
    )
    assert sorted_rows(reopened.copy_to(target, buckets=2).read()) == sorted_rows(
        reopened.read()
    )
    assert len(list(Path(target.folder).glob("*.parquet"))) == 2
    for file in Path(location.folder).parent.glob("*/*.parquet"):
        digests = pq.read_table(file)["digest"].to_pylist()
        assert digests == sorted(digests)


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index):
    plan = get_physical_plan(index.unseen(make_df(spark, "digest binary", [(b"1",)])))
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_rejects_table_registered_at_different_path(spark, index, location):
    with pytest.raises(ValueError, match="is not the index at"):
        DigestIndex(
            spark,
            TableLocation(f"{location.folder}-2", location.database, location.table),
        )


def test_query_matches_reference_sql(spark, sample_dir):
    assert sorted_rows(exact_duplicates(spark, sample_dir)) == query_documents(
        EXACT_DUPLICATES_SQL, sample_dir
    )
