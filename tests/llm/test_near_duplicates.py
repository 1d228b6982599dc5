"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from functools import partial

import pyarrow as pa
import pytest

from daymark.llm import buckets, linking
from daymark.llm.cross_check import NEAR_DUPLICATE_GROUPS_SQL
from daymark.llm.jaccard import Similarity
from daymark.llm.linking import BucketSkewConfig, find_similar_groups
from daymark.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from daymark.llm.queries import near_duplicates
from daymark.llm.shingles import word_shingles
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    ascii_lower,
    query_documents,
    make_df_with_conflicting_columns,
    replace_random_words,
    groups_by_brute_force,
    random_text,
    split_ascii_words,
)
from tests.spark_tools import get_physical_plan
from tests.tables import make_df, nulls_last, sorted_rows

FOUR_GRAM_SIMILARITY = Similarity(partial(word_shingles, width=4), 80)


def shingle_set(text, width=4):
    words = split_ascii_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def make_near_duplicate_texts():
    """Build variants around the threshold, an overlap chain, templated texts and boundary pairs."""
    base = random_text(1, 120)
    words = random_text(2, 400).split()
    template = random_text(3, 100)
    sizes = [("a", 103), ("a", 83), ("b", 103), ("b", 82)]
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes
    ]
    return [
        *(replace_random_words(base, seed, 1 + seed % 5) for seed in range(60)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
        *(f"{template} {random_text(seed, seed % 40)}" for seed in range(100, 160)),
        *boundary_texts,
        base,
        base.upper(),
    ]


def group_in_single_bucket(spark, texts, skew_config):
    df = make_df(spark, "node bigint, text string", enumerate(texts))
    members = df.selectExpr("0L AS key", "node")
    return find_similar_groups(
        members, lambda nodes: df.join(nodes, "node"), FOUR_GRAM_SIMILARITY, skew_config
    )


def test_groups_match_brute_force_including_edge_cases(spark):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    shingle_sets = {i: shingle_set(text) for i, (_, text) in enumerate(rows)}
    expected = []
    for i, group in groups_by_brute_force(shingle_sets).items():
        min_id = min(
            (rows[j][0] for j in group if rows[j][0] is not None), default=None
        )
        expected.append(
            (rows[i][0], len(shingle_sets[i]), min_id, min_id == rows[i][0], len(group))
        )
    actual = find_near_duplicate_groups(
        make_df_with_conflicting_columns(spark, rows), shingle_words=4
    )
    assert sorted_rows(actual) == sorted(expected, key=nulls_last)


@pytest.mark.parametrize(
    "crowding",
    [
        BucketSkewConfig(few_strays=999),
        BucketSkewConfig(0, 999, block_rows=9),
        BucketSkewConfig(0, 0, block_bytes=9000),
    ],
    ids=["pairs", "blocks", "loners first"],
)
def test_each_skewed_bucket_strategy_matches_brute_force(spark, crowding):
    texts = make_near_duplicate_texts()
    groups = groups_by_brute_force(dict(enumerate(map(shingle_set, texts))))
    expected = [(node, min(group)) for node, group in groups.items() if len(group) > 1]
    assert sorted_rows(group_in_single_bucket(spark, texts, crowding)) == expected


def test_templated_pages_skip_block_comparison(spark, monkeypatch):
    row_counts = []
    original = linking._merges_by_block

    def spy_merges_by_block(members, *args):
        row_counts.append(members.count())
        return original(members, *args)

    monkeypatch.setattr(linking, "_merges_by_block", spy_merges_by_block)
    pages = [
        f"{random_text(1, 100)} p{seed} {random_text(seed, 14)}"
        for seed in range(2, 2500)
    ]
    assert group_in_single_bucket(spark, pages, BucketSkewConfig()).isEmpty()
    assert row_counts == [0]


def test_hot_bucket_key_is_distributed_across_shards(monkeypatch):
    monkeypatch.setattr(buckets, "_GATHERED_BYTES", 1)
    batches = (
        pa.record_batch(
            {"node": range(start, start + 500), "keys": [[0x1234567890ABCDEF]] * 500}
        )
        for start in range(0, 20_000, 500)
    )
    shard_sizes = {}
    for shards, _, nodes in buckets._partition_by_shard(batches, shards=64):
        for shard, packed in zip(shards, nodes):
            assert len(packed) // 8 >= 2
            shard_sizes[shard] = shard_sizes.get(shard, 0) + len(packed) // 8
    assert sum(shard_sizes.values()) == 20_000
    assert max(shard_sizes.values()) < 3_000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(5, 200)
    documents = make_df_with_conflicting_columns(
        spark,
        [
            (2, replace_random_words(text, 1, 1)),
            (1, text),
            (1, text),
            (3, None),
            (4, None),
        ],
    )
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert sorted_rows(result.select("doc_id", "kept")) == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
    ]


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    unique_rows = [(n, random_text(n, 30)) for n in range(20)]
    result = drop_near_duplicates(
        make_df_with_conflicting_columns(
            spark, [*unique_rows, *[(None, random_text(99, 30))] * 500]
        )
    )
    assert sorted_rows(result.select("doc_id", "text")) == [
        *unique_rows,
        (None, random_text(99, 30)),
    ]
    assert "partial_first" in get_physical_plan(result)
    assert "Window" not in get_physical_plan(result)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_df(spark, TEXTS_SCHEMA, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
    assert sorted_rows(near_duplicates(spark, sample_dir)) == expected
