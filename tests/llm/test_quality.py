"""Tests for quality metrics against a Python reference and for filtering synthetic junk text."""

import re
from collections import Counter

import pytest

from daymark.llm.corpus import read_documents, read_labels
from daymark.llm.cross_check import QUALITY_COUNTS_SQL
from daymark.llm.quality import assess_quality, fit_quality
from daymark.llm.queries import assess_quality_with_labels, quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    query_documents,
    make_df_with_conflicting_columns,
    random_text,
    split_ascii_words,
)
from tests.spark_tools import get_physical_plan, get_plan_operators
from tests.tables import make_df, nulls_last, collect_rows, sorted_rows

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_counts(doc_id, text):
    words = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def test_counts_match_python_reference_including_edge_cases(spark):
    def make_distinct_words(n):
        return " ".join(map(str, range(100, 100 + n)))

    texts = [
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \n<#>",
        "a b c d a b c",
        make_distinct_words(49),
    ]
    texts += [f"{make_distinct_words(25)}{' a' * n}" for n in (25, 26)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored = assess_quality(
        make_df_with_conflicting_columns(spark, rows), [0.0], 0.0
    ).select(*COUNT_COLUMNS, "kept", "words")
    expected = [
        (*counts, not counts[-1], "extra")
        for counts in (expected_counts(*row) for row in rows)
    ]
    assert sorted_rows(scored) == sorted(expected, key=nulls_last)


def test_rejects_junk_and_keeps_unlabelled_prose_of_any_length(spark):
    clean = [random_text(seed, 60 + seed % 9 * 200) for seed in range(200)]
    # Synthetic all-caps and symbol-heavy texts.
    junk = [random_text(seed, 400).upper() for seed in range(30)]
    junk += [random_text(seed, 200).replace(" ", " | ") for seed in range(30)]
    documents = make_df(spark, TEXTS_SCHEMA, enumerate(clean + junk))
    trusted_ids = make_df(
        spark, "doc_id bigint", [(None,), (0,), *((n,) for n in range(100))]
    )
    scored = assess_quality(documents, *fit_quality(documents, trusted_ids))
    assert sorted_rows(scored.where("kept").select("doc_id")) == [
        (n,) for n in range(200)
    ]


@pytest.mark.parametrize("copied_id", [427, 50], ids=["junk", "clean"])
def test_predictions_unchanged_with_one_third_unlabelled_duplicates(
    spark, large_dir, copied_id
):
    def predict(df):
        return sorted_rows(
            assess_quality_with_labels(df, labels).select("doc_id", "kept").distinct()
        )

    documents = read_documents(spark, large_dir).select("doc_id", "text")
    labels = read_labels(spark, large_dir)
    text = documents.where(f"doc_id = {copied_id}").first().text
    duplicates = make_df(spark, TEXTS_SCHEMA, [(-1, text)] * (documents.count() // 2))
    baseline = predict(documents)
    assert predict(documents.union(duplicates)) == [
        (-1, dict(baseline)[copied_id]),
        *baseline,
    ]


def test_threshold_is_calibrated_on_trusted_scores(spark):
    # Synthetic half-uppercase texts, plus enough spam to inflate all other scores.
    clean = [random_text(seed, 300) for seed in range(200)]
    junk = [
        f"{random_text(seed, 150)} {random_text(0, 150).upper()}"
        for seed in range(200, 220)
    ]
    spam = [f"{'BUY NOW ' * 600}{n}" for n in range(110)]
    documents = make_df(spark, TEXTS_SCHEMA, enumerate(clean + junk + spam))
    labels = make_df(spark, "doc_id bigint, quality int", [(n, 1) for n in range(100)])
    filtered = assess_quality_with_labels(documents, labels).where("kept")
    assert sorted_rows(filtered.select("doc_id")) == [(n,) for n in range(200)]


def test_score_is_mean_and_threshold_is_inclusive(spark):
    documents = make_df(
        spark,
        TEXTS_SCHEMA,
        [(1, random_text(1, 60)), (2, random_text(2, 6000)), (3, None)],
    )
    scored = assess_quality(documents, [-0.25] * 7, min_log_ratio=-0.25)
    assert collect_rows(scored.select("log_ratio", "kept")) == [(-0.25, True)] * 2 + [
        (0.0, False)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (None, None)]])
def test_model_is_neutral_without_trusted_documents(spark, rows):
    documents = make_df(spark, TEXTS_SCHEMA, rows)
    log_ratios, threshold = fit_quality(documents, documents.limit(0), buckets=4)
    assert log_ratios == [0.0] * 4
    assert threshold < 0
    assert assess_quality(documents, log_ratios, threshold).count() == len(rows)


def test_filter_evaluates_once_without_python_udfs_or_shuffle(spark, sample_dir):
    filtered = assess_quality(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), [0.0], 0.0
    ).where("kept")
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(filtered))
    assert get_plan_operators(filtered).count("slice(") == 1


def test_query_matches_reference_sql_and_agrees_with_labels(spark, sample_dir):
    scored = quality_verdicts(spark, sample_dir)
    assert sorted_rows(scored.select(*COUNT_COLUMNS)) == query_documents(
        QUALITY_COUNTS_SQL, sample_dir
    )
    labelled = scored.where("NOT base_failed").join(
        read_labels(spark, sample_dir), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled.selectExpr("quality", "int(kept)").groupBy("quality").avg("kept")
        )
    )
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.35
