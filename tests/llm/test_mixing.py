"""Tests for calibrated sampling against raking (iterative proportional fitting) in NumPy."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from daymark.llm import mixing
from daymark.llm.mixing import WeightedTarget, TemperedTarget, mix_to_targets
from daymark.llm.topics import with_tokens_and_topic
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_conflicting_columns,
    split_ascii_words,
)
from tests.spark_tools import get_physical_plan
from tests.tables import make_df, nulls_last, collect_rows, sorted_rows

ROWS = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"


def test_probabilities_and_sample_match_numpy_raking(spark):
    rng = np.random.default_rng(1)
    levels = ("abc", ("en", None), "xy")
    cells = rng.choice(
        12, 20_000, p=np.array([9, 4, 2, 1, 2, 2, 3, 1, 1, 2, 2, 3]) / 32
    )
    sizes = rng.integers(1, 50, len(cells))
    cell_keys = list(product(*levels))
    rows = [
        (n, *cell_keys[cell], int(size))
        for n, (cell, size) in enumerate(zip(cells, sizes))
    ]
    targets = {
        "source": TemperedTarget(0),
        "lang": WeightedTarget({"en": 3, None: 2}),
        "topic": TemperedTarget(0.5),
    }
    mixed = mix_to_targets(make_df(spark, ROWS, rows), targets, 0.3, tolerance=1e-4)
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(mixed))

    tokens = np.bincount(cells, sizes).reshape(3, 2, 2)
    weights = np.ones(3), np.array([3.0, 2.0]), np.sqrt(tokens.sum(axis=(0, 1)))
    raked = tokens.copy()
    for axis in [0, 1, 2] * 50:
        margin = np.moveaxis(raked, axis, -1)
        margin *= (
            0.3
            * tokens.sum()
            * weights[axis]
            / weights[axis].sum()
            / margin.sum(axis=(0, 1))
        )
    _, probabilities, is_sampled = np.array(
        sorted_rows(mixed.select("doc_id", "probability", "kept"))
    ).T
    assert probabilities == pytest.approx((raked / tokens).ravel()[cells], abs=1e-3)
    assert np.bincount(cells, sizes * is_sampled) == pytest.approx(
        raked.ravel(), rel=0.2
    )


def test_fully_samples_undersized_source_and_excludes_unlisted_source(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    token_counts = {"huge": 800, "middle": 150, "tiny": 10, "unlisted": 40}
    rows = [
        (n, source, None, None, size)
        for n, (source, size) in enumerate(token_counts.items())
    ]
    target = WeightedTarget({"huge": 1, "middle": 1, "tiny": 1, "absent": 5})
    mixed = mix_to_targets(make_df(spark, ROWS, rows), {"source": target}, 0.4)
    actual = dict(collect_rows(mixed.select("source", "probability")))
    assert actual == pytest.approx({"huge": 0.3, "middle": 1, "tiny": 1, "unlisted": 0})


def test_logs_conflicting_targets(spark, caplog):
    df = make_df(spark, ROWS, [(1, "a", "en", "x", 100), (2, "b", "de", "x", 100)])
    mix_to_targets(
        df, {"source": WeightedTarget({"a": 9, "b": 1}), "lang": TemperedTarget(0)}, 0.2
    )
    assert "targets missed by" in caplog.text


def test_handles_edge_case_rows(spark):
    documents = with_tokens_and_topic(
        make_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    )
    mixed = mix_to_targets(
        documents, {"topic": TemperedTarget(1), "cell": TemperedTarget(1)}, 0.5
    )
    actual = sorted_rows(
        mixed.select("doc_id", "n_tokens", "probability", "rate", "kept")
    )
    expected = [
        (n, len(split_ascii_words(t)), 0.5 if split_ascii_words(t) else 0.0, "extra")
        for n, t in EDGE_CASE_ROWS
    ]
    assert [row[:4] for row in actual] == sorted(expected, key=nulls_last)
    assert max(Counter(actual).values()) == 2


def test_empty_input_returns_no_rows(spark):
    assert mix_to_targets(
        make_df(spark, ROWS, []), {"source": TemperedTarget(0.5)}, 0.5
    ).isEmpty()


def test_assigns_topic_by_keyword_count_and_breaks_ties_by_name(spark):
    expected = {
        "Team coach law": "sport",
        "team team law": "law",
        "nothing": "general",
        None: "general",
    }
    result = with_tokens_and_topic(
        make_df(spark, "text string", [(text,) for text in expected])
    )
    assert dict(collect_rows(result.select("text", "topic"))) == expected
