"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

import random

from daymark.llm.corpus import WHITE_SPACE
from daymark.llm.fuzzy_lines import drop_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    ascii_lower,
    make_df_with_conflicting_columns,
    replace_random_words,
    groups_by_brute_force,
    random_text,
)
from tests.tables import make_df, nulls_last, sorted_rows

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped_lines")


def shingle_set(line):
    normalized = ascii_lower(line.strip(WHITE_SPACE))
    return {
        normalized[i : i + 7] for i in range(max(len(normalized) - 6, 1)) if normalized
    }


def test_keeps_first_line_of_each_duplicate_group(spark):
    rng = random.Random(1)
    words = random_text(9, 200).split()
    line_pool = [
        *(
            replace_random_words(random_text(seed % 4, 50), seed, seed % 7)
            for seed in range(150)
        ),
        *(" ".join(words[start : start + 60]) for start in range(0, 120, 4)),
        *(random_text(seed, 12) for seed in range(100, 200)),
        *["Home", " HOME\r", "", "  "] * 10,
    ]
    documents = [rng.choices(line_pool, k=rng.randint(1, 8)) for _ in range(90)]
    lines = {
        (doc_id, i): line
        for doc_id, doc in enumerate(documents)
        for i, line in enumerate(doc)
    }
    groups = groups_by_brute_force(
        {key: shingle_set(line) for key, line in lines.items()}
    )
    expected = []
    for doc_id, doc in enumerate(documents):
        retained = [
            line for i, line in enumerate(doc) if min(groups[doc_id, i]) == (doc_id, i)
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(doc), len(doc) - len(retained))
        )
    df = make_df(spark, TEXTS_SCHEMA, enumerate(map("\n".join, documents))).repartition(
        4
    )
    assert sorted_rows(drop_repeated_lines(df)) == expected


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    repeated_lines = "\n".join(["again"] * 20_000)
    deduplicated = drop_repeated_lines(
        make_df_with_conflicting_columns(spark, [*EDGE_CASE_ROWS, (5, repeated_lines)])
    )
    expected = [(5, "again", 20_000, 19_999, "extra")]
    for doc_id, text in EDGE_CASE_ROWS:
        is_duplicate = text == "Tie" and doc_id != -5
        n_lines = 0 if text is None else text.count("\n") + 1
        expected.append(
            (doc_id, "" if is_duplicate else text, n_lines, int(is_duplicate), "extra")
        )
    assert sorted_rows(deduplicated.select(*RESULT_COLUMNS, "kept")) == sorted(
        expected, key=nulls_last
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_df(spark, TEXTS_SCHEMA, [])).isEmpty()
