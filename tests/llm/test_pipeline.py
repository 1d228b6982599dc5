"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daymark.llm.corpus import DOCUMENT_COLUMNS
from daymark.llm.queries import BYTE_TOKENIZER
from daymark.llm.vocabulary import read_tokenizer
from daymark.sinks.results import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_df_with_conflicting_columns,
    random_text,
)
from tests.tables import make_df, nulls_last, collect_rows, sorted_rows

STAGES = dict(corpus_pipeline.STAGES)
HEADER = "Subscribe to the made-up newsletter of this site today"
ALL_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


def without(*excluded_ids):
    ids = list(ALL_IDS)
    for doc_id in excluded_ids:
        ids.remove(doc_id)
    return ids


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, monkeypatch):
    texts = {n: f"{HEADER}\n{random_text(n, 150)}" for n in range(80)}
    # Add a too-short text, an exact duplicate and a near-duplicate with different line breaks.
    texts |= {80: "short", 81: texts[1], 82: random_text(2, 150).replace("a ", "a\n")}
    rows = [(n, text, "en", f"s{n % 2}", len(text)) for n, text in texts.items()]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs, name: outputs.setdefault(name, stage(docs, name)),
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path))

    filtered, line_deduped, near_deduped, mixed = (
        dict(collect_rows(outputs[name].select("doc_id", "text")))
        for name in list(STAGES)[:4]
    )
    assert filtered.keys() == texts.keys() - {80}
    assert line_deduped.keys() == filtered.keys() - {81}
    assert (line_deduped[0], line_deduped[1]) == (texts[0], random_text(1, 150))
    assert near_deduped.keys() == line_deduped.keys() - {82}
    assert mixed.items() < near_deduped.items()
    assert 25 < len(mixed) < 55
    assert outputs["source_mixing"].where("n_chars != length(text)").isEmpty()
    tokenizer = Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))
    expected = {doc_id: tokenizer.encode(text).ids for doc_id, text in mixed.items()}
    assert dict(collect_rows(tokens.select("doc_id", "ids"))) == expected


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [2**63 - 1]),
        ("line_dedup", without(-4, None)),
        ("near_dedup", without(-4, -3, None)),
        ("source_mixing", None),
        ("bpe_encoding", ALL_IDS),
    ],
)
def test_stage_handles_edge_cases_and_extra_columns(spark, tmp_path, name, kept):
    documents = make_df_with_conflicting_columns(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    result = STAGES[name](spark, documents, str(tmp_path))
    assert name == "bpe_encoding" or tuple(result.columns) == DOCUMENT_COLUMNS
    actual = sorted_rows(result.select("doc_id"))
    if kept is None:
        assert {doc_id for (doc_id,) in actual} <= set(without(-(2**63), -7, -6))
    else:
        assert actual == sorted(zip(kept), key=nulls_last)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
