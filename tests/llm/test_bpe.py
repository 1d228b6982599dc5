"""Tests for byte-pair encoding against a naive reference and the ``tokenizers`` library."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from daymark.llm import bpe
from daymark.llm.id_cache import IdCache
from daymark.llm.prefix_encoder import PrefixEncoder
from daymark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_digests
from daymark.llm.text_pieces import pretokenize
from daymark.llm.vocabulary import read_tokenizer, to_symbols
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    make_df_with_conflicting_columns,
)
from tests.tables import make_df, nulls_last, collect_rows, sorted_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def reference_bpe_merge(piece, merges):
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(parts))
        if pair in merges
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 20:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    encoder = PrefixEncoder(merges)
    for size in range(60):
        piece = bytes(rng.choices(b"aaab", k=size))
        assert [
            encoder.tokens[token_id] for token_id in encoder.encode(piece)
        ] == reference_bpe_merge(piece, merges)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before the merges"):
        PrefixEncoder([(b"ab", b"c"), (b"a", b"b")])


def test_pretokenize_matches_library_across_unicode(library):
    for start in [*range(0, 0xD800, 256), *range(0xE000, 0x33500, 256)]:
        text = "".join(
            f"a{char}1{char}!{char}" for char in map(chr, range(start, start + 256))
        )
        expected = [piece for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [to_symbols(piece.encode()) for piece in pretokenize(text)] == expected


def test_token_ids_match_library_on_edge_case_texts(definition, library):
    rng = random.Random(1)
    parts = [
        *" \n\t\r\x1c\x85\u00a0'sdmaé東😀1٣.!-",
        "'ll",
        "'RE",
        "  ",
        "<|endoftext|>",
        "<|",
        "the",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    codec = bpe.ByteLevelCodec(definition)
    ids = codec.encode(pa.array(texts))
    assert ids.to_arrow().to_pylist() == [library.encode(text).ids for text in texts]
    assert codec.decode(ids) == texts


def test_edge_case_rows_round_trip(spark, definition, library):
    encoded = bpe.encode_texts(
        make_df_with_conflicting_columns(spark, EDGE_CASE_ROWS), definition
    )
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [(doc_id, library.encode(text).ids) for doc_id, text in rows]
    assert sorted_rows(encoded) == sorted(expected, key=nulls_last)
    assert sorted_rows(bpe.decode_ids(encoded, definition)) == sorted(
        rows, key=nulls_last
    )


def test_decode_matches_library_on_malformed_sequences(spark, definition, library):
    truncated = library.encode("a😀").ids[:-1]
    df = make_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, [*truncated, 10**6, None, -1]), (2, None)],
    )
    assert collect_rows(bpe.decode_ids(df, definition)) == [
        (1, library.decode(truncated)),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark, definition):
    assert bpe.round_trip(make_df(spark, TEXTS_SCHEMA, []), definition).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.ByteLevelCodec(read_tokenizer(WORD_TOKENIZER))


def test_cache_does_not_exceed_capacity():
    cache = IdCache(str.encode, capacity=16)
    words = [str(n) for n in range(100)]
    assert cache.join(words * 2) == "".join(words * 2).encode()
    assert len(cache) <= 16


def test_bpe_digests_match_library(spark, sample_dir, library):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(row["text"]).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted_rows(bpe_digests(spark, sample_dir)) == sorted(expected)
