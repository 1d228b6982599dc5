"""Round-trip tests for range-coded blocks and token files."""

import random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from daymark.llm.context_mixing import MAX_BLOCK
from daymark.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, stored_tokens
from daymark.llm.token_blocks import CorruptBlockError, decode_blocks, encode_blocks
from daymark.llm.token_files import read_token_files, write_token_files
from daymark.llm.vocabulary import read_tokenizer
from daymark.llm.word_table import WordTokenCache
from daymark.llm.word_tokenizer import text_encoder
from daymark.session import settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TEXTS_SCHEMA,
    make_df_with_conflicting_columns,
    random_text,
)
from tests.tables import make_df, nulls_last, collect_rows, sorted_rows

RNG = np.random.default_rng(0)
SEQUENCES = {
    "empty": [],
    "single": [7],
    "constant": [3] * 9000,
    "all new": range(MAX_BLOCK + 1),
    "uniform": RNG.integers(0, 50_000, 3 * MAX_BLOCK),
    "wide ids": RNG.integers(0, 300_000, 5000),
    "skewed": RNG.zipf(1.3, 50_000) % 49_000,
    "surprise after a long run": [1] * 4000 + [2, 1, 3] * 30,
}


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(WORD_TOKENIZER)


def bits_per_id(ids):
    return 8 * sum(map(len, encode_blocks(np.array(ids)))) / len(ids)


def expected_token_rows(rows, definition):
    tokenizer = Tokenizer.from_str(definition)
    offset = 0
    for doc_id, text in sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=nulls_last
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", SEQUENCES)
def test_blocks_round_trip_together_and_independently(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    blocks = encode_blocks(ids)
    assert decode_blocks(blocks).tolist() == ids.tolist()
    assert (
        decode_blocks(blocks[-1:]).tolist()
        == ids[(len(blocks) - 1) * MAX_BLOCK :].tolist()
    )
    assert encode_blocks(ids[:MAX_BLOCK]) == blocks[:1]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert (
        bits_per_id(rng.choice([10, 2000, 40_000], MAX_BLOCK, p=[0.5, 0.25, 0.25]))
        < 1.8
    )
    assert bits_per_id(np.tile(rng.permutation(32), 128)) < 0.5
    order_two_ids = [1, 1]
    while len(order_two_ids) < MAX_BLOCK:
        order_two_ids.append(sum(order_two_ids[-2:]) % 25)
    assert bits_per_id(order_two_ids) < 0.9


def test_order_two_model_compresses_block_with_many_contexts():
    phrase = np.random.default_rng(2).integers(0, 128, MAX_BLOCK // 4)
    assert bits_per_id(np.tile(phrase, 4)) < 6


def test_detects_bit_flip_or_truncation_at_every_offset():
    (block,) = encode_blocks(np.arange(40) % 9)
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                decode_blocks([corrupt_block])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cached_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    encode = text_encoder(read_tokenizer(name))
    fragments = [
        *"   \n\x1c\u00a0'.,!-<sJÉßİΣσ\u0301\u030c東1",
        "The",
        "'LL",
        "<|endoftext|>",
        "word",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(4000)]
    for batch in (texts, texts, [""], ["a\0", "a", "x" * 16, "x" * 17] * 2):
        actual = encode([text.encode() for text in batch]).to_arrow().to_pylist()
        assert actual == [tokenizer.encode(text).ids for text in batch]


def test_word_cache_returns_correct_ids_on_hash_collisions():
    def encode(word):
        return np.array([byte * 600 for byte in word], np.uint32).tobytes()

    cache = WordTokenCache(encode, slot_bits=2)
    texts = [random_text(n, 30).encode() for n in range(50)]
    for text in texts * 2:
        assert cache.encode([text]).values.tobytes() == b"".join(
            map(encode, text.split())
        )


def test_edge_case_rows_round_trip_in_order_across_files(spark, definition, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, random_text(n, 3000)) for n in range(150, 0, -1))]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_token_files(
            make_df_with_conflicting_columns(spark, rows),
            str(tmp_path),
            definition,
            2,
            tokens_per_file=1000,
        )
    assert len(list(tmp_path.glob("*.tokens"))) > 2
    (tmp_path / "part-of-a-lost-attempt.tokens").write_bytes(b"half a file")
    tokens_df = read_token_files(spark, str(tmp_path))
    assert sorted(collect_rows(tokens_df), key=lambda row: row[1]) == list(
        expected_token_rows(rows, definition)
    )


def test_rejects_overwrite_and_fails_on_corrupt_file(spark, definition, tmp_path):
    documents_df = make_df(spark, TEXTS_SCHEMA, [(1, "a few words")])
    output_dir = tmp_path / "it's 100% odd"
    write_token_files(documents_df, str(output_dir), definition, 2)
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(output_dir), definition, 2)
    (file,) = output_dir.glob("*.tokens")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_reads_back_empty(spark, definition, tmp_path):
    write_token_files(make_df(spark, TEXTS_SCHEMA, []), str(tmp_path), definition, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_tokens_checksums_match_reference_tokenizer(
    spark, sample_dir, definition
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = expected_token_rows(
        zip(documents["doc_id"], documents["text"]), definition
    )
    assert sorted_rows(stored_tokens(spark, sample_dir)) == [
        (*r[:3], crc32(r[3])) for r in expected
    ]
