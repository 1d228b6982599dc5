"""Byte-level BPE encoding and decoding.

All three operators take the JSON contents of a tokenizer file and run row by row with no shuffle.
Null texts and lists are treated as empty, and no truncation or padding is applied. Each input row
produces one output row regardless of its ``doc_id``; other columns are ignored.
"""

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from daymark.llm.id_cache import IdCache
from daymark.llm.prefix_encoder import PrefixEncoder
from daymark.llm.ragged import Ragged
from daymark.llm.tasks import Columns, map_batches
from daymark.llm.text_pieces import pretokenize
from daymark.llm.vocabulary import from_symbols

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids``. Special tokens in the text map to their own ids."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _get_codec(tokenizer).encode(batch["text"]).to_arrow()

    return map_batches(
        documents.select("doc_id", "text"),
        encode_batch,
        "doc_id bigint, ids array<int>",
    )


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, including special tokens.

    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _get_codec(tokenizer).decode(
            Ragged.from_arrow(batch["ids"])
        )

    non_null_ids = encoded.selectExpr("doc_id", "array_compact(ids) AS ids")
    return map_batches(non_null_ids, decode_batch, "doc_id bigint, text string")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        ids = _get_codec(tokenizer).encode(batch["text"])
        return batch["doc_id"], ids.to_arrow(), _get_codec(tokenizer).decode(ids)

    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_batches(documents.select("doc_id", "text"), round_trip_batch, schema)


class ByteLevelCodec:
    """A BPE codec whose lookup tables are built once per Python worker and reused across tasks."""

    def __init__(self, tokenizer: str) -> None:
        config = json.loads(tokenizer)
        _require_plain_byte_level(config)
        model = config["model"]
        token_to_id = {
            from_symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        encoder = PrefixEncoder(
            (from_symbols(left), from_symbols(right)) for left, right in merges
        )
        packed_ids = [_pack_token_id(token_to_id[token]) for token in encoder.tokens]
        self._cache = IdCache(
            lambda pretoken: b"".join(
                [packed_ids[i] for i in encoder.encode(pretoken.encode())]
            )
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        self._spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as a sequence of token ids."""
        return Ragged.unpacked(
            [self._encode(text or "") for text in texts.to_pylist()], np.int32
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each sequence of token ids to text."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets(), self._spellings.take(ids.values)
        )
        return [
            raw.decode(errors="replace")
            for raw in pc.binary_join(tokens, b"").to_pylist()
        ]

    def _encode(self, text: str) -> bytes:
        return b"".join(
            (
                _pack_token_id(self._added[part])
                if i % 2
                else self._cache.join(pretokenize(part))
            )
            for i, part in enumerate(self._at_added.split(text))
        )


@lru_cache(maxsize=1)
def _get_codec(tokenizer: str) -> ByteLevelCodec:
    return ByteLevelCodec(tokenizer)


def _pack_token_id(token_id: int) -> bytes:
    return array("i", [token_id]).tobytes()


def _require_plain_byte_level(config: dict) -> None:
    """Raise ``ValueError`` for unsupported tokenizer settings that would change the token ids."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(name) for name in _MODEL_OPTIONS),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in _ADDED_TOKEN_OPTIONS
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
