"""Encode texts with the ``tokenizers`` library, caching token ids per word."""

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from daymark.llm.id_cache import IdCache
from daymark.llm.ragged import Ragged
from daymark.llm.vocabulary import to_symbols
from daymark.llm.word_table import WordTokenCache

# A simple word is Latin-1 letters (unchanged by NFC) with optional trailing punctuation.
_LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = b'!"#$%&()*+,-./:;?'

_PROBE_TEXT = (
    " It's  ten o'clock,\tisn't it?!\r\n\v\f12,5 ΟΔΟΣ é ́x İ 東京 a b "
    + " ".join(
        f"{char} A{char} a{char}{char}z. word{char}{char}"
        for char in map(chr, range(256))
    )
)


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> Callable[[Sequence[bytes]], Ragged]:
    """Return a UTF-8 text encoder that adds no special tokens. Built once per worker.

    ``tokenizer`` is any tokenizer serialized as JSON. If it discards whitespace, token ids are
    cached per word. If it also only lowercases simple words and splits off their punctuation, those
    words go directly to its model. A fast path is used only if it matches the library's output on a
    probe text covering all relevant characters.
    """
    hf_tokenizer = Tokenizer.from_str(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    tokenize = hf_tokenizer.model.tokenize

    def encode_with_pipeline(text: bytes) -> bytes:
        return array(
            "I", hf_tokenizer.encode(text.decode(), add_special_tokens=False).ids
        ).tobytes()

    def encode_letters(lowercased: str) -> bytes:
        symbols = (
            lowercased if lowercased.isascii() else to_symbols(lowercased.encode())
        )
        return array("I", [token.id for token in tokenize(symbols)]).tobytes()

    def encode_with_model(word: bytes) -> bytes:
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha() or _LATIN_LETTERS.fullmatch(letters.decode()):
            return (
                letters_cache[letters.decode().lower()]
                + fallback_cache[word[len(letters) :]]
            )
        return fallback_cache[word]

    letters_cache = IdCache(encode_letters, capacity=690_000)
    fallback_cache = IdCache(encode_with_pipeline, capacity=50_000)
    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [_PROBE_TEXT, *added_tokens, *(f"x{content}s" for content in added_tokens)]
    ).encode()
    for encode_word in (encode_with_model, encode_with_pipeline):
        if b"".join(map(encode_word, probe.split())) == encode_with_pipeline(probe):
            return WordTokenCache(encode_word).encode
    return lambda texts: Ragged.unpacked(
        [encode_with_pipeline(text) for text in texts], np.uint32
    )
