"""Convert texts to word or character shingles (overlapping n-grams), each hashed to 64 bits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from daymark.llm.ragged import Ragged, split_words

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection with uniform pseudorandom output."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_range(hashes: np.ndarray, bound: int) -> np.ndarray:
    """Map the upper 32 bits of each hash to a uniform integer in ``[0, bound)``."""
    scaled = (hashes >> np.uint64(32)).view(np.int64)
    scaled *= bound
    scaled >>= 32
    return scaled


def word_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each ASCII-lowercased text's shingles of ``width`` words, keeping duplicates."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return _hash_windows(Ragged(hashes[words.values], words.sizes), width)


def character_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's shingles of ``width`` code points, keeping duplicates.

    Texts are trimmed and ASCII-lowercased first.
    """
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(texts.fill_null("")))
    strings = normalized.to_numpy(zero_copy_only=False)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    return _hash_windows(Ragged(code_points + np.uint64(1), sizes), width)


def _hash_windows(symbols: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` symbols, zero-padding shorter non-empty sequences."""
    padding = np.where(symbols.sizes > 0, np.maximum(width - symbols.sizes, 0), 0)
    values = symbols.values
    sizes = symbols.sizes + padding
    if padding.any():
        values = np.insert(values, np.repeat(symbols.offsets()[1:], padding), 0)
    hashes = values.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += values[offset:]
    is_full_window = np.ones(len(hashes), bool)
    is_full_window[np.cumsum(sizes[sizes > 0])[:, None] - np.arange(1, width)] = False
    return Ragged(mix64(hashes[is_full_window]), np.maximum(sizes - width + 1, 0))
