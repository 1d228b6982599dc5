"""Ragged arrays: variable-length sequences in one flat array, for vectorized batch processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array, stored as concatenated ``values`` and per-sequence ``sizes``."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray], dtype: type) -> "Ragged":
        """Build a ragged array by concatenating separate arrays."""
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        return cls(np.concatenate([np.empty(0, dtype), *sequences]), sizes)

    @classmethod
    def unpacked(cls, sequences: Sequence[bytes], dtype: type) -> "Ragged":
        """Deserialize sequences from packed byte buffers."""
        values = np.frombuffer(b"".join(sequences), dtype)
        n_bytes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        return cls(values, n_bytes // values.itemsize)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert from an Arrow list column, treating null as empty."""
        return cls(lists.flatten().to_numpy(), list_sizes(lists))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets(), pa.int32()), self.values
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets().tolist())
        )

    def offsets(self) -> np.ndarray:
        """Return the start offset of each sequence, followed by the end offset of the last."""
        return np.concatenate([[0], np.cumsum(self.sizes)])

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence of integers or booleans."""
        sums = np.zeros(len(self), np.int64)
        non_empty = np.flatnonzero(self.sizes)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets()[non_empty], dtype=np.int64
        )
        return sums

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each sequence with a boolean mask."""
        return Ragged(self.values[mask], Ragged(mask, self.sizes).sums())

    def sorted(self) -> "Ragged":
        """Return a copy with each sequence sorted in ascending order."""
        ordered = Ragged(self.values.copy(), self.sizes)
        for sequence in ordered:
            sequence.sort()
        return ordered

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a sequence or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        np.not_equal(self.values[1:], self.values[:-1], out=is_start[1:-1])
        is_start[self.offsets()] = True
        return is_start[:-1]

    def distinct(self) -> "Ragged":
        """Return a copy with each sequence deduplicated and sorted in ascending order."""
        ordered = self.sorted()
        return ordered.where(ordered.run_starts())


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the vocabulary of distinct words, and each text as indices into that vocabulary.

    Texts are split on ASCII whitespace. A null text has no words.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Ragged(encoded.indices.to_numpy(), list_sizes(tokens))
    # Leading or trailing whitespace produces an empty token.
    empty_id = encoded.dictionary.index("").as_py()
    return encoded.dictionary, (
        words if empty_id < 0 else words.where(words.values != empty_id)
    )
