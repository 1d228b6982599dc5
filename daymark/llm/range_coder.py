"""Vectorized arithmetic coding of many independent streams, with one array element per stream.

A symbol is represented by the interval ``[low, low + width)`` within ``[0, total)``. Each stream's
range is renormalized in 32-bit words to stay between 2**30 and 2**62, allowing totals up to 2**22.
"""

import numpy as np

from daymark.llm.ragged import Ragged

_FULL_RANGE = 1 << 62
_MIN_RANGE = 1 << 30
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1


class RangeEncoder:
    """Encodes each stream as one multi-word integer, the sum of all its interval offsets."""

    def __init__(self, n_streams: int, max_symbols: int) -> None:
        self._range = np.full(n_streams, _FULL_RANGE)
        self._offset = np.zeros(n_streams, np.int64)
        self._sums = np.zeros((max_symbols + 2, n_streams), np.int64)
        self._place = np.arange(n_streams) + n_streams

    def put(self, low: np.ndarray, width: np.ndarray, total: np.ndarray) -> None:
        """Encode one symbol per stream by narrowing its range to the symbol's interval."""
        unit = self._range // total
        self._offset += unit * low
        self._range = unit * width
        underflow = (self._range < _MIN_RANGE).nonzero()[0]
        positions = self._place[underflow]
        self._sums.put(positions, self._offset[underflow])
        self._place[underflow] = positions + len(unit)
        self._offset[underflow] = 0
        self._range[underflow] <<= _WORD_BITS

    def finish(self) -> list[np.ndarray]:
        """Propagate all carries and return the encoded words of each stream."""
        self._sums.put(self._place, self._offset)
        sizes = self._place // len(self._place) + 1
        digits = self._sums[: sizes.max()]
        for position in range(len(digits) - 1, 0, -1):
            digits[position - 1] += digits[position] >> _WORD_BITS
            digits[position] &= _WORD_MASK
        return [
            words[:size]
            for words, size in zip(digits.T.astype("<u4", order="C"), sizes)
        ]


class RangeDecoder:
    """Mirrors the encoder: ``peek`` locates each stream's next symbol, and ``take`` consumes it."""

    def __init__(self, streams: Ragged) -> None:
        self._words = streams.values
        starts = streams.offsets()[:-1]
        self._range = self._unit = np.full(len(streams), _FULL_RANGE)
        self._code = (
            self._words[starts].astype(np.int64) << _WORD_BITS | self._words[starts + 1]
        )
        self._place = starts + 2

    def peek(self, total: np.ndarray) -> np.ndarray:
        """Return a value in ``[0, total)`` within the interval of each stream's next symbol."""
        self._unit = self._range // total
        return self._code // self._unit

    def take(self, low: np.ndarray, width: np.ndarray) -> None:
        """Consume the symbols whose intervals contain the values from the last ``peek``."""
        self._code -= self._unit * low
        self._range = self._unit * width
        underflow = (self._range < _MIN_RANGE).nonzero()[0]
        positions = self._place[underflow]
        self._code[underflow] = (
            self._code[underflow] << _WORD_BITS | self._words[positions]
        )
        self._place[underflow] = positions + 1
        self._range[underflow] <<= _WORD_BITS
