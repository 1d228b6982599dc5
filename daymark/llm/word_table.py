"""Vectorized lookup of per-word token ids for batches of texts."""

from collections.abc import Callable, Sequence

import numpy as np

from daymark.llm.ragged import Ragged
from daymark.llm.shingles import GOLDEN_GAMMA

# Slot layout: the space-padded word, its token ids, then the token count.
_KEY_BYTES = 16
_MAX_IDS = 7
_SLOT_DTYPE = np.dtype([("key", "<u8", 2), ("ids", "<u2", _MAX_IDS), ("n_ids", "<u2")])

_IS_IN_WORD = np.arange(_KEY_BYTES) < np.arange(_KEY_BYTES + 1)[:, None]
_KEY_MASKS = (_IS_IN_WORD * np.uint8(255)).view("<u8")
_SPACES = np.frombuffer(b" " * 8, "<u8")[0]


class WordTokenCache:
    """A fixed-size, direct-mapped cache in which a hash collision evicts the existing entry.

    Each slot stores the full word, so there are no false hits. The ``encode`` callback returns the
    packed 32-bit token ids of a word that is not cached or does not fit in a slot.
    """

    def __init__(self, encode: Callable[[bytes], bytes], slot_bits: int = 22) -> None:
        self._encode = encode
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(1 << slot_bits, _SLOT_DTYPE)

    def encode(self, texts: Sequence[bytes]) -> Ragged:
        """Split each text on ASCII whitespace and concatenate the token ids of its words."""
        buffer = b" ".join([b"", *texts, b" " * _KEY_BYTES])
        starts, ends = _find_word_boundaries(buffer)
        keys = _pack_word_keys(buffer, starts, np.minimum(ends - starts, _KEY_BYTES))
        hashes = (keys[:, 0] * GOLDEN_GAMMA).byteswap() + keys[:, 1]
        slot_indices = (hashes * GOLDEN_GAMMA >> self._shift).view(np.int64)
        slots = self._slots.take(slot_indices)

        fits_key = ends - starts <= _KEY_BYTES
        is_mismatch = slots["key"][:, 0] != keys[:, 0]
        misses = np.flatnonzero(
            is_mismatch | (slots["key"][:, 1] != keys[:, 1]) | ~fits_key
        )
        words = map(
            buffer.__getitem__,
            map(slice, starts[misses].tolist(), ends[misses].tolist()),
        )
        encoded_misses = Ragged.unpacked(list(map(self._encode, words)), np.uint32)
        self._remember(
            slot_indices[misses], keys[misses], encoded_misses, fits_key[misses]
        )

        ids = _merge_hits_and_misses(slots, misses, encoded_misses)
        text_ends = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return Ragged(ids.values, np.diff(ids.offsets()[text_ends]))

    def _remember(
        self,
        slot_indices: np.ndarray,
        keys: np.ndarray,
        ids: Ragged,
        cacheable: np.ndarray,
    ) -> None:
        cacheable = (
            cacheable
            & (ids.sizes <= _MAX_IDS)
            & (Ragged(ids.values >> 16, ids.sizes).sums() == 0)
        )
        slots = np.zeros(cacheable.sum(), _SLOT_DTYPE)
        slots["key"], slots["n_ids"] = keys[cacheable], ids.sizes[cacheable]
        is_used = np.arange(_MAX_IDS) < slots["n_ids"][:, None]
        slots["ids"][is_used] = ids.values[np.repeat(cacheable, ids.sizes)]
        self._slots.put(slot_indices[cacheable], slots)


def _find_word_boundaries(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(buffer, np.uint8)
    is_space = (raw == ord(" ")) | ((raw >= ord("\t")) & (raw <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2] + 1, boundaries[1::2] + 1


def _pack_word_keys(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack each word's bytes into two integers. Spaces map to 0, so no word has an all-zero key."""
    windows = np.ndarray(
        len(buffer) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", buffer, strides=(1,)
    )
    keys = windows[starts].view("<u8").reshape(-1, 2) ^ _SPACES
    keys &= _KEY_MASKS.take(sizes, axis=0)
    return keys


def _merge_hits_and_misses(
    slots: np.ndarray, misses: np.ndarray, encoded_misses: Ragged
) -> Ragged:
    """Return each word's token ids, from its slot on a hit or ``encoded_misses`` on a miss."""
    slots_u16 = slots.view("<u2")
    slot_stride = _SLOT_DTYPE.itemsize // 2
    sizes = slots["n_ids"].astype(np.int64)
    sizes[misses] = encoded_misses.sizes
    offsets = np.cumsum(sizes) - sizes
    gather_indices = np.repeat(
        np.arange(_KEY_BYTES // 2, len(slots_u16), slot_stride) - offsets, sizes
    )
    gather_indices += np.arange(len(gather_indices))
    ids = slots_u16.take(gather_indices, mode="clip").astype(np.uint32)
    miss_shifts = np.repeat(
        offsets[misses] - encoded_misses.offsets()[:-1], encoded_misses.sizes
    )
    ids[miss_shifts + np.arange(len(miss_shifts))] = encoded_misses.values
    return Ragged(ids, sizes)
