"""Densified one-permutation MinHash signatures, for billions of small sets.

The hash range is split into slots, and each slot keeps its minimum hash (Li, Owen and Zhang, 2012).
Densification fills an empty slot from the first non-empty one in its probe sequence, which is the
same for all sets (Shrivastava, 2017). Two sets therefore agree in a slot with probability equal to
their Jaccard similarity, at the cost of a single step per element.
"""

from functools import cache

import numpy as np

from daymark.llm.ragged import Ragged
from daymark.llm.shingles import hash_to_range, mix64

_EMPTY = np.iinfo(np.uint64).max


def signatures(sets: Ragged, slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` values per set of 64-bit hashes, ignoring duplicates."""
    min_hashes = np.full(len(sets) * slots, _EMPTY, np.uint64)
    indices = hash_to_range(sets.values, slots)
    indices += np.repeat(np.arange(len(sets)) * slots, sets.sizes)
    np.minimum.at(min_hashes, indices, sets.values)

    densified = min_hashes.copy()
    empty_indices = np.flatnonzero(
        (min_hashes == _EMPTY) & np.repeat(sets.sizes > 0, slots)
    )
    empty_slots = empty_indices % slots
    for offsets in _build_densification_offsets(slots):
        if not len(empty_indices):
            break
        densified[empty_indices] = probed = min_hashes[
            empty_indices + offsets[empty_slots]
        ]
        still_empty = np.flatnonzero(probed == _EMPTY)
        empty_indices = empty_indices[still_empty]
        empty_slots = empty_slots[still_empty]
    return densified.reshape(-1, slots)


@cache
def _build_densification_offsets(slots: int) -> np.ndarray:
    """Return relative probe offsets, indexed by attempt and slot. Each slot probes all others."""
    sort_keys = mix64(np.arange(1, slots * slots + 1, dtype=np.uint64)).reshape(
        slots, slots
    )
    return np.argsort(sort_keys, axis=0) - np.arange(slots)
