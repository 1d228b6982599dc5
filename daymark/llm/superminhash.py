"""SuperMinHash signatures (Ertl, 2017).

Each element assigns the ranks 0 to m - 1 to the m slots using its own random permutation, and adds
a random fraction to each. A slot keeps the minimum candidate value. As in standard MinHash, two
sets match in a slot with probability equal to their Jaccard similarity. However, an element that is
the minimum in one slot is unlikely to be the minimum in another, which halves the variance for
small sets. Once all slots are filled, higher ranks cannot change the signature, so most elements of
a large set generate one candidate instead of m.
"""

import numpy as np

from daymark.llm.ragged import Ragged
from daymark.llm.shingles import GOLDEN_GAMMA, hash_to_range, mix64

_EMPTY_SLOT = np.iinfo(np.int64).max
_FRACTION_BITS = 32


def signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Compute a signature row of ``n_slots`` values for each set of 64-bit hashes.

    Each value packs the rank above a 32-bit fraction. Every Fisher-Yates step is vectorized across
    all elements, and a set stops early once its slots are filled. Element order and duplicates do
    not affect the signature.
    """
    minima = np.full((len(sets), n_slots), _EMPTY_SLOT)
    active_sets = np.arange(len(sets))
    sizes = sets.sizes
    hashes = sets.values
    perms = perm_offsets = None
    for rank in range(n_slots):
        slot_idx = hash_to_range(hashes, n_slots - rank) + rank
        if rank:
            swap_idx = perm_offsets + slot_idx
            slot_idx = perms[swap_idx]
            perms[swap_idx] = perms[perm_offsets + rank]
        candidates = (
            hashes.view(np.int64) & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS
        )
        np.minimum.at(
            minima.ravel(),
            np.repeat(active_sets * n_slots, sizes) + slot_idx,
            candidates,
        )

        has_empty_slot = (minima[active_sets].max(axis=1) == _EMPTY_SLOT) & (sizes > 0)
        if not has_empty_slot.any():
            break
        active_mask = np.repeat(has_empty_slot, sizes)
        active_sets = active_sets[has_empty_slot]
        sizes = sizes[has_empty_slot]
        hashes = mix64(hashes[active_mask] + GOLDEN_GAMMA)
        if rank:
            perm_offsets = perm_offsets[active_mask]
        else:
            # Allocate permutations only for elements that need a second step; apply the first swap.
            perms = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(hashes)
            )
            perm_offsets = np.arange(len(hashes)) * n_slots
            perms[perm_offsets + slot_idx[active_mask]] = 0
    return minima
