"""Exact Jaccard comparison of texts on their full shingle sets, within a single task."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daymark.llm.ragged import Ragged


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``min_percent``."""

    shingles: Callable[[pa.Array], Ragged]
    min_percent: int

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles in ascending order."""
        return self.shingles(texts).distinct()

    def is_enough(self, overlap, total_size):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (total_size - overlap)
        )

    def holds(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each pair of texts is similar. Each distinct text is shingled once."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.sets(encoded.dictionary)
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        shingles = list(sets)
        overlap = np.array(
            [_count_common(shingles[a], shingles[b]) for a, b in pairs.T.tolist()]
        )
        return self.is_enough(overlap, sets.sizes[pairs].sum(axis=0))

    def merges(self, texts: pa.Array, labels: np.ndarray, n_left: int) -> np.ndarray:
        """Return a minimal set of label pairs that merges the groups containing similar texts.

        The first ``n_left`` texts form the left block, and each is compared with every text after
        that block. If there are no other texts, the block is compared pairwise with itself.
        """
        sets, labels, edges = self.sets(texts), labels.copy(), []
        _, codes, doc_freq = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared = Ragged(codes, sets.sizes).where(doc_freq[codes] > 1)
        offsets = shared.offsets()
        in_row = np.zeros(len(doc_freq), bool)
        for row, row_codes in zip(range(n_left), shared):
            start = n_left if n_left < len(texts) else row + 1
            if (labels[start:] == labels[row]).all():
                continue
            in_row[row_codes] = True
            overlap = Ragged(
                in_row[shared.values[offsets[start] :]], shared.sizes[start:]
            ).sums()
            in_row[row_codes] = False
            is_similar = self.is_enough(overlap, sets.sizes[start:] + sets.sizes[row])
            if len(
                to_merge := np.unique(
                    labels[start:][is_similar & (labels[start:] != labels[row])]
                )
            ):
                edges += [(label, labels[row]) for label in to_merge]
                labels[np.isin(labels, to_merge)] = labels[row]
        return np.array(edges, np.int64).reshape(-1, 2)


def _count_common(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")  # Stable sort merges the two sorted runs in linear time.
    return np.count_nonzero(merged[1:] == merged[:-1])
