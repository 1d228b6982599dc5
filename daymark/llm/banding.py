"""LSH banding: split MinHash signatures into bands and hash each band to a bucket key."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daymark.llm.ragged import Ragged
from daymark.llm.shingles import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` slots of any band match.

    False positives become more frequent as the corpus grows. Each additional row reduces them
    sharply; increase ``bands`` along with ``rows`` to keep ``miss_rate`` acceptably low.
    """

    bands: int
    rows: int

    @property
    def slots(self) -> int:
        """The required signature length."""
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative probability at this similarity, assuming independent slots."""
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> pa.ListArray:
        """Return a list of 64-bit bucket keys for each signature."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for row in np.split(signatures.view(np.uint64), self.rows, axis=1):
            keys *= GOLDEN_GAMMA
            keys += row
        flat_keys = mix64(keys).view(np.int64).ravel()
        return Ragged(flat_keys, np.full(len(signatures), self.bands)).to_arrow()
