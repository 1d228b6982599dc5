"""An adaptive context-mixing model for token sequences, combining orders 0, 1 and 2.

Symbols are numbered by first occurrence within a block. Order 0 uses running symbol counts and
reserves probability mass for the next unseen symbol. Orders 1 and 2 each predict the symbol that
last followed the current one- or two-symbol context, and add a weight to its count. Weights are
learned from each order's hit rate, separately for each recent hit history of a context.

Contexts are updated after every symbol. Counts and weights take effect each time the processed
length doubles, which limits a step to a few lookups. Integer-only arithmetic makes the intervals
identical on every machine. One model is vectorized over many independent blocks.
"""

import numpy as np

MAX_BLOCK = 4096

_FIRST_EPOCH = 16
_PAIR_SLOTS = MAX_BLOCK
_MAX_ODDS = 64
_RECORDS = 8

# Store each symbol's fields contiguously so that they load in a single memory access.
_SYMBOL = np.dtype([(name, np.int16) for name in ("context", "count", "low", "width")])

# A context entry packs its predicted symbol above three history bits: an in-use flag and the last
# two hit/miss outcomes. These constants are arrays to avoid a conversion on every step.
_ONE, _RECORD_BITS, _IN_USE, _RECORD_MASK, _PAIR_MULTIPLIER, _PAIR_MASK = (
    np.array(value, np.int16)
    for value in (1, 3, 4, _RECORDS - 1, 2531, _PAIR_SLOTS - 1)
)


class MixingModel:
    """For each symbol, call ``predict``, then ``locate`` (when decoding), then ``accept``."""

    def __init__(self, alphabet_sizes: np.ndarray, block_size: int) -> None:
        n_blocks = len(alphabet_sizes)
        width = int(alphabet_sizes.max())
        self._alphabet_sizes = alphabet_sizes.astype(np.int16)
        self._block_size = block_size
        self._step = self._epoch_end = 0
        self._next_new, self._previous = np.zeros((2, n_blocks), np.int16)

        self._symbols = np.zeros(n_blocks * width, _SYMBOL)
        self._rows = np.arange(n_blocks) * width
        # Working copy of the last symbol's row, written back on the next step.
        self._last, self._last_places = np.zeros(n_blocks, _SYMBOL), self._rows
        self._pairs = np.zeros(n_blocks * _PAIR_SLOTS, np.int16)
        self._pair_rows = self._pair_places = np.arange(n_blocks) * _PAIR_SLOTS
        self._entries = np.zeros((2, n_blocks), np.int16)

        self._record_rows = np.arange(2 * n_blocks).reshape(2, n_blocks) * _RECORDS
        self._outcomes = np.zeros((2, n_blocks, _RECORDS, 2), np.int16)
        self._no_weights = np.zeros((2, n_blocks), np.int32)

    def predict(self) -> np.ndarray:
        """Weight the order-1 and order-2 predictions and return the total of the mixed counts."""
        if self._step == self._epoch_end:
            self._start_epoch()
        self._guesses, self._records = (
            self._entries >> _RECORD_BITS,
            self._entries & _RECORD_MASK,
        )
        self._cases = self._record_rows + self._records.astype(np.intp)
        self._weights = self._weight_table.take(self._cases)
        self._total = self._plain_total + self._weights[0] + self._weights[1]
        return self._total.astype(np.int64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose cumulative frequency intervals contain ``targets``.

        A prediction's weight occupies the start of its symbol's interval. Subtracting the weights
        below a target maps it into the order-0 distribution, where a lookup table gives the symbol.
        """
        if self._owners is None:
            symbols = np.arange(self._plain.shape[1], dtype=np.int16)
            self._owners = np.repeat(
                np.tile(symbols, len(self._plain)), self._plain.ravel()
            )
        targets = targets.astype(np.int32)
        predictions = self._guesses
        weights = self._weights
        weight_below = targets - self._lows.take(
            self._low_rows + predictions.astype(np.intp)
        ).astype(np.int32)
        weight_below[0] -= weights[1] * (predictions[1] < predictions[0]).astype(
            np.int32
        )
        weight_below[1] -= weights[0] * (predictions[0] <= predictions[1]).astype(
            np.int32
        )
        np.minimum(
            np.maximum(weight_below, self._no_weights, out=weight_below),
            weights,
            out=weight_below,
        )
        order0_targets = (targets - weight_below[0] - weight_below[1]).astype(np.intp)
        return np.minimum(
            self._owners.take(self._owner_rows + order0_targets), self._next_new
        )

    def accept(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the symbols and return their interval starts and widths."""
        is_hit = self._guesses == symbols
        is_new = symbols == self._next_new
        self._learn(symbols, is_hit.astype(np.int16))
        self._next_new += is_new.astype(np.int16)

        weight_below = self._weights * (self._guesses < symbols).astype(np.int32)
        hit_weight = self._weights * is_hit.astype(np.int32)
        low = weight_below[0] + weight_below[1] + self._last["low"].astype(np.int32)
        width = hit_weight[0] + hit_weight[1] + self._last["width"].astype(np.int32)
        np.maximum(width, (self._total - low) * is_new.astype(np.int32), out=width)
        return low.astype(np.int64), width.astype(np.int64)

    def _learn(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        """Record the observed symbols in the current contexts, then advance the contexts."""
        entries = self._entries
        packed = self._symbols.view(np.int64)
        np.bitwise_or((self._records & _ONE) << _ONE, is_hit, out=entries)
        entries |= symbols << _RECORD_BITS | _IN_USE
        self._last["context"], self._pairs[self._pair_places] = entries[0], entries[1]
        packed[self._last_places] = self._last.view(np.int64)

        pair_hashes = self._previous * _PAIR_MULTIPLIER + symbols & _PAIR_MASK
        self._pair_places = self._pair_rows + pair_hashes.astype(np.intp)
        self._last_places = self._rows + symbols.astype(np.intp)
        self._last = self._symbols.take(self._last_places)
        entries[0], entries[1] = self._last["context"], self._pairs.take(
            self._pair_places
        )
        self._previous = symbols
        self._step += 1
        if self._epoch_end < self._block_size:
            self._last["count"] += _ONE
            np.add.at(
                self._outcomes.ravel(),
                (self._cases + self._cases + is_hit).ravel(),
                _ONE,
            )

    def _start_epoch(self) -> None:
        """Rebuild the frequency and weight tables from the accumulated counts and outcomes."""
        self._epoch_end = max(2 * self._step, _FIRST_EPOCH)
        # Assign a pseudocount of one to every unseen symbol that could appear in this epoch.
        n_active = np.minimum(
            self._alphabet_sizes, self._next_new + (self._epoch_end - self._step)
        )
        self._symbols[self._last_places] = self._last
        symbol_stats = self._symbols.reshape(len(n_active), -1)[:, : n_active.max()]
        is_active = np.arange(n_active.max(), dtype=np.int16) < n_active[:, None]
        self._plain, self._owners = np.maximum(symbol_stats["count"], is_active), None
        ends = np.cumsum(self._plain, axis=1, dtype=np.int16)
        self._lows, self._low_rows = (
            ends - self._plain,
            np.arange(len(ends)) * ends.shape[1],
        )
        symbol_stats["low"], symbol_stats["width"] = self._lows, self._plain
        self._last = self._symbols.take(self._last_places)
        total = self._plain_total = ends[:, -1].astype(np.int32)
        self._owner_rows = np.cumsum(total) - total

        misses = self._outcomes[..., 0]
        hits = self._outcomes[..., 1]
        odds = total[:, None] * hits // (misses + 2)
        self._weight_table = np.minimum(odds, _MAX_ODDS * total[:, None])
