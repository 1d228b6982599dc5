"""Byte-pair encoding (BPE) in linear time, using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same
two tokens (Berglund and van der Merwe, 2023). So among the tokens that end a prefix, exactly one is
compatible with the last token of the preceding prefix. An Aho-Corasick automaton finds these suffix
matches, and each prefix's last token serves as a back-pointer for reconstructing the result.
"""

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick

_START = -1
_BYTES = 256


class PrefixEncoder:
    """BPE encoder with ``tokens`` indexed in creation order: all bytes, then one per merge."""

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]) -> None:
        self.tokens = [bytes([byte]) for byte in range(_BYTES)]
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        token_ids = {token: i for i, token in enumerate(self.tokens)}
        unresolved_merges = []
        for left, right in merges:
            if left not in token_ids or right not in token_ids:
                unresolved_merges.append((left, right))
            # A merge is unreachable if an earlier one always crosses the boundary of its pair.
            elif self._stay_apart(*(pair := (token_ids[left], token_ids[right]))):
                token_ids[left + right] = self._merged[pair] = len(self.tokens)
                self._halves[len(self.tokens)] = pair
                self.tokens.append(left + right)
        if any(
            left in token_ids and right in token_ids
            for left, right in unresolved_merges
        ):
            raise ValueError("a merge is listed before the merges that make its halves")

        self._compatible = lru_cache(maxsize=1 << 17)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for token_id, token in enumerate(self.tokens):
            self._suffixes.add_word(token.decode("latin-1"), (token_id, len(token)))
        self._suffixes.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids that result from applying the merges to ``piece`` in order."""
        last_tokens = [_START]
        prefix_len = 0
        is_compatible = self._compatible
        for end, (token_id, size) in self._suffixes.iter(piece.decode("latin-1")):
            if end == prefix_len and (
                size > end or is_compatible(last_tokens[-size], token_id)
            ):
                last_tokens.append(token_id)
                prefix_len += 1
        reversed_ids = []
        while prefix_len:
            reversed_ids.append(token_id := last_tokens[prefix_len])
            prefix_len -= len(self.tokens[token_id])
        return reversed_ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens.

        Undoes their merges in reverse order. At each step, the two subtokens at the boundary must
        not have a merge of their own that applies before either is merged into its parent. Ties
        between merges of equal rank go to the leftmost.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < _BYTES and right < _BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
