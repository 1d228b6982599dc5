"""A per-word token id cache, which avoids re-encoding the many repeated words in a corpus."""

from collections.abc import Callable, Iterable

_MAX_KEY_LENGTH = 64


class IdCache(dict):
    """Maps a piece of text to its packed token ids, calling ``encode`` on a cache miss.

    When full, it evicts the newest entries (LIFO), because frequent pieces tend to appear early.
    """

    __slots__ = ("_capacity", "_encode")

    def __init__(self, encode: Callable[..., bytes], capacity: int = 400_000) -> None:
        super().__init__()
        self._encode, self._capacity = encode, capacity

    def __missing__(self, piece: str | bytes) -> bytes:
        token_ids = self._encode(piece)
        if len(piece) <= _MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 8 + 1):
                    self.popitem()
            self[piece] = token_ids
        return token_ids

    def join(self, pieces: Iterable[str | bytes]) -> bytes:
        """Concatenate the packed token ids of all pieces."""
        return b"".join(map(self.__getitem__, pieces))
