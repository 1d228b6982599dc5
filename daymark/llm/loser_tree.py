"""K-way merge of sorted runs using a loser tree (Knuth, volume 3, section 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence


def merge(runs: Sequence[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs in ascending order, buffering only one item per run.

    Each internal node stores the run that lost the comparison there. When the winning run advances,
    its next item is compared only with the losers on the path to the root, once per level.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    if not k:
        return
    heads = [next(iterator, None) for iterator in iterators]

    def precedes(run: int, other: int) -> bool:
        return (
            heads[other] is None or heads[run] is not None and heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
