"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, section 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Merge sorted `runs` into one ascending sequence. The merge is stable: ties are yielded in run order.

    Only one item per run is kept in memory. Each internal node stores the loser of its comparison, so replacing the
    winner takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return (
            heads[j] is None or heads[i] is not None and (heads[i], i) < (heads[j], j)
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
