"""K-way merge using a loser tree, a tournament tree that stores the loser at each node."""

from collections.abc import Iterator, Sequence


def merge_sorted_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge k sorted runs into one sorted stream, with about log2(k) comparisons per line.

    A run is advanced only after its current line has been yielded. Ties go to the earlier run.
    """
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (
            heads[b] is None or (heads[a], a) < (heads[b], b)
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if sorts_before(a, b) else (b, a)
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
