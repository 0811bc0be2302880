"""Merge sorted runs with a tree of losers: one comparison per level for every row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator


def merge_runs(runs: list[Iterable], key: Callable) -> Iterator:
    """All rows of the sorted ``runs`` in order of ``key``; equal keys keep the order of the runs."""
    sources = [iter(run) for run in runs]
    count = len(sources)
    rows = [next(source, None) for source in sources]
    # An exhausted run sorts after every other.
    heads = [(row is None, None if row is None else key(row), run) for run, row in enumerate(rows)]
    losers = [-1] * max(count, 1)

    def replay(run: int) -> None:
        """Carry a run from its leaf to the top; at each node the loser stays."""
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = run
                return
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(count):
        replay(run)
    while count and not heads[losers[0]][0]:
        run = losers[0]
        yield rows[run]
        rows[run] = next(sources[run], None)
        heads[run] = (rows[run] is None, None if rows[run] is None else key(rows[run]), run)
        replay(run)
