"""Simulated seasons of whole contests: every trial draws each entrant's points to come and sets the totals side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from formcast.functions.season_sums import QUANTILES, sum_quantiles

#: What a trial needs to know of an entrant, in this order.
ENTRANT = ["standing_pos", "base_points", "_points", "q_proxy", "q_stdev", "sigma", "dnf_rate", "n_sessions"]
#: Totals that are held at a time.
HELD = 1 << 16


def season_totals(sums: np.ndarray, base: np.ndarray, trials: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Totals to six decimals, in millionths: a row for each entrant, a column for each trial, some trials at a time.

    sums: the quantiles of each entrant's points to come. A draw falls between two of them.
    """
    values = (sums + base[:, None]) * 1e6
    low, step = values[:, :-1].ravel(), np.diff(values).ravel()
    first = np.arange(len(base))[:, None] * QUANTILES
    held = max(1, HELD // len(base))
    for start in range(0, trials, held):
        draw = rng.random((len(base), min(held, trials - start))) * QUANTILES
        cell = draw.astype(np.int64)
        draw -= cell
        cell += first
        yield np.rint(low[cell] + step[cell] * draw)


def wins(sums: np.ndarray, base: np.ndarray, trials: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """How many trials each entrant wins; of equal totals the first entrant's counts."""
    won = np.zeros(len(base), np.int64)
    for totals in season_totals(sums, base, trials, rng):
        best, free = totals.max(0), np.ones(totals.shape[1], bool)
        for n, own in enumerate(totals):
            first = (own == best) & free
            won[n] += np.count_nonzero(first)
            free ^= first
    return {"wins": won}


def places(sums: np.ndarray, base: np.ndarray, trials: int, rng: np.random.Generator, podium: int = 3) -> dict[str, np.ndarray]:
    """Each entrant's totals and places summed over all trials, and how many of its places are on the podium."""
    found = {name: np.zeros(len(base)) for name in ("points", "places", "podiums")}
    for totals in season_totals(sums, base, trials, rng):
        order = np.argsort(-totals.T, axis=1, kind="stable")
        found["points"] += totals.sum(1) / 1e6
        found["places"] += np.bincount(order.ravel(), np.tile(np.arange(1.0, len(base) + 1), len(order)), len(base))
        found["podiums"] += np.bincount(order[:, :podium].ravel(), minlength=len(base))
    return found


#: What each summary returns of an entrant.
COLUMNS = {wins: "wins bigint", places: "points double, places double, podiums double"}


def played(summary: Callable[..., dict[str, np.ndarray]], contest: str, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow. Its rows are contests with _entrants, an array of :data:`ENTRANT` by standing, and the number of trials; it returns a row
    for each entrant. The draws depend on ``seed`` and on the row's own _key alone."""

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entrants = batch.column("_entrants")
            ends = entrants.offsets.to_numpy() - entrants.offsets[0].as_py()
            columns = dict(zip(ENTRANT, entrants.flatten().flatten()))
            points = columns.pop("_points")
            cuts, scored = points.offsets.to_numpy() - points.offsets[0].as_py(), points.flatten().to_numpy(zero_copy_only=False)
            known = {name: column.to_numpy(zero_copy_only=False) for name, column in columns.items()}
            rows = list(zip(*(known[name].tolist() for name in ENTRANT[3:])))
            found = []
            for n, (key, trials) in enumerate(zip(batch.column("_key").to_pylist(), batch.column("trials").to_pylist())):
                own = range(ends[n], ends[n + 1])
                sums = np.array([sum_quantiles(scored[cuts[i]:cuts[i + 1]], *rows[i]) for i in own])
                found.append(summary(sums, known["base_points"][own.start:own.stop], trials, np.random.default_rng([seed, *key])))
            source = np.repeat(np.arange(len(batch)), np.diff(ends))
            out = {contest: batch.column(contest).take(pa.array(source)), "standing_pos": columns["standing_pos"], "trials": batch.column("trials").take(pa.array(source))}
            if found:
                yield pa.RecordBatch.from_pydict(out | {name: np.concatenate([f[name] for f in found]) for name in found[0]})

    return play
