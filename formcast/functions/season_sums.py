"""Distribution of the points that an entrant still scores in all sessions to come.

Sessions are drawn alike and independently, so their sum has a distribution of its own: that of one session, folded with itself once for each
further session. A simulated season then needs one draw for each entrant instead of several for each session.
"""

from __future__ import annotations

import math

import numpy as np

#: Cells of the grid on which sums are folded, and quantiles that the result has.
CELLS, QUANTILES = 2048, 1024

_FINE = 400  # points of the table below for each unit
_NORMAL = np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in np.linspace(-8, 8, 16 * _FINE + 1)])
_STEPS = np.diff(_NORMAL, append=_NORMAL[-1])
_ENDS = 0.02 / QUANTILES  # the outermost quantiles stand for a tail, not for its very end
_SHARES = np.linspace(0, 1, QUANTILES + 1).clip(_ENDS, 1 - _ENDS)


def _below(x: np.ndarray) -> np.ndarray:
    """Chance of a standard normal draw below ``x``, from evenly spaced points."""
    at = np.clip((x + 8) * _FINE, 0, 16 * _FINE)
    point = at.astype(np.int64)
    return _NORMAL[point] + _STEPS[point] * (at - point)


def position_chances(mean: float, deviation: float, positions: int) -> np.ndarray:
    """Chances of the places 1, 2, ... that a normal draw gives when it is clipped to them and rounded half to even."""
    if not deviation > 0:
        return np.arange(1, positions + 1) == np.rint(min(max(mean, 1), positions))
    borders = _below((np.arange(1, positions) + 0.5 - mean) / deviation)
    return np.diff(borders, prepend=0.0, append=1.0)


def sum_quantiles(points: np.ndarray, mean: float, deviation: float, noise: float, retires: float, sessions: int) -> np.ndarray:
    """Quantiles 0, 1/QUANTILES, ..., 1 of the summed points of ``sessions`` sessions.

    In one session the entrant retires and scores nothing, or draws a place, scores its ``points`` with normal noise, and never less than
    nothing. Where points (none given) or noise are unknown, nothing is scored.
    """
    if not len(points) or not sessions or not (np.isfinite(points).all() and math.isfinite(noise)):
        return np.zeros(QUANTILES + 1)
    if not (deviation > 0 or noise > 0 or retires > 0):  # nothing is left to chance
        return np.full(QUANTILES + 1, sessions * max(0.0, points @ position_chances(mean, deviation, len(points))))
    most = max(points.max() + 5 * noise, 1e-6)
    step = sessions * most / (CELLS - sessions)
    edges = (np.arange((CELLS - sessions) // sessions + 1) + 0.5) * step
    chances = position_chances(mean, deviation, len(points)) * (1 - retires)
    upto = retires + (chances[:, None] * _below((edges - points[:, None]) / max(noise, 1e-9))).sum(0)
    one = np.zeros(CELLS)
    one[: len(edges)] = np.diff(upto / upto[-1], prepend=0.0)
    whole = one if sessions == 1 else np.fft.irfft(np.fft.rfft(one) ** sessions, CELLS)
    upto = np.cumsum(np.maximum(whole, 0.0))
    # The first cell is a season without a point; the others spread evenly to their upper edge.
    values = np.r_[0.0, 0.0, (np.arange(1, CELLS) + 0.5) * step]
    return np.interp(_SHARES, np.r_[0.0, upto / upto[-1]], values)
