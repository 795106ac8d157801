"""ProbMinHash signatures of weighted sets, for many sets at once.

Every element of a set arrives at random registers at the times of a Poisson process whose rate is its
weight; a register keeps the element that arrives first. Times and registers come from the
element's hash alone, so the share of equal registers of two sets estimates their probability Jaccard
similarity. Arrivals later than a set's slowest register can't change anything, which ends the process early.
"""

from __future__ import annotations

import numpy as np

from reelflow.session import ship_by_value

ship_by_value(__name__)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole number."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n_sets: int, registers: int) -> np.ndarray:
    """(n_sets, registers) elements; ``owner`` says which set, 0 .. n_sets - 1, holds each (distinct) element.

    Every set must have an element.
    """
    result = np.zeros((n_sets, registers), np.uint64)
    rows = np.arange(n_sets)  # the sets that still change, by their place in ``first`` and ``kept``
    first = np.full(n_sets * registers, np.inf)
    kept = np.zeros(n_sets * registers, np.uint64)
    time = np.zeros(len(element))
    arrival = 0
    while len(element):
        arrival += 1
        draw = mix(element + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weight
        slot = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        better = np.flatnonzero(time < first[slot])
        np.minimum.at(first, slot[better], time[better])
        won = better[first[slot[better]] == time[better]]
        kept[slot[won]] = element[won]
        slowest = first.reshape(-1, registers).max(axis=1)
        active = time < slowest[owner]
        owner, element, weight, time = owner[active], element[active], weight[active], time[active]
        going = np.zeros(len(rows), bool)
        going[owner] = True
        if going.sum() < 0.7 * len(rows):
            result[rows[~going]] = kept.reshape(-1, registers)[~going]
            owner = (np.cumsum(going) - 1)[owner]
            first = first.reshape(-1, registers)[going].ravel()
            kept = kept.reshape(-1, registers)[going].ravel()
            rows = rows[going]
    result[rows] = kept.reshape(-1, registers)
    return result
