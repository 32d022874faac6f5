"""Cutting-stock patterns by column generation.

Pieces come in length classes 1 to ``capacity``; a pattern says how many pieces
of each class share one bin.  The linear program over patterns is solved on the
histogram of classes alone, so its size does not depend on the number of pieces.
"""

from __future__ import annotations

import numpy as np


def cutting_patterns(demand: np.ndarray, max_rounds: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Patterns with the number of bins that use each; together they hold all pieces.

    ``demand[i]`` counts the pieces of class i + 1, and ``len(demand)`` is the
    capacity.  Fractional uses are rounded down; what is then left over, less
    than one bin per pattern, is packed largest first.  Stopping after
    ``max_rounds`` columns only costs some padding.
    """
    capacity = len(demand)
    classes = np.flatnonzero(demand)
    if not len(classes):
        return []
    sizes, wanted = classes + 1, demand[classes].astype(float)
    columns = np.diag(capacity // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(columns)), wanted / np.diag(columns)
    cost = np.ones(len(sizes))
    for _ in range(max_rounds):
        prices = cost @ inverse
        if prices.min() < -1e-9:  # more pieces than wanted of this class would help
            column, price = -np.eye(len(sizes))[prices.argmin()], 0.0
        else:
            column, price = _best_pattern(sizes, prices, capacity), 1.0
            if prices @ column <= 1 + 1e-7:
                break
        direction = inverse @ column
        able = direction > 1e-9
        ratio = np.where(able, uses / np.where(able, direction, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        uses = np.maximum(uses - step * direction, 0)
        uses[out] = step
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        columns[:, out], cost[out] = column, price
    return _rounded(columns, uses, cost, sizes, demand)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack by dynamic programming: the most valuable multiset of sizes that fits."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fitting = np.searchsorted(sizes, room, side="right")
        values = prices[:fitting] + best[room - sizes[:fitting]]
        top = int(values.argmax())
        best[room], last[room] = values[top], top
        if best[room - 1] > best[room]:
            best[room], last[room] = best[room - 1], -1
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            column[last[room]] += 1
            room -= sizes[last[room]]
    return column


def _rounded(columns, uses, cost, sizes, demand) -> list[tuple[np.ndarray, int]]:
    capacity, left, patterns = len(demand), demand.astype(np.int64).copy(), []
    for k in np.flatnonzero(cost > 0):
        pattern = np.zeros(capacity, np.int64)
        pattern[sizes - 1] = np.round(columns[:, k])
        times = int(uses[k] + 1e-6)
        if times:
            patterns.append((pattern, times))
            left -= pattern * times
    left = np.maximum(left, 0)
    while left.any():
        pattern, room = np.zeros(capacity, np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // (i + 1))
            room -= pattern[i] * (i + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        patterns.append((pattern, times))
        left -= pattern * times
    return patterns
