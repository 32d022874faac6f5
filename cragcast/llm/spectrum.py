"""Eigendecomposition of a scatter matrix that grows by one vector at a time."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, z: np.ndarray, steps: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """Solutions of ``1 + sum(z**2 / (poles - x)) = 0``, one above each pole.

    ``poles`` ascend strictly and ``z`` has no zero.  A solution is its nearest
    pole plus an offset, returned apart: their sum would round small offsets away.
    """
    squares = z * z
    gaps = np.append(np.diff(poles), squares.sum())
    middle = 1 + (squares / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    upper = middle < 0
    upper[-1] = False
    nearest = np.arange(len(poles)) + upper
    apart = poles - poles[nearest][:, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, gaps / 2)
    high[-1] = gaps[-1]
    for _ in range(steps):
        offset = (low + high) / 2
        rising = 1 + (squares / (apart - offset[:, None])).sum(axis=1) < 0
        low, high = np.where(rising, offset, low), np.where(rising, high, offset)
    return nearest, np.where(upper, low, high)


def rank_one_update(values: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(values) + outer(z, z)``; ``values`` ascend."""
    values, z, turn = values.copy(), z.copy(), np.eye(len(z))
    small = 8 * EPS * max(values[-1], z @ z)
    # Deflation: directions that the update does not touch stay as they are, and of
    # two equal eigenvalues one direction can be turned out of the update's way.
    z[np.abs(z) * np.sqrt(z @ z) <= small] = 0
    active = np.flatnonzero(z)
    if len(active) and (np.diff(values[active]) <= small).any():
        last = active[0]
        for i in active[1:]:
            if values[i] - values[last] <= small:
                length = np.hypot(z[last], z[i])
                c, s = z[i] / length, z[last] / length
                turn[:, [last, i]] = turn[:, [last, i]] @ np.array([[c, s], [-s, c]])
                z[last], z[i] = 0, length
            last = i
        active = np.flatnonzero(z)
    if len(active):
        poles = values[active]
        nearest, offset = secular_roots(poles, z[active])
        # Distances from each pole to each solution; the z that has exactly these
        # solutions gives orthogonal eigenvectors.
        apart = (poles[nearest] - poles[:, None]) + offset
        between = np.where(np.eye(len(poles), dtype=bool), 1, poles - poles[:, None])
        ratio = apart / between
        exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[active])
        vectors = exact[:, None] / apart
        turn[:, active] = turn[:, active] @ (vectors / np.linalg.norm(vectors, axis=0))
        values[active] = poles[nearest] + offset
    order = np.argsort(values, kind="stable")
    return values[order], turn[:, order]


@dataclass
class Spectrum:
    """Count, mean and centred scatter of vectors; the scatter as eigenvalues and eigenvectors."""
    size: int
    count: int = 0
    mean: np.ndarray = field(init=False)
    values: np.ndarray = field(init=False)
    vectors: np.ndarray = field(init=False)

    def __post_init__(self):
        self.mean, self.values, self.vectors = np.zeros(self.size), np.zeros(0), np.zeros((self.size, 0))

    def _grow(self, vector: np.ndarray) -> None:
        """Add ``outer(vector, vector)`` to the scatter."""
        z = self.vectors.T @ vector
        rest = vector - self.vectors @ z
        again = self.vectors.T @ rest
        z, rest = z + again, rest - self.vectors @ again
        length = np.linalg.norm(rest)
        if len(self.values) < self.size and length > 64 * EPS * np.linalg.norm(vector):
            self.vectors = np.column_stack([rest / length, self.vectors])
            self.values, z = np.append(0.0, self.values), np.append(length, z)
        if len(z) and z.any():
            self.values, turn = rank_one_update(self.values, z)
            self.vectors = self.vectors @ turn

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector: a rank-one update by its distance from the mean so far."""
        away = vector - self.mean
        self._grow(away * np.sqrt(self.count / (self.count + 1)))
        self.count += 1
        self.mean = self.mean + away / self.count

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``: one update for each of its eigenvectors, and one for the means."""
        if not other.count:
            return
        for value, vector in zip(other.values, other.vectors.T):
            self._grow(vector * np.sqrt(max(value, 0)))
        both, away = self.count + other.count, other.mean - self.mean
        self._grow(away * np.sqrt(self.count * other.count / both))
        self.mean = self.mean + away * (other.count / both)
        self.count = both
