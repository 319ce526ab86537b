"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time.

Adding a vector to a symmetric matrix V diag(d) V' moves its eigenvalues to the roots of the
secular equation 1 + sum(z_i^2 / (d_i - root)) = 0, where z is the vector seen from V.  Where z_i
vanishes, or two eigenvalues agree, a pair stays as it is (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
MOST_STEPS = 60


def secular_roots(d: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weight_i / (d_i - root)) = 0 for rising d and positive weights.

    Returns the roots and the matrix d_i - root_j.  Each root is sought from the end of its
    interval that it is closer to, so that small distances keep their digits.
    """
    ends = np.append(d[1:], d[-1] + weight.sum())
    gap = ends - d
    at_middle = 1 + (weight[:, None] / (d[:, None] - d - gap / 2)).sum(axis=0)
    origin = np.where(at_middle < 0, ends, d)
    low, high = np.where(at_middle < 0, -gap / 2, 0), np.where(at_middle < 0, 0, gap / 2)
    offset, below = d[:, None] - origin, np.tri(len(d)).T
    root = (low + high) / 2
    for _ in range(MOST_STEPS):
        away = offset - root
        part = weight[:, None] / away
        value, slopes = 1 + part.sum(axis=0), part / away
        if (np.abs(value) <= 4 * EPS * len(d) * (1 + np.abs(part).sum(axis=0))).all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # Model what lies left and right of the root by one pole each, and take the model's root.
        left_slope = (slopes * below).sum(axis=0)
        slope = slopes.sum(axis=0)
        left, right = d - origin - root, ends - origin - root
        a = (left + right) * value - left * right * slope
        b = left * right * value
        c = value - left * left_slope - right * (slope - left_slope)
        with np.errstate(all="ignore"):
            width = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - width) / (2 * c), 2 * b / (a + width))
        moved = root + step
        root = np.where((moved >= low) & (moved <= high) & (moved != 0), moved, (low + high) / 2)
    return origin + root, offset - root


@dataclass
class Spectrum:
    """Count, mean, and eigenpairs (rising values, vectors in columns) of the centred scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, x: np.ndarray) -> None:
        """Take in one vector."""
        away = x - self.mean
        self.grow(away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one rank-one update for each of its eigenpairs."""
        n = self.n + other.n
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.grow(vector * np.sqrt(value))
        away = other.mean - self.mean
        self.grow(away * np.sqrt(self.n * other.n / n))
        self.n, self.mean = n, self.mean + away * (other.n / n)

    def grow(self, u: np.ndarray) -> None:
        """Add u u' to the matrix."""
        d, v, z = self.values, self.vectors, self.vectors.T @ u
        length = float(z @ z)
        least = 8 * EPS * max(d[-1], length)
        if length <= least:
            return
        for i in np.flatnonzero(np.diff(d) <= least):
            # Two eigenvalues agree: turn their plane until only the second one meets u.
            size = np.hypot(z[i], z[i + 1])
            if size:
                cos, sin = z[i + 1] / size, z[i] / size
                v[:, [i, i + 1]] = np.stack([cos * v[:, i] - sin * v[:, i + 1], sin * v[:, i] + cos * v[:, i + 1]], axis=1)
                z[i], z[i + 1] = 0, size
        moves = np.abs(z) * np.sqrt(length) > least
        if not moves.any():
            return
        old = d[moves]
        roots, away = secular_roots(old, z[moves] ** 2)
        # The vector whose exact roots these are, which keeps the eigenvectors at right angles.
        apart = old[:, None] - old
        np.fill_diagonal(apart, 1)
        exact = np.copysign(np.sqrt(np.abs((away / apart).prod(axis=1))), z[moves])
        turn = exact[:, None] / away
        turn /= np.sqrt((turn * turn).sum(axis=0))
        d, v = d.copy(), v.copy()
        d[moves], v[:, moves] = roots, v[:, moves] @ turn
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], v[:, order]
