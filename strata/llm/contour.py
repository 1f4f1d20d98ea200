"""Largest eigenpairs of a symmetric matrix by contour integration.

The spectrum's upper end is cut into intervals. For each, a quadrature of complex shifted
solves projects a random basis onto the interval's eigenvectors, and a Rayleigh-Ritz step
takes them out of the basis. How many there must be is known beforehand from the matrix's
inertia at the interval's ends, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half circle.
CONTOUR_POINTS = 8
#: Eigenvalues that one contour should hold at most.
INTERVAL_VALUES = 8
MAX_PASSES = 60
_EPS = np.finfo(float).eps


def values_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix (Sylvester's law).

    Symmetric elimination with pivots of one or two rows; a two-row pivot has one
    eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        p = int(diagonal.argmax())
        rest = np.abs(a - np.diag(np.diag(a)))
        i, j = np.unravel_index(int(rest.argmax()), a.shape)
        if rest[i, j] == 0 == diagonal[p]:
            break  # only zeros are left
        pivot = [p] if diagonal[p] >= 0.64 * rest[i, j] else [i, j]
        above += bool(a[p, p] > 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(others, pivot)]
        a = a[np.ix_(others, others)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return above


def _clear_cut(matrix: np.ndarray, low: float, high: float) -> tuple[float, int]:
    """A point near the middle of (low, high) without an eigenvalue close by, and the number of those above it."""
    margin = (high - low) * 1e-3
    for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
        cut = low + part * (high - low)
        above = values_above(matrix, cut)
        if values_above(matrix, cut - margin) == above == values_above(matrix, cut + margin):
            break
    return cut, above


def upper_intervals(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, number of eigenvalues) that hold the ``wanted`` largest eigenvalues and few others."""
    radius = float(np.abs(matrix).sum(axis=1).max()) or 1.0
    # The largest part still to cut: no eigenvalue lies outside the row sums.
    todo, done, found = [(-1.01 * radius, 1.01 * radius, 0, len(matrix))], [], 0
    while todo and found < wanted:
        low, high, above_high, above_low = todo.pop()
        n = above_low - above_high
        if n <= INTERVAL_VALUES or high - low < 1e-9 * radius:
            if n:
                done.append((low, high, n))
                found += n
            continue
        cut, above = _clear_cut(matrix, low, high)
        todo += [(low, cut, above, above_low), (cut, high, above_high, above)]
    return done


def interval_pairs(matrix: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues in (low, high), and their unit eigenvectors as columns."""
    size = len(matrix)
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * n + 8)))
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(0.5j * np.pi * (points + 1))
    scale = np.abs(matrix).sum(axis=1).max()
    best = None
    for _ in range(MAX_PASSES):
        solves = (w * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, basis) for w, t in zip(weights, turns))
        projected, _ = np.linalg.qr(radius / 2 * sum(solves).real)
        values, inner = np.linalg.eigh(projected.T @ matrix @ projected)
        basis = projected @ inner
        # The n values that lie deepest in the interval; at its ends rounding may decide.
        inside = np.sort(np.argsort(np.abs(values - middle))[:n])
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max()
        if best is not None and error >= best[0] / 2 and best[0] <= 1e-12 * scale:
            break  # as exact as it gets
        if best is None or error < best[0]:
            best = error, values[inside], basis[:, inside]
    if best[0] > 1e-10 * scale:
        raise ArithmeticError(f"the eigenvectors between {low} and {high} did not converge")
    return best[1:]


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues in falling order, and their unit eigenvectors as rows."""
    parts = [interval_pairs(matrix, *x) for x in upper_intervals(matrix, min(wanted, len(matrix)))]
    if not parts:
        return np.zeros(0), np.zeros((0, len(matrix)))
    values, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1].T for p in parts])
    order = np.argsort(-values)[:wanted]
    return values[order], vectors[order]
