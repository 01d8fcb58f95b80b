"""The largest eigenpairs of a covariance matrix, by contour integration (FEAST).

The integral of (zI - A)^-1 along a circle around an interval projects onto the
eigenvectors whose eigenvalues lie inside. A quadrature of it, applied to a few
vectors, gives a basis of them; the Rayleigh-Ritz method extracts the eigenpairs,
which serve as the next start. The inertia of A - sI tells how many eigenvalues
lie above s, so that none is missed.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on the upper half of the circle; the lower half is its mirror image.
POINTS = 16
#: Vectors beyond the expected number of eigenpairs, for eigenvalues just outside.
SPARE = 16
MOST_PASSES = 200
#: Eigenvalues below this share of the matrix's norm are rounding noise of directions without variance.
FLAT = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The diagonal and the squares beside it of a similar tridiagonal matrix, by Householder reflections."""
    rest, n = matrix.astype(float), len(matrix)
    for k in range(n - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            rest[k + 1 :] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :])
            rest[:, k + 1 :] -= 2 * np.outer(rest[:, k + 1 :] @ mirror, mirror)
    return np.diag(rest), np.diag(rest, -1) ** 2


def count_above(reduced: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the matrix less shift * I (Sylvester's law of inertia)."""
    diagonal, squares = reduced
    tiny = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + abs(shift)) + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for here, square in zip(diagonal, np.append(0.0, squares)[: len(diagonal)], strict=True):
        pivot = here - shift - square / pivot
        pivot = pivot if abs(pivot) > tiny else -tiny
        above += int(pivot > 0)
    return above


def _edge(reduced: tuple[np.ndarray, np.ndarray], top: float, count: int) -> float:
    """A value between the eigenvalues ``count`` and ``count + 1``; just below both where they can't be told apart."""
    low, high = FLAT * top, top
    if count_above(reduced, low) <= count:
        return low
    while high - low > FLAT * top:
        middle = (low + high) / 2
        above = count_above(reduced, middle)
        if above == count:
            return middle
        low, high = (middle, high) if above > count else (low, middle)
    return low


def _projected(matrix: np.ndarray, basis: np.ndarray, low: float, high: float) -> np.ndarray:
    """The basis, with what belongs to eigenvalues outside the interval all but removed."""
    centre, radius = (low + high) / 2, (high - low) / 2
    total = np.zeros_like(basis)
    for angle in np.pi * (np.arange(POINTS) + 0.5) / POINTS:
        step = radius * np.exp(1j * angle)
        total += (step * np.linalg.solve((centre + step) * np.eye(len(matrix)) - matrix, basis)).real
    return total / POINTS


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The matrix has no negative eigenvalues. Those that are zero but for rounding
    are left out, so there may be fewer.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    reduced = tridiagonal(matrix)
    low = _edge(reduced, top, count)
    inside = count_above(reduced, low) if top else 0
    if not inside:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # A circle that ends close above the largest eigenvalue parts those at its lower edge better.
    high = _edge(reduced, top, 0) + FLAT * top
    size = min(inside + SPARE, len(matrix))
    basis = np.random.default_rng(0).standard_normal((len(matrix), size))
    error, last = np.inf, np.inf
    for _ in range(MOST_PASSES):
        basis, _ = np.linalg.qr(_projected(matrix, basis, low, high))
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        found = values > low
        error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0) / top
        # The best that doubles allow is reached when another pass no longer helps.
        if found.sum() == inside and error < 1e-13 and error >= last / 2:
            order = np.argsort(-values)[: min(count, inside)]
            return values[order], basis[:, order]
        last = error
    raise ArithmeticError(f"found {found.sum()} of {inside} eigenvalues above {low}, with an error of {error}")
