"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to three diagonals by Householder reflections.  Sturm
counts tell how many eigenvalues lie below a number, so halving an interval finds
each of them; inverse iteration gives the vectors, kept at right angles where
eigenvalues are close to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, second diagonal, q) of a matrix t with q t q' = matrix."""
    a, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= length
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        rest = a[k + 1 :, k + 1 :]
        p = 2 * rest @ v
        p -= (p @ v) * v
        rest -= np.outer(v, p) + np.outer(p, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = length
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point."""
    count = np.zeros(len(points), int)
    pivot = np.ones(len(points))
    for d, square in zip(diagonal, np.concatenate([[0.0], off**2])):
        pivot = d - points - square / pivot
        pivot[pivot == 0] = -np.finfo(float).tiny ** 0.5
        count += pivot < 0
    return count


def largest(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues, falling."""
    reach = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    low = np.full(k, (diagonal - reach).min())
    high = np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues lie at or below the one sought
    for _ in range(120):
        middle = (low + high) / 2
        beyond = below(diagonal, off, middle) >= wanted
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x with (t - shift) x = right, by elimination with row exchanges; a zero pivot becomes tiny."""
    n = len(diagonal)
    a, b, c, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.copy()
    for i in range(n - 1):
        here, under = (a[i], b[i], 0.0), (off[i], a[i + 1], b[i + 1])
        if abs(under[0]) > abs(here[0]):
            here, under = under, here
            x[i], x[i + 1] = x[i + 1], x[i]
        a[i], b[i], c[i] = here[0] or tiny, here[1], here[2]
        factor = under[0] / a[i]
        a[i + 1], b[i + 1] = under[1] - factor * b[i], under[2] - factor * c[i]
        x[i + 1] -= factor * x[i]
    a[-1] = a[-1] if abs(a[-1]) > tiny else tiny
    for i in reversed(range(n)):
        x[i] = (x[i] - (b[i] * x[i + 1] if i + 1 < n else 0) - (c[i] * x[i + 2] if i + 2 < n else 0)) / a[i]
    return x


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): the k largest eigenvalues, falling, and a unit eigenvector in each row; all if there are fewer."""
    k = min(k, len(matrix))
    scale = np.abs(matrix).max() if k else 0
    if scale == 0:
        return np.zeros(k), np.eye(len(matrix))[:k]
    diagonal, off, q = tridiagonal(matrix / scale)
    values = largest(diagonal, off, k)
    top = max(abs(values).max(), _EPS)
    found = np.zeros((k, len(matrix)))
    start = np.random.default_rng(1)
    shift = np.inf
    for i, value in enumerate(values):
        shift = min(value, shift - 4 * _EPS * top)  # equal eigenvalues need different shifts
        near = found[:i][np.abs(values[:i] - value) <= CLUSTER * top]
        x = start.standard_normal(len(matrix))
        for _ in range(6):
            x = _solve(diagonal, off, shift, x / np.linalg.norm(x), _EPS * top)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near.T @ (near @ x)
        found[i] = x / np.linalg.norm(x)
    return values * scale, found @ q.T
