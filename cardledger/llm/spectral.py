"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is +1 on the eigenvectors above the shift
and -1 on those below it, so it gives the projector on either subspace. Each
subspace is then split again around the mean of its own eigenvalues, until
single vectors are left. Polar factors come from the dynamically weighted Halley
iteration in its QR form, which inverts nothing and needs some six steps even
for nearly singular matrices. The matrix has the size of one row, however many rows
it describes.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
# Shifts tried for one split, as distances from the mean eigenvalue in standard deviations of the eigenvalues.
_SHIFTS = (0.0, 0.1, -0.1, 0.23, -0.23, 0.41, -0.41, 0.7, -0.7)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix; singular directions stay near zero."""
    size = len(matrix)
    norm = np.linalg.norm(matrix)
    if not norm:
        return np.zeros_like(matrix)
    x, low = matrix / norm, _EPS
    for _ in range(20):
        ratio = (4 * (1 - low**2) / low**4) ** (1 / 3) if low < 1 else 0.0
        root = np.sqrt(1 + ratio)
        a = root + 0.5 * np.sqrt(8 - 4 * ratio + 8 * (2 - low**2) / (low**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        moved = np.linalg.norm(after - x)
        x, low = after, min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        if moved < 10 * _EPS * size and 1 - low < 1e-8:
            break
    return x


def _halves(matrix: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first vectors span the eigenvectors above a shift, and their number."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= _EPS * scale:
        return None
    start = np.random.default_rng(size).standard_normal((size, size))
    best, least = None, np.inf
    for shift in _SHIFTS:
        projector = (polar_factor(matrix - (mean + shift * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(projector @ start[:, :rank])
        basis, _ = np.linalg.qr(projector @ basis, mode="complete")
        left = np.linalg.norm(basis[:, :rank].T @ matrix @ basis[:, rank:])
        if left < least:
            best, least = (basis, rank), left
        if left <= 4 * _EPS * size * scale:
            break
    return best


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = float(np.linalg.norm(matrix))
    found: list[tuple[float, np.ndarray]] = []
    # Subspaces still to be split, the one with the greatest eigenvalues last.
    waiting = [np.eye(len(matrix))]
    while waiting and len(found) < wanted:
        space = waiting.pop()
        inner = space.T @ matrix @ space
        inner = (inner + inner.T) / 2
        halves = _halves(inner, scale) if len(inner) > 1 else None
        if halves:
            basis, rank = halves
            waiting += [space @ basis[:, rank:], space @ basis[:, :rank]]
        else:
            found += zip(np.diag(inner), space.T)
    found = sorted(found, key=lambda pair: -pair[0])[:wanted]
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(-1, len(matrix)).T
