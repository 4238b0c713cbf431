"""Eigenvectors of a symmetric matrix by spectral divide-and-conquer with polar decompositions.

The orthogonal polar factor of ``A - shift * I`` has the eigenvalues 1 and -1,
one for each eigenvalue of A above or below the shift. It so gives a projector
on the space of the larger ones; A is restricted to that space and to its
complement, and both parts are split again until they have one dimension.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by Halley's iteration with dynamic weights and QR."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = EPS  # below the smallest singular value of x, unless x is singular to working precision
    for _ in range(12):  # six steps are enough from 1e-16
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        w1 = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        w2 = (w1 - 1) ** 2 / 4
        w3 = w1 + w2 - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w3) * x, np.eye(size)]))
        new = w2 / w3 * x + (w1 - w2 / w3) / np.sqrt(w3) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (w1 + w2 * square) / (1 + w3 * square))
        if 1 - least < 10 * EPS and moved < np.cbrt(EPS):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the spaces of the larger and the smaller eigenvalues; None if all are equal."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    # A shift that is itself an eigenvalue gives no projector; of size + 1 shifts near the mean one is none.
    for step in range(size + 1):
        shift = mean + spread * (-1) ** step * ((step + 1) // 2) / (4 * size * size)
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(above)))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            break
    else:
        return None
    basis = np.random.default_rng(size).standard_normal((size, rank))
    for _ in range(2):
        basis, _ = np.linalg.qr(above @ basis, mode="complete")
        whole, basis = basis, basis[:, :rank]
    return whole[:, :rank], whole[:, rank:]


def eigen_by_polar(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    size = len(a)
    vectors = []
    parts = [np.eye(size)] if size else []
    while parts:
        basis = parts.pop()
        inner = basis.T @ a @ basis
        halves = _split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            vectors.append(basis)
        else:
            parts += [basis @ half for half in halves]
    found = np.hstack(vectors) if vectors else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", found, a @ found)
    order = np.argsort(-values, kind="stable")
    return values[order], found[:, order]
