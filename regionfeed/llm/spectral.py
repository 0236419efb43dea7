"""Symmetric eigendecomposition by spectral divide and conquer.

The orthogonal polar factor of the shifted matrix maps eigenvalues above the shift to 1 and the rest
to -1. This yields a projector that splits the space into two invariant subspaces, which are then
split recursively (Nakatsukasa and Higham, SIAM J. Sci. Comput. 2013).
"""

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFTS = 20


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    The weights depend on a lower bound on the singular values, which reaches 1 in six iterations.
    """
    dim, lower_bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    while 1 - lower_bound > 4 * _EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(dim)])).Q
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * (q[:dim] @ q[dim:].T)
        factor = (factor + factor.T) / 2
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order and their unit eigenvectors as columns.

    Subspaces containing none of them are not split further. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    dim, rng = len(matrix), np.random.default_rng(0)
    tolerance = 8 * math.sqrt(dim) * _EPSILON * np.linalg.norm(matrix)
    vectors, stack = np.zeros((dim, 0)), [(np.eye(dim), matrix)] * (dim > 0)
    while stack and vectors.shape[1] < k:
        basis, block = stack.pop()
        block = (block + block.T) / 2
        block = block - np.trace(block) / len(block) * np.eye(len(block))
        if np.linalg.norm(block) <= tolerance:
            vectors = np.hstack([vectors, basis])
        else:
            subspaces = _split_spectrum(block, tolerance, rng)
            stack += [
                (basis @ subspace, subspace.T @ block @ subspace)
                for subspace in subspaces
            ]
    vectors = vectors[:, :k]
    signs = [math.copysign(1, max(vector, key=abs)) for vector in vectors.T]
    return (vectors * (matrix @ vectors)).sum(axis=0), vectors * signs


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    d = math.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
    root = math.sqrt(1 + d)
    a = (
        root
        + math.sqrt(8 - 4 * d + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)) / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of the lower and upper invariant subspaces of a traceless block."""
    dim = len(block)
    for shift in _iter_shifts(block, rng):
        projector = (polar_factor(block - shift * np.eye(dim)) + np.eye(dim)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < dim:
            upper = np.linalg.qr(projector @ rng.standard_normal((dim, rank))).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ upper, "complete").Q, [rank]
            )
            if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
                return [lower, upper]
    raise np.linalg.LinAlgError("No shift splits the spectrum")


def _iter_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield an estimate of the median eigenvalue, then random shifts near the mean eigenvalue.

    The random shifts are fallbacks in case the estimate coincides with an eigenvalue.
    """
    yield float(np.median(np.diag(block)))
    yield from rng.uniform(-0.5, 0.5, _MAX_SHIFTS) * np.linalg.norm(block) / len(block)
