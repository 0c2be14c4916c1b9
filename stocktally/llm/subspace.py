"""Matrix-free solver for the leading eigenvectors of a covariance matrix, using only products with vector blocks.

Implements Chebyshev-filtered subspace iteration (Zhou and Saad, J. Comput. Phys. 2006). Each product costs a pass
over the data, and Chebyshev polynomials separate wanted from unwanted directions in the fewest passes.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatMulFn = Callable[[np.ndarray], np.ndarray]

# Maximum amplification of one column relative to another. Beyond this, the weaker one is lost to rounding error.
MAX_AMPLIFICATION = 1e10
MAX_DEGREE = 24


class ConvergenceError(ArithmeticError):
    """Raised when the eigenvectors do not converge within the maximum number of passes."""


class RitzPairs(NamedTuple):
    """Approximate eigenpairs: descending ``values``, unit column ``vectors``, and ``images`` (matrix @ vectors)."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    def residuals(self) -> np.ndarray:
        """Return each pair's residual norm, the size of the matrix perturbation that would make the pair exact."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0)

    def part(self, start: int, stop: int | None = None) -> "RitzPairs":
        return RitzPairs(
            self.values[start:stop],
            self.vectors[:, start:stop],
            self.images[:, start:stop],
        )


def leading_eigenpairs(
    matmul: MatMulFn, dimensions: int, k: int, tolerance: float, max_passes: int
) -> RitzPairs:
    """Return the ``k`` largest eigenpairs of a positive semi-definite matrix with unit trace.

    Convergence requires every residual to be at most ``tolerance`` times the largest eigenvalue. The block is
    oversampled by 50%, which separates the damped interval from the ``k``-th eigenvalue. Converged leading pairs
    are locked: they are no longer filtered and are projected out of the remaining vectors.
    """
    block_size = min(k + max(k // 2, 4), dimensions)
    pairs = _rayleigh_ritz(
        matmul, np.random.default_rng(0).standard_normal((dimensions, block_size))
    )
    passes, degree, use_lower_bound = 1, 2, True
    while True:
        residual_ratios = pairs.residuals()[:k] / (tolerance * pairs.values[0])
        if residual_ratios.max() <= 1:
            return pairs.part(0, k)
        if passes >= max_passes:
            raise ConvergenceError(
                f"after {passes} passes a residual is still {residual_ratios.max():.3g} times the tolerance"
            )
        num_locked = int(np.argmax(residual_ratios > 1))
        lower, upper = _estimate_unwanted_interval(pairs, k, tolerance)
        lower = lower if use_lower_bound else 0.0
        degree = _choose_filter_degree(
            pairs.values[num_locked:k],
            residual_ratios[num_locked:],
            lower,
            upper,
            min(2 * degree, MAX_DEGREE),
        )
        locked_vectors = pairs.vectors[:, :num_locked]
        filtered = _chebyshev_filter(
            matmul, pairs.part(num_locked), locked_vectors, degree, lower, upper
        )
        new_pairs = _rayleigh_ritz(matmul, np.hstack([locked_vectors, filtered]))
        passes += degree
        # Eigenvalues below the lower bound are amplified instead of damped, which reduces the captured variance.
        if (
            lower > 0
            and new_pairs.values.sum() < pairs.values.sum() - block_size * tolerance
        ):
            use_lower_bound = False
        else:
            pairs = new_pairs


def _rayleigh_ritz(matmul: MatMulFn, block: np.ndarray) -> RitzPairs:
    """Compute the Ritz pairs for the span of ``block`` in a single pass."""
    basis, _ = np.linalg.qr(block)
    images = matmul(basis)
    values, rotation = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
    return RitzPairs(
        values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]
    )


def _estimate_unwanted_interval(
    pairs: RitzPairs, k: int, tolerance: float
) -> tuple[float, float]:
    """Estimate lower and upper bounds for the eigenvalues outside the block.

    Zero is always a safe lower bound, but on a flat spectrum a tighter one halves the number of passes. The trace
    gives the mean of those eigenvalues, and they rarely extend twice as far below the mean as above it.
    """
    values, (dimensions, block_size) = pairs.values, pairs.vectors.shape
    mean = (1 - values.sum()) / max(dimensions - block_size, 1)
    # If the rest of the block ties with the k-th eigenvalue, an upper bound there would damp that eigenvalue too.
    is_tied = values[k - 1] - values[-1] < pairs.residuals()[-1] / 10
    upper = max(min(mean, values[-1]) if is_tied else values[-1], tolerance * values[0])
    lower = mean - 2 * (upper - mean)
    return (lower if 0 < lower < 0.999 * upper else 0.0), upper


def _choose_filter_degree(
    values: np.ndarray,
    residual_ratios: np.ndarray,
    lower: float,
    upper: float,
    max_degree: int,
) -> int:
    """Estimate the degree needed for all pairs to converge, limited by ``max_degree`` and `MAX_AMPLIFICATION`."""
    growth_rates = np.arccosh(
        np.maximum((2 * values - lower - upper) / (upper - lower), 1 + 1e-9)
    )
    required_degree = np.ceil(
        np.max(np.arccosh(np.maximum(residual_ratios, 1)) / growth_rates)
    )
    return int(
        max(
            min(
                required_degree, np.log(MAX_AMPLIFICATION) / growth_rates[0], max_degree
            ),
            1,
        )
    )


def _chebyshev_filter(
    matmul: MatMulFn,
    pairs: RitzPairs,
    locked_vectors: np.ndarray,
    degree: int,
    lower: float,
    upper: float,
) -> np.ndarray:
    """Apply the Chebyshev polynomial that is bounded by 1 on ``[lower, upper]`` and grows fastest above it.

    The first product is reused from ``pairs``, so this takes ``degree - 1`` passes.
    """
    centre = (upper + lower) / 2
    radius = (upper - lower) / 2

    def shift_and_deflate(block: np.ndarray, image: np.ndarray) -> np.ndarray:
        shifted = (image - centre * block) / radius
        return shifted - locked_vectors @ (locked_vectors.T @ shifted)

    previous = pairs.vectors
    current = shift_and_deflate(pairs.vectors, pairs.images)
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return current
