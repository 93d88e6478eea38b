"""Compute Hilbert curve keys for vectors under multiple random projections and shifts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Quantization bits per axis. The resolution is high enough to order even near-duplicate vectors.
AXIS_BITS = 16


@dataclass(frozen=True)
class HilbertCurves:
    """Randomized Hilbert curves for approximate maximum inner product search.

    An extra coordinate lifts the indexed vectors onto a sphere, where maximizing the inner product is equivalent
    to minimizing distance (Bachrach et al., 2014). Each curve projects the sphere onto a few axes, maps each axis
    uniformly onto the unit interval and shifts it, so neighbours split by a cell boundary on one curve stay close
    on another (Liao, Lopez and Leutenegger, 2001).

    Attributes:
        radius: Maximum norm of the indexed vectors.
        projections: Projection matrix for each curve, from lifted vectors to its axes.
        centres, spreads, shifts: Mean, standard deviation and random shift for each curve and axis.
    """

    radius: float
    projections: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        radius: float,
        num_curves: int,
        num_axes: int,
        seed: int,
    ) -> HilbertCurves:
        """Generate ``num_curves`` random curves and scale their axes to a sample of the indexed vectors."""
        rng = np.random.default_rng(seed)
        lifted = _lift_to_sphere(sample, radius)
        num_axes = min(num_axes, lifted.shape[1])
        projections = np.linalg.qr(
            rng.standard_normal((num_curves, lifted.shape[1], num_axes))
        )[0]
        projected = lifted @ projections
        means = projected.mean(axis=1, keepdims=True)
        stds = projected.std(axis=1, keepdims=True) + 1e-12
        return cls(
            radius, projections, means, stds, rng.uniform(0.25, 0.75, means.shape)
        )

    def keys(self, vectors: np.ndarray, *, are_queries: bool) -> np.ndarray:
        """Return byte keys of shape (curve, vector, key) that sort in Hilbert order for each curve."""
        if are_queries:
            scaled = vectors / np.maximum(
                np.abs(vectors).max(axis=1, keepdims=True), np.finfo(float).tiny
            )
            points = np.pad(
                scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1),
                ((0, 0), (0, 1)),
            )
        else:
            points = _lift_to_sphere(vectors, self.radius)
        # The projections are roughly normal, so this approximation of the normal CDF makes them roughly uniform.
        uniform = (
            1
            + np.tanh(0.85 * (points @ self.projections - self.centres) / self.spreads)
        ) / 2
        cells = ((uniform + self.shifts) / 2 * 2**AXIS_BITS).astype(np.uint32)
        return hilbert_keys(cells.reshape(-1, cells.shape[2]), AXIS_BITS).reshape(
            *cells.shape[:2], -1
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates as big-endian bytes (Skilling, 2004)."""
    axes = np.array(cells.T, np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            # If this bit is set, invert the low bits of the first axis; otherwise swap the low bits of the two axes.
            invert_mask = ((axis >> level) & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_bits = (
        axes >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None, None]
    ).astype(np.uint8) & 1
    return np.packbits(
        np.bitwise_xor.accumulate(gray_bits.reshape(-1, len(cells)), axis=0), axis=0
    ).T


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
