"""Task-local operations on variable-length vectors: exact cosine similarity and projection to fixed-width unit vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plotsift.llm.arrays import flat, ranges, row_sums

_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ScaledVectors:
    """Finite, nonzero vectors, each scaled by a power of two to avoid overflow and underflow when squaring."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> ScaledVectors:
        values, bounds = flat(vectors)
        values = values.astype(float)
        _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), bounds[:-1]))
        return cls(np.ldexp(values, -np.repeat(exponents, np.diff(bounds))), bounds)

    def units(self, width: int) -> np.ndarray:
        """Return unit vectors of ``width`` dimensions, zero-padding shorter vectors and projecting any extra dimensions.

        All tasks use the same Gaussian random projection. It preserves a cosine c to about (1 - c^2) / sqrt(width).
        """
        unit_vectors = np.zeros((len(self.bounds) - 1, width))
        for chunk_index, (rows, chunk) in enumerate(self._stretches(width)):
            if chunk_index:
                chunk = chunk @ np.random.default_rng(chunk_index).normal(
                    0, 1 / math.sqrt(width), (width, width)
                )
            unit_vectors[rows] += chunk
        return unit_vectors / np.linalg.norm(unit_vectors, axis=1, keepdims=True)

    def cosines(self, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        """Compute each row pair's cosine similarity in double precision over all components, in chunks of ``width``."""
        dot_products = np.zeros(len(a))
        row_positions = np.zeros(len(self.bounds) - 1, np.int64)
        for rows, chunk in self._stretches(width):
            row_positions[:], row_positions[rows] = -1, np.arange(len(rows))
            pairs = np.flatnonzero((row_positions[a] >= 0) & (row_positions[b] >= 0))
            if not len(pairs):
                break
            for batch in np.array_split(
                pairs, 1 + len(pairs) * width // _COMPONENTS_PER_BATCH
            ):
                dot_products[batch] += np.einsum(
                    "ij,ij->i",
                    chunk[row_positions[a[batch]]],
                    chunk[row_positions[b[batch]]],
                )
        norms = np.sqrt(row_sums(self.values**2, self.bounds))
        return dot_products / (norms[a] * norms[b])

    def _stretches(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk of ``width`` components, yield the indices of the rows present and their zero-padded values."""
        sizes = np.diff(self.bounds)
        for start in range(0, sizes.max(initial=0), width):
            rows = np.flatnonzero(sizes > start)
            chunk_sizes = np.minimum(sizes[rows] - start, width)
            chunk = np.zeros((len(rows), width))
            chunk[np.arange(width) < chunk_sizes[:, None]] = self.values[
                ranges(self.bounds[rows] + start, chunk_sizes)
            ]
            yield rows, chunk
