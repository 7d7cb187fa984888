"""Binary quantization of unit vectors with unbiased inner product estimates (based on Gao and Long, SIGMOD 2024).

A vector's *code* holds its sign bits after a random rotation. The inner product of the vector and its own code is
stored as a correction *factor*. Inverting the rotation and dividing by this factor reconstructs the vector with
zero-mean error, whose variance can also be derived from the factor.

Each vector is encoded twice, using independent rotations. A pair's inner product is estimated from the first code
of one vector and the second code of the other. Their errors are independent, so the product is also unbiased and
no full-precision vector is needed.

The codes represent the *residual* from a common centre, and the residual's norm is stored alongside them. Two unit
vectors with residuals x and y have cosine similarity 1 + dot(x, y) - (|x|^2 + |y|^2) / 2, so the error decreases as
the vectors cluster more tightly around the centre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plotsift.llm.arrays import raw_bytes, to_binary


@dataclass(frozen=True)
class BinaryQuantizer:
    """Sign-bit quantizer. Both ``rotations`` have orthonormal rows, and pad a residual to code length and rotate it."""

    rotations: np.ndarray
    centre: np.ndarray | float = 0.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        min_bits: int,
        rng: np.random.Generator,
        centre: np.ndarray | float = 0.0,
    ) -> BinaryQuantizer:
        bits = 8 * math.ceil(max(dimensions, min_bits) / 8)
        q, r = np.linalg.qr(rng.normal(size=(2, bits, dimensions)))
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        return cls(
            (q.transpose(0, 2, 1) * signs[:, :, None]).astype(np.float32), centre
        )

    @property
    def bits(self) -> int:
        return self.rotations.shape[2]

    @property
    def layout(self) -> np.dtype:
        return np.dtype(
            [
                ("signs", np.uint8, (2, self.bits // 8)),
                ("factor", "<f4", (2,)),
                ("norm", "<f4"),
            ]
        )

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each unit vector's residual as bytes containing both codes, their correction factors and the norm."""
        codes = np.zeros(len(vectors), self.layout)
        residuals = vectors - self.centre
        codes["norm"] = norms = np.linalg.norm(residuals, axis=1)
        for code_index, rotation in enumerate(self.rotations):
            rotated = residuals @ rotation
            codes["signs"][:, code_index] = np.packbits(rotated > 0, axis=1)
            products = np.abs(rotated).sum(axis=1) / math.sqrt(self.bits)
            codes["factor"][:, code_index] = np.divide(
                products, norms, out=np.ones(len(vectors)), where=norms > 0
            )
        return to_binary(
            codes.view(np.uint8), np.arange(len(vectors) + 1) * self.layout.itemsize
        )

    def estimates(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Estimate the pairwise cosine similarities between the left and right vectors."""
        left_codes = self._codes(left)
        right_codes = self._codes(right)
        cosines = self._corrected(left_codes, 0) @ self._corrected(right_codes, 1).T
        cosines += 1 - left_codes["norm"][:, None] ** 2 / 2
        cosines -= right_codes["norm"] ** 2 / 2
        return cosines

    def standard_errors(
        self, left: pa.Array, right: pa.Array, cosine: float
    ) -> np.ndarray:
        """Return an upper bound on the standard error per left vector, assuming a true similarity of ``cosine``."""
        left_var = self._error_variances(self._codes(left), 0)
        right_var = self._error_variances(self._codes(right), 1)
        # The component of one residual orthogonal to another is bounded by the distance between them.
        squared_distance = 2 - 2 * cosine
        right_var = right_var.max(initial=0)
        return np.sqrt(
            (left_var + right_var) * squared_distance
            + left_var * right_var * (self.rotations.shape[1] - 1)
        )

    def pair_errors(
        self,
        left: pa.Array,
        right: pa.Array,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        cosine: float,
    ) -> np.ndarray:
        """Return the standard error, rather than a bound, for each pair indexed by ``left_idx`` and ``right_idx``."""
        code_arrays = self._codes(left), self._codes(right)
        left_var = self._error_variances(code_arrays[0], 0)[left_idx]
        right_var = self._error_variances(code_arrays[1], 1)[right_idx]
        x, y = (
            np.maximum(codes["norm"][rows].astype(float) ** 2, 1e-30)
            for codes, rows in zip(code_arrays, (left_idx, right_idx))
        )
        squared_sine = np.clip(1 - (cosine - 1 + (x + y) / 2) ** 2 / (x * y), 0, 1)
        return np.sqrt(
            (left_var * y + right_var * x) * squared_sine
            + left_var * right_var * (self.rotations.shape[1] - 1)
        )

    def _codes(self, encoded: pa.Array) -> np.ndarray:
        return raw_bytes(encoded)[0].view(self.layout)

    def _corrected(self, codes: np.ndarray, code_index: int) -> np.ndarray:
        signs = (
            np.unpackbits(codes["signs"][:, code_index], axis=1).astype(np.float32) * 2
            - 1
        )
        scale = codes["norm"] / (codes["factor"][:, code_index] * math.sqrt(self.bits))
        return signs @ self.rotations[code_index].T * scale[:, None]

    def _error_variances(self, codes: np.ndarray, code_index: int) -> np.ndarray:
        """Return each corrected code's variance per direction orthogonal to its residual. Variance along it is zero."""
        return (
            codes["norm"] ** 2
            * np.maximum(codes["factor"][:, code_index].astype(float) ** -2 - 1, 0)
            / (self.bits - 1)
        )
