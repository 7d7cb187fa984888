"""Locality-sensitive hashing (LSH): similar unit vectors share a bucket in at least one *band* with high probability.

Each band combines several hash functions, each of which selects the nearest of a set of random directions.
Embeddings often cluster around a common direction and would all hash alike without centering, so they are hashed
relative to an *origin* closer to their centroid. Centering also widens the angle between similar vectors, and a
sample is used to estimate how many extra bands this requires.

A single origin cannot center several dense clusters. Hot buckets are split with additional hash functions while the
savings estimated from the sample exceed the cost of the extra bands. The resulting small buckets are rehashed into
the planned bucket count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from plotsift.llm.arrays import splitmix64

_BITS_PER_HASH = 8
# Keep splitting while the average vector's bucket exceeds the target size by this factor.
_HOT_BUCKET_THRESHOLD = 8
# Limit extra hash functions because the directions are sent to every task. Remaining hot buckets are split into tiles.
_FURTHER_CHOICES, _DIRECTION_BYTES = 8, 128 << 20
# Reject a non-zero origin if it requires at least this many bands.
_MAX_BANDS = 1024
# Candidate origins, as fractions of the centroid vector.
_CENTERING_FACTORS = (0.0, 0.5, 0.75, 0.9, 1.0)
# Shuffling a vector's entry in one band costs about as much as screening this many candidate pairs.
_PAIRS_PER_ENTRY = 1000
_TRIAL_BANDS = 4
_TRIALS = 10_000


@dataclass(frozen=True)
class Bands:
    """LSH bands with ``size`` buckets each. ``directions`` has axes (band, hash function, dimension, direction)."""

    origin: np.ndarray
    directions: np.ndarray
    size: int

    @classmethod
    def plan(
        cls,
        sample: np.ndarray,
        screening_sample: np.ndarray,
        num_vectors: int,
        bucket_rows: int,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> Bands:
        """Choose the lowest-cost bands for ``num_vectors`` that achieve ``recall`` at ``threshold`` on the sample.

        ``screening_sample`` is the subset of the sample whose pairs must be screened when they share a bucket.
        """
        bits = math.log2(max(4, num_vectors / bucket_rows))
        min_hashes = math.ceil(bits / _BITS_PER_HASH)
        dim = sample.shape[1]
        num_directions = math.ceil(2 ** (bits / min_hashes))
        num_buckets = num_directions**min_hashes
        angles, collision_rates = _estimate_collision_rates(
            math.acos(threshold), num_directions, rng
        )
        trial_directions = rng.standard_normal(
            (_TRIAL_BANDS, min_hashes + _FURTHER_CHOICES, dim, num_directions),
            np.float32,
        )

        def required_bands(origin: np.ndarray, num_hashes: int) -> float:
            if not origin.any():
                return math.ceil(
                    math.log(
                        1 - recall,
                        max(1 - collision_rates[0] ** num_hashes, 1 / _TRIALS),
                    )
                )
            max_angles = _max_link_angles(sample, origin, threshold)
            miss_rates = 1 - np.exp(
                num_hashes
                * np.interp(max_angles, angles, np.log(collision_rates), right=-np.inf)
            )
            return next(
                (
                    bands
                    for bands in range(1, _MAX_BANDS)
                    if np.mean(miss_rates**bands) <= 1 - recall
                ),
                math.inf,
            )

        def estimate_bucket_size(origin: np.ndarray, num_hashes: int) -> float:
            return num_vectors * cls(
                origin, trial_directions[:, :num_hashes], num_buckets
            ).crowding(screening_sample)

        def cost(origin: np.ndarray, num_hashes: int = min_hashes) -> float:
            return required_bands(origin, num_hashes) * (
                1 + estimate_bucket_size(origin, num_hashes) / _PAIRS_PER_ENTRY
            )

        origin, num_hashes = (
            min(
                (factor * centroid(screening_sample) for factor in _CENTERING_FACTORS),
                key=cost,
            ),
            min_hashes,
        )
        while (
            num_hashes < trial_directions.shape[1]
            and estimate_bucket_size(origin, num_hashes)
            > _HOT_BUCKET_THRESHOLD * bucket_rows
        ):
            too_large = (
                required_bands(origin, num_hashes + 1)
                * trial_directions[0, : num_hashes + 1].nbytes
                > _DIRECTION_BYTES
            )
            if too_large or cost(origin, num_hashes + 1) >= cost(origin, num_hashes):
                break
            num_hashes += 1
        return cls(
            origin,
            rng.standard_normal(
                (required_bands(origin, num_hashes), num_hashes, dim, num_directions),
                np.float32,
            ),
            num_buckets,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each band."""
        centered = (vectors - self.origin).astype(np.float32)
        buckets = np.zeros((len(vectors), len(self.directions)), np.int64)
        for band, projections in enumerate(self.directions):
            for projection in projections:
                buckets[:, band] = buckets[:, band] * projection.shape[1] + (
                    centered @ projection
                ).argmax(axis=1)
        num_signatures = self.directions.shape[3] ** self.directions.shape[1]
        return (
            buckets
            if num_signatures <= self.size
            else (splitmix64(buckets) % self.size).astype(np.int64)
        )

    def crowding(self, vectors: np.ndarray) -> float:
        """Return the collision rate: the fraction of pairs that share a bucket, averaged over bands."""
        sizes = np.concatenate(
            [np.unique(band, return_counts=True)[1] for band in self.buckets(vectors).T]
        )
        return float(sizes @ (sizes - 1)) / max(
            1, len(vectors) * (len(vectors) - 1) * len(self.directions)
        )


def centroid(vectors: np.ndarray) -> np.ndarray:
    return vectors.sum(axis=0) / max(1, len(vectors))


def _estimate_collision_rates(
    min_angle: float, num_directions: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the hash collision probability by angle. With Gaussian directions, it depends only on the angle."""
    angles = min_angle + (math.pi / 2 - min_angle) * np.linspace(0, 1, 16) ** 2
    base, noise = rng.standard_normal((2, _TRIALS, num_directions), np.float32)
    hashes = base.argmax(axis=1)
    return angles, np.array(
        [
            np.mean(hashes == (math.cos(a) * base + math.sin(a) * noise).argmax(axis=1))
            for a in angles
        ]
    )


def _max_link_angles(
    vectors: np.ndarray, origin: np.ndarray, threshold: float
) -> np.ndarray:
    """Bound the angle at ``origin`` between each unit vector and any neighbour that meets the similarity threshold."""
    radius = math.sqrt(2 - 2 * threshold)
    distances = np.linalg.norm(vectors - origin, axis=1)
    return np.where(
        distances > radius,
        np.arcsin(radius / np.maximum(distances, radius + 1e-12)),
        math.pi,
    )
