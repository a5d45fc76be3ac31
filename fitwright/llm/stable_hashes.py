"""Locality-sensitive hashing for Euclidean distance using 2-stable projections (Datar et al., 2004).

The Gaussian projections of two vectors differ by their distance times a standard normal, so binning the projections
makes close vectors collide more often than distant ones. For unit vectors, distance is a function of cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from fitwright.functions.draws import DEFAULT_SEED

# The bin width is WIDTH_IN_RADII times the search radius, which is clamped to at least MIN_RADIUS.
WIDTH_IN_RADII, MIN_RADIUS = 4, 0.01
# Vectors and projections are rounded to multiples of 1 / QUANTIZATION_SCALE. This makes their inner products exact in
# double precision, so a vector gets the same bins in any batch and on any processor.
QUANTIZATION_SCALE = 2.0**20
ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class StableHashes:
    """``tables`` independent hash functions, each combining a vector's bins on ``projections`` random projections."""

    tables: int
    projections: int
    width: float
    seed: int = DEFAULT_SEED

    @classmethod
    def tuned(
        cls,
        min_cosine: float,
        miss_chance: float,
        vectors: int,
        seed: int = DEFAULT_SEED,
    ) -> "StableHashes":
        """Choose parameters so a pair at ``min_cosine`` shares no bucket with probability at most ``miss_chance``.

        The number of ``vectors`` only affects cost: it sets how many projections are used to separate unrelated ones.
        """
        if not (0 < min_cosine <= 1 and 0 < miss_chance < 1):
            raise ValueError(
                "min_cosine must be above 0 and at most 1, and miss_chance between 0 and 1."
            )
        radius = max(math.sqrt(2 - 2 * min_cosine), MIN_RADIUS)
        width = WIDTH_IN_RADII * radius
        num_projections = math.ceil(
            math.log(max(vectors, 2))
            / -math.log(collision_probability(math.sqrt(2), width))
        )
        num_tables = math.ceil(
            math.log(miss_chance)
            / math.log1p(-(collision_probability(radius, width) ** num_projections))
        )
        return cls(num_tables, num_projections, width, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket id for each unit vector in each table. Requires at least one vector."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        shape = (self.tables, self.projections)
        projection_matrix = _quantize(
            rng.standard_normal((unit_vectors.shape[1], math.prod(shape)))
        )
        offsets = rng.uniform(0, self.width, math.prod(shape))
        multipliers = rng.integers(2**63, size=shape) | 1

        def hash_batch(batch: np.ndarray) -> np.ndarray:
            bins = np.floor(
                (_quantize(batch) @ projection_matrix + offsets) / self.width
            ).astype(np.int64)
            return np.einsum("vtp,tp->vt", bins.reshape(-1, *shape), multipliers)

        return np.vstack(
            [
                hash_batch(unit_vectors[i : i + ROWS_PER_BATCH])
                for i in range(0, len(unit_vectors), ROWS_PER_BATCH)
            ]
        )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors at this distance fall into the same bin of a single projection."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(ratio**2) / 2) / ratio
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = matrix.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * QUANTIZATION_SCALE) / QUANTIZATION_SCALE
