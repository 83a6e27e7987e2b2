"""Approximate nearest neighbour search by collision counting (query-aware LSH; Huang et al., 2015).

The index stores one sorted array per random projection. A row collides with a query in an array if it falls within
a window centred on the query's projection. Widening the window simulates a coarser hash table without building it
(virtual rehashing). Only rows that collide in enough arrays are compared with the query.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from reelcast.llm.vectors import (
    COMPONENTS_PER_BLOCK,
    pad_or_truncate,
    search_in_blocks,
    filter_valid_vectors,
)

_DIAMETER = 2.0


@dataclass(frozen=True)
class CollisionParams:
    """LSH search parameters. Radii are distances between unit vectors; ``window`` is the window half-width in radii.

    ``miss_rate`` is the probability that a row exactly at the final radius has too few collisions, assuming
    independent projections. The projections actually come from a single rotation, which makes misses much rarer,
    and closer rows are even less likely to be missed.
    """

    projections_per_component: int = 2
    min_projections: int = 128
    window: float = 1.2
    first_radius: float = 0.125
    growth: float = math.sqrt(2)
    miss_rate: float = 0.05
    seed: int = 0

    def __post_init__(self):
        if (
            self.growth <= 1
            or min(self.projections_per_component, self.window, self.first_radius) <= 0
        ):
            raise ValueError(
                "growth must be above 1, and projections_per_component, window and first_radius above 0"
            )

    def min_collisions(self, n_projections: int) -> int:
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.window) - 1
        stddev = math.sqrt(n_projections * collision_prob * (1 - collision_prob))
        return math.ceil(
            n_projections * collision_prob + normal.inv_cdf(self.miss_rate) * stddev
        )

    def directions(self, n_components: int) -> np.ndarray:
        """Return one direction per row, scaled so that a unit vector's projections are approximately standard normal.

        Higher-dimensional vectors get more projections because their distances vary less.
        """
        n_projections = max(
            self.projections_per_component * n_components, self.min_projections
        )
        basis, _ = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal(
                (n_projections, n_components)
            )
        )
        return basis * math.sqrt(n_projections)


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two so squaring cannot overflow, and return the scaled vectors and norms."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=-1))


class CollisionIndex:
    """Sorted-projection index over a matrix's rows, which must be non-zero. ``n_verified`` counts exact comparisons."""

    def __init__(self, matrix: np.ndarray, params: CollisionParams):
        self.n_verified = 0
        self._params = params
        self._vectors, self._lengths = _rescale_vectors(matrix)
        self._directions = params.directions(matrix.shape[1])
        self._min_collisions = params.min_collisions(len(self._directions))
        # Shift the arrays into disjoint ranges and concatenate them, so one binary search call finds every window.
        max_extent = (
            np.linalg.norm(self._directions, axis=1).max() + params.window * _DIAMETER
        )
        self._shifts = 2 * (max_extent + 1) * np.arange(len(self._directions))
        projected = (
            self._directions @ self._vectors.T / self._lengths + self._shifts[:, None]
        )
        order = projected.argsort(axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1).ravel()
        self._rows = order.astype(np.min_scalar_type(len(matrix))).ravel()

    def _count(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each row's occurrences in the given ranges of the sorted arrays."""
        row_slices = [
            self._rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.bincount(np.concatenate(row_slices), minlength=len(self._vectors))

    def search(
        self, query: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, list[float]]:
        query, query_norm = _rescale_vectors(query)
        query = pad_or_truncate(query, self._vectors.shape[1])
        centres = self._directions @ query / query_norm + self._shifts
        starts = ends = np.searchsorted(self._sorted, centres)
        collisions = np.zeros(len(allowed), np.int64)
        unverified = allowed.copy()
        top_rows = np.empty(0, np.int64)
        cosines = np.empty(0)
        radius = min(self._params.first_radius, _DIAMETER)
        while True:
            half_width = self._params.window * radius
            new_starts, new_ends = np.searchsorted(
                self._sorted, [centres - half_width, centres + half_width]
            )
            collisions += self._count(new_starts, starts) + self._count(ends, new_ends)
            starts, ends = new_starts, new_ends

            is_candidate = collisions >= (
                self._min_collisions if radius < _DIAMETER else 0
            )
            # Verify the rows with the most collisions early: their distances keep the next radius from overshooting.
            is_candidate[
                np.argpartition(-collisions, min(k, len(collisions) - 1))[: k + 1]
            ] = True
            new_rows = np.flatnonzero(unverified & is_candidate)
            unverified[new_rows] = False
            self.n_verified += len(new_rows)
            new_cosines = (self._vectors[new_rows] * query).sum(axis=1) / (
                self._lengths[new_rows] * query_norm
            )
            top_rows = np.append(top_rows, new_rows)
            cosines = np.append(cosines, new_cosines)
            order = np.lexsort((top_rows, -cosines))[:k]
            top_rows = top_rows[order]
            cosines = cosines[order]

            kth_distance = (
                math.sqrt(2 - 2 * np.clip(cosines[-1], -1, 1))
                if len(top_rows) == k
                else _DIAMETER
            )
            if kth_distance <= radius:
                return top_rows, cosines.tolist()
            radius = min(radius * self._params.growth, kth_distance)


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    params: CollisionParams = CollisionParams(),
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` rows by cosine similarity for each query, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``, the double-precision cosine similarity of the original vectors, with ties broken by the smaller id.
    Every row is indexed and there is no candidate limit: a search stops once its radius covers the ``k``-th
    neighbour. A query returns fewer than ``k`` rows only if fewer are available. Empty input returns no rows.

    Rows with a null id, a null, empty or zero vector, or a null or non-finite component are dropped. Short vectors
    are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    is_nonzero = exists("embedding", lambda x: x != 0)
    return search_in_blocks(
        filter_valid_vectors(vectors).filter(is_nonzero),
        filter_valid_vectors(queries).filter(is_nonzero),
        k,
        lambda matrix: CollisionIndex(matrix, params),
        "double",
        components_per_block,
    )
