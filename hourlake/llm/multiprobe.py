"""Multi-probe locality-sensitive hashing (LSH) with p-stable projections.

Each hash quantizes a Gaussian projection into a slot (Datar et al., 2004), and a bucket combines
one slot from each hash in a table. Queries also probe buckets one slot away in some hashes, nearest
boundaries first (Lv et al., 2007). Vectors are lifted onto the unit sphere with one extra
component, which reduces maximum inner product search to nearest neighbour search.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

PROBES_PER_TABLE = 128
# Routing a probe through Spark takes about as long as scoring this many candidates.
PROBE_COST = 50
_QUERY_BATCH_SIZE = 64


def perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the perturbation sets most likely on average to find a neighbour, as 0/1 rows.

    Each row marks the slot boundaries to cross. Boundaries are indexed by distance from the query,
    so ``i`` and ``2 * hashes - 1 - i`` are opposite sides of one slot and are never both crossed.
    """
    near_distances = np.arange(1, hashes + 1) / (2 * hashes + 2)
    expected_costs = np.concatenate((near_distances, 1 - near_distances[::-1])) ** 2
    masks = [np.zeros(2 * hashes)]
    heap = [(expected_costs[0], (0,))]
    while heap and len(masks) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            masks.append(np.bincount(boundaries, minlength=2 * hashes))
        if (next_boundary := boundaries[-1] + 1) < 2 * hashes:
            for candidate in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(candidate)].sum(), candidate))
    return np.array(masks, float)


def lift_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors with norm at most ``radius`` onto the unit sphere by adding one dimension."""
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)))
    )


def lift_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


@dataclass(frozen=True)
class MultiProbeIndex:
    """LSH tables with slots of size ``width``. Each query visits ``probes`` buckets in total.

    A bucket key is a random linear combination of its table and slots, exactly representable as a
    double.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    crossings: np.ndarray
    radius: float
    width: float = 1.0
    probes: int = 1

    @classmethod
    def draw(
        cls, dimensions: int, radius: float, tables: int, hashes: int, seed: int
    ) -> Self:
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((dimensions + 1, tables, hashes)),
            rng.random((tables, hashes)) + 1,
            rng.integers(1 << 40, size=(tables, hashes)).astype(float),
            perturbations(hashes, PROBES_PER_TABLE),
            radius,
        )

    def tuned(self, queries: np.ndarray, neighbours: np.ndarray, recall: float) -> Self:
        """Return a copy with the width and fewest probes to reach ``recall`` on ground-truth pairs."""
        distances = np.linalg.norm(
            lift_queries(queries) - lift_vectors(neighbours, self.radius), axis=1
        )
        max_probes = len(self.shifts) * len(self.crossings)
        trial = replace(
            self, width=2.5 * max(np.quantile(distances, 0.9), 0.01), probes=max_probes
        )
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        while True:
            probed_keys = list(trial.probe_keys(unique_queries))
            first_hit_ranks = [
                np.append(
                    (probed_keys[query_idx] == neighbour_keys[:, np.newaxis]).any(
                        axis=0
                    ),
                    True,
                ).argmax()
                for query_idx, neighbour_keys in zip(
                    query_indices, trial.bucket_keys(neighbours)
                )
            ]
            required_probes = (
                int(np.quantile(first_hit_ranks, recall, method="higher")) + 1
            )
            if required_probes <= max_probes:
                return replace(trial, probes=max(required_probes, len(self.shifts)))
            trial = replace(trial, width=1.25 * trial.width)

    def cost(self, queries: np.ndarray, sample: np.ndarray, n_rows: int) -> float:
        """Estimate the per-query cost, in candidates, for ``n_rows`` vectors like ``sample``."""
        sample_keys = np.sort(self.bucket_keys(sample), axis=None)
        probed_keys = np.array(list(self.probe_keys(np.unique(queries, axis=0))))
        candidate_counts = np.searchsorted(
            sample_keys, probed_keys, "right"
        ) - np.searchsorted(sample_keys, probed_keys)
        return PROBE_COST * self.probes + candidate_counts.sum() / len(
            probed_keys
        ) * n_rows / len(sample)

    def bucket_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        batches = np.array_split(
            lift_vectors(vectors, self.radius), len(vectors) // 4096 + 1
        )
        slots = (np.floor(self._positions(batch)) for batch in batches)
        return np.concatenate(
            [(s * self.multipliers).sum(axis=2) for s in slots]
        ).astype(np.int64)

    def probe_keys(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each query's probe keys across all tables, by ascending squared boundary distance."""
        for batch in np.array_split(
            lift_queries(queries), len(queries) // _QUERY_BATCH_SIZE + 1
        ):
            slots, fractions = np.divmod(self._positions(batch), 1)
            distances = np.concatenate((fractions, 1 - fractions), axis=2)
            key_deltas = np.concatenate((-self.multipliers, self.multipliers), axis=1)[
                np.newaxis
            ]
            boundary_order = np.argsort(distances, axis=2)
            costs = (
                np.take_along_axis(distances, boundary_order, 2) ** 2 @ self.crossings.T
            )
            keys = np.take_along_axis(key_deltas, boundary_order, 2) @ self.crossings.T
            keys += (slots * self.multipliers).sum(axis=2, keepdims=True)
            probe_order = np.argsort(costs.reshape(len(batch), -1), axis=1)[
                :, : self.probes
            ]
            yield from np.take_along_axis(
                keys.reshape(len(batch), -1), probe_order, 1
            ).astype(np.int64)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) / self.width + self.shifts
