"""Pivot index geometry and top-k inner product search of one shard for a block of queries.

Each indexed vector is lifted onto a sphere by adding one coordinate, which is 0 for queries. The
squared distance is then ``|query|^2 + radius^2 - 2 * score``, so the highest scores are the nearest
neighbours and the triangle inequality applies. Distances are only used to prune rings, with a
tolerance for rounding errors. Scores are exact integers.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortlens.llm.arrays import run_offsets

NO_SCORE = np.iinfo(np.int64).min

_RELATIVE_TOLERANCE = 1e-6


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as float64."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise scores using the fastest exact dtype. Scores that overflow int64 saturate."""
    max_abs_score = np.sqrt(squared_norms(queries).max() * squared_norms(vectors).max())
    dtype = (
        np.float64
        if max_abs_score < 2.0**52
        else np.int64 if max_abs_score < 2.0**62 else object
    )
    scores = queries.astype(dtype) @ vectors.astype(dtype).T
    return (
        scores.clip(NO_SCORE + 1, -NO_SCORE - 1) if dtype is object else scores
    ).astype(np.int64)


class Annuli(NamedTuple):
    """Index partitions, each bounded by an inner and an outer distance from one pivot."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


@dataclass(frozen=True)
class Sphere:
    """The maximum squared norm of the indexed vectors, and the pivots in lifted coordinates."""

    squared_radius: float
    pivots: np.ndarray

    @property
    def dimensions(self) -> int:
        """The vector dimensionality before lifting."""
        return self.pivots.shape[1] - 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Append the coordinate that places each indexed vector on the sphere."""
        return np.column_stack(
            [
                vectors,
                np.sqrt(np.maximum(self.squared_radius - squared_norms(vectors), 0)),
            ]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point to each pivot. Queries may omit the extra coordinate."""
        products = points @ self.pivots[:, : points.shape[1]].T
        return np.sqrt(
            np.maximum(
                squared_norms(points)[:, None]
                + squared_norms(self.pivots)
                - 2 * products,
                0,
            )
        )

    def best_scores(self, queries: np.ndarray, annuli: Annuli) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        pivot_distances = self.distances(queries)[:, annuli.pivots]
        scale = (squared_norms(queries) + self.squared_radius)[:, None]
        min_distances = np.maximum(
            pivot_distances - annuli.outer, annuli.inner - pivot_distances
        ).clip(0)
        return np.maximum(
            (scale * (1 + _RELATIVE_TOLERANCE) - min_distances**2) / 2, NO_SCORE
        )


class TopKAccumulator:
    """Tracks the top k (score, id) pairs and the minimum qualifying score for each query in a block."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-vector score matrix into the top k. Ties go to the smaller id."""
        k = self.scores.shape[1]
        min_scores = self.floors[query_indices]
        if len(ids) > k and (is_unset := min_scores == NO_SCORE).any():
            min_scores[is_unset] = np.partition(scores[is_unset], -k)[:, -k]
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        updated = query_indices[rows[run_offsets(rows)[:-1]]]
        all_queries = np.append(np.repeat(updated, k), query_indices[rows])
        all_scores = np.append(self.scores[updated], scores[rows, columns])
        all_ids = np.append(self.ids[updated], ids[columns])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[run_offsets(all_queries[order])[:-1, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


class Shard(NamedTuple):
    """An index shard made up of rings. A ring is an annulus with the ids and vectors it contains."""

    sphere: Sphere
    annuli: Annuli
    ids: list[np.ndarray]
    vectors: list[np.ndarray]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKAccumulator
    ) -> int:
        """Update ``top_k`` from this shard, excluding self-matches, and return the number of scores computed.

        Each query probes rings nearest first, in rounds of doubling size, and stops at the first
        ring whose upper bound is below its k-th score.
        """
        upper_bounds = self.sphere.best_scores(queries, self.annuli)
        probe_order = np.lexsort(
            (self.sphere.distances(queries)[:, self.annuli.pivots], -upper_bounds)
        )
        probe_rounds = np.log2(np.argsort(probe_order) + 1).astype(np.int8)
        num_scores = 0
        for probe_round in range(probe_rounds.max() + 1):
            should_probe = (probe_rounds == probe_round) & (
                upper_bounds >= top_k.floors[:, None]
            )
            if not should_probe.any():
                break
            for ring in np.flatnonzero(should_probe.any(axis=0)):
                query_indices = np.flatnonzero(should_probe[:, ring])
                scores = inner_products(queries[query_indices], self.vectors[ring])
                scores[query_ids[query_indices, None] == self.ids[ring]] = NO_SCORE
                top_k.offer(query_indices, self.ids[ring], scores)
                num_scores += scores.size
        return num_scores
