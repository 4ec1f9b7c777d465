"""Branch-and-bound maximum inner product search within one shard of integer vectors (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

LEAF_SIZE = 256
NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max
# Widens each bound enough to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


class Ball:
    """A ball tree node, split lazily when a search first visits it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        self.distances = np.linalg.norm(vectors - self.centre, axis=1)

    @cached_property
    def halves(self) -> list["Ball"]:
        """Split at the median along the axis between two distant vectors, which stays balanced even with duplicates."""
        offsets = self.vectors - self.vectors[self.distances.argmax()].astype(float)
        order = np.argsort(
            offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()], kind="stable"
        )
        return [
            Ball(self.ids[indices], self.vectors[indices])
            for indices in np.array_split(order, 2)
        ]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on its inner product with any vector in the ball."""
        radius = self.distances.max()
        padded_radius = radius + _ROUNDING_TOLERANCE * (
            radius + np.linalg.norm(self.centre)
        )
        return queries @ self.centre + np.linalg.norm(queries, axis=1) * padded_radius


@dataclass(frozen=True)
class Neighbours:
    """Search results with one row per query, sorted by descending score. Unfilled slots hold ``NO_SCORE``."""

    ids: np.ndarray
    scores: np.ndarray
    products: int


def search(
    root: Ball,
    query_ids: np.ndarray,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
) -> Neighbours:
    """Return each query's top ``k`` vectors that score at least its ``min_scores`` entry, excluding its own id.

    Queries traverse the tree as a batch. The ball with the highest upper bound is expanded first, and only
    for the queries whose kth score it could still beat or tie.
    """
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), NO_SCORE)
    min_scores = min_scores.copy()
    heap = []
    tie_breaker = count()
    num_products = 0

    def enqueue(ball: Ball, active: np.ndarray) -> None:
        bounds = ball.bounds(queries[active])
        heapq.heappush(heap, (-bounds.max(), next(tie_breaker), ball, active, bounds))

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, ball, active, bounds = heapq.heappop(heap)
        active = active[bounds >= min_scores[active]]
        if len(active) and len(ball.ids) > LEAF_SIZE:
            for child in ball.halves:
                enqueue(child, active)
        elif len(active):
            leaf_scores = inner_products(queries[active], ball.vectors)
            num_products += leaf_scores.size
            leaf_scores[
                (leaf_scores < min_scores[active, None])
                | (query_ids[active, None] == ball.ids)
            ] = NO_SCORE
            has_candidates = leaf_scores.max(axis=1) > NO_SCORE
            active, leaf_scores = active[has_candidates], leaf_scores[has_candidates]
            all_scores = np.hstack([scores[active], leaf_scores])
            all_ids = np.hstack(
                [ids[active], np.broadcast_to(ball.ids, leaf_scores.shape)]
            )
            top_k = np.lexsort((all_ids, ~all_scores))[:, :k]
            ids[active], scores[active] = (
                np.take_along_axis(values, top_k, 1) for values in (all_ids, all_scores)
            )
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
    return Neighbours(ids, scores, num_products)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if every partial sum fits and arbitrary-precision integers if not."""
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
        < 2**52
    ):
        return (queries.astype(float) @ vectors.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.T.astype(object))
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )
