"""Prune pairwise comparisons in oversized candidate groups by identifying core texts and outliers.

Each text in a group is compared with a single *pivot* on full n-gram sets, which takes linear time.
The *core* consists of the texts close to the pivot.

- When counting edges, the pivot is the set of n-grams found in most of the group. Jaccard distance is
  a metric, so any two texts within half the maximum distance of that set are guaranteed to match.
- When only clustering, the pivot is the text nearest to that set. All texts that match it belong to
  the same cluster, so this core has twice the radius.

An *outlier* (``LONER``) has so many n-grams absent from every other text in any oversized group that
it cannot match any of them. Such texts inflate a bucket when they share only a disclaimer or a page template.

The results are correct for any pivot. A poor pivot only leaves more texts to compare pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from starloom.llm.minhash import word_ngrams
from starloom.llm.words import text_slices
from starloom.operators.joins import skew_join
from starloom.session import stage

# Values of the "standing" column. FRINGE marks texts in an oversized group that are neither core texts nor outliers.
CORE = "core"
FRINGE = "fringe"
LONER = "loner"
UNCROWDED = "uncrowded"
# Keeps borderline texts in FRINGE so that floating-point error cannot decide their classification.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CoreSearch:
    """Finds outliers and cores. A core is a clique if ``every_pair`` is set; otherwise it need only be connected."""

    ngram: int
    threshold: float
    every_pair: bool

    def standings(self, candidates: DataFrame) -> DataFrame:
        """Return ``(node, standing, root, links)`` for each text in ``candidates(home, node, copies, text, votes)``.

        Each ``home`` group's pivot is selected from the sample flagged by ``votes``, which must fit in one task.
        For a core text, ``root`` is the core's minimum node and ``links`` is the document count of its other texts.
        """
        ngram_size = self.ngram
        every_pair = self.every_pair

        def select_group_pivot(sample: pa.Table) -> pa.Table:
            pivot = _select_pivot(
                list(_iter_ngram_sets(sample["text"].combine_chunks(), ngram_size)),
                must_be_text=not every_pair,
            )
            return pa.table(
                {
                    "home": sample["home"][:1],
                    "pivot": pa.array([pivot], pa.list_(pa.int64())),
                }
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _compare_to_pivots(batch[chunk], ngram_size)
                    for chunk in text_slices(batch["text"])
                )

        samples = candidates.filter("votes").select("home", "text")
        pivots = stage(
            samples.groupBy("home").applyInArrow(
                select_group_pivot, "home bigint, pivot array<bigint>"
            )
        )
        schema = "home bigint, node bigint, copies bigint, likeness double, size bigint, extra array<bigint>"
        scored = stage(
            skew_join(candidates, pivots, "home").mapInArrow(score_batches, schema)
        )

        core_threshold = (
            (1 + self.threshold) / 2 + _ROUNDING_TOLERANCE
            if every_pair
            else self.threshold
        )
        is_core = col("likeness") >= core_threshold
        is_outlier = 1 - col("own") / col("size") < self.threshold - _ROUNDING_TOLERANCE
        core_aggs = F.min("node").alias("root"), F.sum("copies").alias("documents")
        cores = stage(scored.filter(is_core).groupBy("home").agg(*core_aggs))
        texts = skew_join(scored.drop("extra"), cores, "home", "left")
        return texts.join(
            _count_exclusive_ngrams(scored, pivots), "node", "left"
        ).select(
            "node",
            when(is_core, CORE)
            .when(is_outlier, LONER)
            .otherwise(FRINGE)
            .alias("standing"),
            when(is_core, col("root")).alias("root"),
            when(is_core, col("documents") - col("copies")).alias("links"),
        )


def is_pair_resolved(left: Column, right: Column) -> Column:
    """Return whether all edges between two groups of texts, each a ``struct(home, standing)``, are already known."""
    same_core = (
        (left.standing == CORE) & (right.standing == CORE) & (left.home == right.home)
    )
    both_oversized = (left.standing != UNCROWDED) & (right.standing != UNCROWDED)
    return same_core | (
        both_oversized & ((left.standing == LONER) | (right.standing == LONER))
    )


def _count_exclusive_ngrams(scored: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return ``(node, own)``, counting each text's n-grams found in no other text or pivot. Zero counts are omitted.

    A pivot represents all the n-grams its group shares with it, so only the differences are shuffled.
    """
    exploded = scored.select("node", explode("extra").alias("ngram"))
    exploded = exploded.unionByName(
        pivots.select(explode("pivot").alias("ngram")), allowMissingColumns=True
    )
    ngram_counts = exploded.groupBy("ngram").agg(
        count("*").alias("holders"), F.max("node").alias("node")
    )
    return (
        ngram_counts.filter("holders = 1 AND node IS NOT NULL")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )


def _compare_to_pivots(batch: pa.RecordBatch, ngram_size: int) -> pa.RecordBatch:
    """Compute each text's Jaccard similarity to its pivot, its n-gram count, and its n-grams missing from the pivot."""
    ngrams = list(_iter_ngram_sets(batch["text"], ngram_size))
    pivots = [pivot.values.to_numpy() for pivot in batch["pivot"]]
    extra_ngrams = map(partial(np.setdiff1d, assume_unique=True), ngrams, pivots)
    return pa.record_batch(
        {name: batch[name] for name in ("home", "node", "copies")}
        | {
            "likeness": pa.array(map(_jaccard, ngrams, pivots), pa.float64()),
            "size": pa.array(map(len, ngrams), pa.int64()),
            "extra": pa.array(extra_ngrams, pa.list_(pa.int64())),
        }
    )


def _iter_ngram_sets(texts: pa.Array, ngram_size: int) -> Iterator[np.ndarray]:
    for chunk in text_slices(texts):
        ngrams = word_ngrams(texts[chunk], ngram_size)
        yield from (
            np.unique(ngrams.values[start:end].view(np.int64))
            for start, end in pairwise(ngrams.offsets)
        )


def _select_pivot(ngram_sets: list[np.ndarray], must_be_text: bool) -> np.ndarray:
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    consensus = ngrams[2 * counts > len(ngram_sets)]
    return (
        max(ngram_sets, key=lambda ngram_set: _jaccard(ngram_set, consensus))
        if must_be_text
        else consensus
    )


def _jaccard(ngrams: np.ndarray, others: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(ngrams, others, assume_unique=True))
    return intersection_size / (len(ngrams) + len(others) - intersection_size)
