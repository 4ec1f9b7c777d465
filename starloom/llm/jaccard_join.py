"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. A single pass computes a digest of each document's words and one hash per band. Documents with the
   same digest are collapsed into one *text*, so exact duplicates add no further cost.
2. The band hashes are shuffled, and texts that share a bucket become candidates.
3. Candidates are partitioned into *blocks* of bounded size, co-locating near-duplicates. A text is sent
   once to each block in which it has a candidate, regardless of how many bands or candidates match.
4. Each task takes a pair of blocks (a *tile*), verifies their texts on full n-gram sets, and emits
   results per text.

Candidate pairs are never materialized as rows. A group too large for one block is first split in linear
time (see ``cores``) into a *core* of near-duplicates, *outliers* that share no more than a passage, and
the remaining *fringe*. Only unresolved pairs go to the blocks, where they are compared by matrix products.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.cores import UNCROWDED, CoreSearch, is_pair_resolved
from starloom.llm.corpus import document_key, keyed_rows, repartition_if_small
from starloom.llm.minhash import Banding, jaccard_matrix, word_ngrams
from starloom.llm.words import Lists, text_slices
from starloom.operators.components import (
    connected_components,
    local_connected_components,
)
from starloom.operators.joins import skew_join
from starloom.session import stage


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    Bands and rows are chosen, within ``max_hashes``, so that a pair exactly at the threshold is found
    with probability ``recall``; more similar pairs are almost always found. No pair below the threshold
    is reported. A block holds about ``block_ngrams`` n-grams or ``block_texts`` texts, whichever comes first.

    Only ``doc_id`` and ``text`` are read. Text is tokenized on whitespace and lowercased, and a text
    with fewer than ``ngram`` words is a single n-gram. Null or blank texts never match.
    Every row counts as a document, so duplicate rows match each other. Null ids sort first.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 192
    block_ngrams: int = 500_000
    block_texts: int = 1_200

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, class_id, n_links, class_size)`` for every row.

        A cluster is a connected component of the similarity graph, and ``class_id`` is its minimum ``doc_id``.
        """
        class_id = col("leader.doc_id").alias("class_id")
        return self._classify(docs, count_links=True).select(
            "key.doc_id", class_id, "n_links", "class_size"
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the matching pairs of distinct texts and the mapping from documents to texts.

        The first result is ``(left_id, right_id, jaccard)`` with the smaller id on the left, and the
        second is ``(doc_id, text_id)``. A text is identified by the minimum id among its exact duplicates.
        """
        doc_digests, texts = self._distinct_texts(docs)
        assignments = self._seat(docs, texts, core_search=None)
        edges = self._verify(
            docs, assignments, _build_edge_table, "a bigint, b bigint, jaccard double"
        )
        for side in "ab":
            edges = edges.join(
                texts.select(col("node").alias(side), col("key").alias(f"key_{side}")),
                side,
            )
        left_id = least("key_a", "key_b").doc_id
        right_id = greatest("key_a", "key_b").doc_id
        doc_to_text = skew_join(
            doc_digests,
            texts.select("digest", col("key").alias("first")),
            "digest",
            "left",
        )
        return (
            edges.select(
                left_id.alias("left_id"), right_id.alias("right_id"), "jaccard"
            ),
            doc_to_text.select(
                "key.doc_id", coalesce("first", "key").doc_id.alias("text_id")
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each cluster, with all its columns.

        Among rows with the same id and text, including blank text, an arbitrary one is kept.
        """
        duplicate_keys = (
            self._classify(docs, count_links=False)
            .filter("key != leader")
            .select("key")
            .distinct()
        )
        unique_rows = keyed_rows(docs).groupBy("key").agg(first("row").alias("row"))
        return unique_rows.join(duplicate_keys, "key", "left_anti").select("row.*")

    def _distinct_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``(key, digest)`` per document, and ``(digest, key, copies, ngrams, buckets, node)`` per text."""
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        keyed_docs = repartition_if_small(docs).select(document_key(), "text")
        schema = f"key {dict(keyed_docs.dtypes)['key']}, digest binary, ngrams bigint, buckets array<bigint>"
        signatures = stage(
            keyed_docs.mapInArrow(partial(_sign, self.ngram, banding), schema)
        )
        texts = (
            signatures.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                count("*").alias("copies"),
                *[
                    first(col_name).alias(col_name)
                    for col_name in ("ngrams", "buckets")
                ],
            )
        )
        return signatures.select("key", "digest"), stage(
            texts.withColumn("node", monotonically_increasing_id())
        )

    def _seat(
        self, docs: DataFrame, texts: DataFrame, core_search: CoreSearch | None
    ) -> DataFrame:
        """Assign a ``standing`` and a ``block`` to each text that shares a bucket with another.

        Each ``(home, standing)`` group is split into as many blocks as its size requires. Core texts
        also get ``root`` and ``links`` from their core.
        """
        candidates = _assign_home_groups(texts)
        null_bigint = lit(None).cast("bigint")
        labeled = candidates.withColumns(
            {"root": null_bigint, "links": null_bigint, "standing": lit(UNCROWDED)}
        )
        oversized_groups = self._crowded(labeled)
        if core_search and not oversized_groups.isEmpty():
            members = skew_join(
                candidates.drop("buckets"), oversized_groups.drop("standing"), "home"
            )
            members = stage(
                members.selectExpr(
                    "key", "home", "node", "copies", "pmod(place, slots) = 0 AS votes"
                )
            )
            members = stage(
                docs.select(document_key(), "text")
                .join(members, "key")
                .dropDuplicates(["key"])
                .drop("key")
            )
            labeled = stage(
                candidates.join(core_search.standings(members), "node", "left").fillna(
                    UNCROWDED, "standing"
                )
            )
            oversized_groups = self._crowded(labeled)
        with_block_counts = skew_join(
            labeled, oversized_groups, ["home", "standing"], "left"
        ).fillna(1, "slots")
        return with_block_counts.withColumn(
            "block", xxhash64("home", "standing", pmod("place", "slots"))
        )

    def _crowded(self, seated: DataFrame) -> DataFrame:
        """Return ``(home, standing, slots)`` for the groups that need more than one block."""
        weight = greatest(
            col("ngrams"), lit(max(self.block_ngrams // self.block_texts, 1))
        )
        groups = seated.groupBy("home", "standing").agg(
            ceil(F.sum(weight) / self.block_ngrams).alias("slots")
        )
        return stage(groups.filter("slots > 1"))

    def _verify(
        self,
        docs: DataFrame,
        seated: DataFrame,
        output_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group candidates by block pair, verify them, and return the result of ``output_fn`` on the edges found."""
        routes = stage(
            _visits(seated).join(
                seated.select("node", "key", "copies", "block"), "node"
            )
        )
        replicated = (
            docs.select(document_key(), "text")
            .dropDuplicates(["key"])
            .join(routes, "key")
            .drop("key")
        )
        ngram_size, threshold = self.ngram, self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return output_fn(tile, *_find_similar_pairs(tile, ngram_size, threshold))

        tiles = replicated.withColumns(
            {"low": least("block", "host"), "high": greatest("block", "host")}
        )
        return stage(tiles.groupBy("low", "high").applyInArrow(verify_tile, schema))

    def _classify(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return ``(key, leader, n_links, class_size)`` per document, where ``leader`` is its cluster's minimum key.

        If ``count_links`` is false, cores are larger and ``n_links`` is only an upper bound.
        """
        doc_digests, texts = self._distinct_texts(docs)
        assignments = self._seat(
            docs, texts, CoreSearch(self.ngram, self.threshold, every_pair=count_links)
        )
        edges = self._verify(
            docs,
            assignments,
            _summarise_edges,
            "node bigint, root bigint, links bigint",
        )
        edges = edges.union(assignments.filter("links > 0").select(*edges.columns))
        components = connected_components(
            edges.filter("node != root").select("node", "root")
        )
        matched_nodes = components.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        members = stage(
            texts.join(matched_nodes, "node", "left")
            .filter("copies > 1 OR links > 0")
            .select(
                "digest",
                "key",
                "copies",
                "links",
                coalesce("component", "node").alias("component"),
            )
        )
        clusters = members.groupBy("component").agg(
            F.min("key").alias("leader"), F.sum("copies").alias("class_size")
        )
        cluster_lookup = stage(skew_join(members.drop("key"), clusters, "component"))
        return skew_join(doc_digests, cluster_lookup, "digest", "left").select(
            "key",
            coalesce("leader", "key").alias("leader"),
            expr("coalesce(links, 0) + coalesce(copies, 1) - 1").alias("n_links"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )


def _assign_home_groups(texts: DataFrame) -> DataFrame:
    """Return the texts that share a bucket, with only their shared ``buckets``, a ``place`` hash and a ``home``.

    The group key ``home`` is the minimum ``place`` among a text's candidates, so similar texts usually share it.
    """
    texts = texts.withColumn("place", xxhash64("digest"))
    members = texts.select("node", "place", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("place").alias("home"), count("*").alias("size")
    )
    shared_buckets = stage(buckets.filter("size > 1").drop("size"))
    node_groups = (
        skew_join(members.drop("place"), shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.min("home").alias("home"), collect_list("bucket").alias("buckets"))
    )
    return stage(node_groups.join(texts.drop("buckets", "digest"), "node"))


def _visits(seated: DataFrame) -> DataFrame:
    """Return ``(node, host)``, mapping each text to the target blocks in which it has unresolved candidates."""
    members = seated.select(
        "node", "block", struct("home", "standing").alias("party"), "buckets"
    )
    members = members.withColumn("bucket", explode("buckets"))
    target_blocks = stage(
        members.selectExpr("bucket", "party AS host_party", "block AS host").distinct()
    )
    # Filter at the group level, so a text is never joined to the many blocks where its pairs are already resolved.
    groups = target_blocks.selectExpr("bucket", "host_party AS party").distinct()
    pairs = skew_join(groups, target_blocks, "bucket", right_repeats=True)
    join_key = xxhash64("bucket", "party").alias("guests")
    unresolved = stage(
        pairs.filter(~is_pair_resolved(col("party"), col("host_party"))).select(
            join_key, "host"
        )
    )
    routes = skew_join(
        members.select("node", join_key), unresolved, "guests", right_repeats=True
    )
    return routes.select("node", "host").distinct()


def _sign(
    length: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            ngrams = word_ngrams(batch["text"][chunk], length)
            buckets = banding.buckets(ngrams)
            seqs = (ngrams.values[start:end] for start, end in pairwise(ngrams.offsets))
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk],
                    "digest": pa.array(
                        [
                            xxhash.xxh3_128_digest(seq) if len(seq) else None
                            for seq in seqs
                        ],
                        "binary",
                    ),
                    "ngrams": ngrams.sizes,
                    "buckets": pa.ListArray.from_arrays(
                        buckets.offsets.astype(np.int32), buckets.values
                    ),
                }
            )


def _find_similar_pairs(
    tile: pa.Table, length: int, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and the similarity of each matching pair across two blocks, or within one block."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    texts = tile["text"].combine_chunks()
    ngrams = Lists.stack(
        [word_ngrams(texts[chunk], length) for chunk in text_slices(texts)]
    )
    similarity = jaccard_matrix(ngrams, left, right)
    is_match = similarity >= threshold
    rows, columns = np.nonzero(np.triu(is_match, 1) if low[0] == high[0] else is_match)
    return left[rows], right[columns], similarity[rows, columns]


def _build_edge_table(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> pa.Table:
    return pa.table(
        {"a": tile["node"].take(a), "b": tile["node"].take(b), "jaccard": similarity}
    )


def _summarise_edges(
    tile: pa.Table, a: np.ndarray, b: np.ndarray, _similarity: np.ndarray
) -> pa.Table:
    """Return one row per matched text, with its matching document count and an edge to its local component's root."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    return pa.table(
        {
            "node": nodes,
            "root": nodes[local_connected_components(len(nodes), a, b)],
            "links": degrees,
        }
    ).filter(degrees > 0)
