"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. A task
searches one shard for one block. Shards are searched in rounds of increasing size, and each round passes
every query's current kth score to the next as a lower bound, so that pruning can start at the root.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from starloom.llm.ball_tree import LEAF_SIZE, NO_SCORE, Ball, search
from starloom.session import stage

_ROUND_GROWTH_FACTOR = 8
_HIT_COLUMNS = ("query_id", "vector_hash", "vec_id", "score")


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class TopKSearch:
    """Finds the ``k`` largest inner products. A task holds about ``shard_size`` vectors and ``block_size`` queries."""

    k: int = 10
    shard_size: int = 32_768
    block_size: int = 8_192

    def neighbours(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for two tables of ``vec_id`` and an integer array ``vector``.

        Ranks start at 1 and ties go to the smaller id. Candidates with the query's own id are excluded; if
        fewer than ``k`` remain, all are returned. Rows with a null id, vector or component are ignored.
        Duplicate candidates are listed once per row, duplicate queries are deduplicated, and distinct query
        vectors that share an id are ranked separately. Shorter vectors are zero-padded, and scores that
        overflow are clamped to the 64-bit range.
        """
        is_valid = expr("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        columns = col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        queries = (
            queries.filter(is_valid)
            .select(*columns)
            .distinct()
            .withColumnRenamed("vec_id", "query_id")
        )
        queries = stage(queries.withColumn("vector_hash", xxhash64("vector")))
        num_blocks = max(math.ceil(queries.count() / self.block_size), 1)
        queries = queries.withColumn(
            "block", pmod(F.hash("query_id", "vector_hash"), lit(num_blocks))
        )

        num_shards = self._shard_count(vectors)
        # Hashing the partition id spreads duplicate rows across shards. Staging keeps shards stable across rounds.
        shard = pmod(F.hash("vec_id", "vector", spark_partition_id()), lit(num_shards))
        vectors = stage(
            vectors.filter(is_valid).select(*columns).withColumn("shard", shard)
        )

        top_hits, next_shard = None, 0
        while next_shard < num_shards:
            shard_ids = range(
                next_shard, min(max(next_shard * _ROUND_GROWTH_FACTOR, 1), num_shards)
            )
            top_hits = stage(
                self._search_wave(queries, num_blocks, vectors, shard_ids, top_hits)
            )
            next_shard = shard_ids.stop
        return top_hits.select("query_id", "rank", "vec_id", "score")

    def _shard_count(self, vectors: DataFrame) -> int:
        """Return a shard count that bounds task size and uses all cores, provided each tree keeps several leaves."""
        num_rows = vectors.count()
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(num_rows / self.shard_size),
            min(num_cores + 1, num_rows // (4 * LEAF_SIZE)),
            1,
        )

    def _search_wave(
        self,
        queries: DataFrame,
        num_blocks: int,
        vectors: DataFrame,
        shard_ids: range,
        top_hits: DataFrame | None,
    ) -> DataFrame:
        """Search ``shard_ids``, merge with ``top_hits`` from earlier rounds, and return the top ``k`` per query."""
        k = self.k
        query_keys = ["query_id", "vector_hash"]
        if top_hits is None:
            round_queries = queries.withColumn("floor", lit(None).cast("bigint"))
        else:
            kth_scores = top_hits.filter(col("rank") == k).select(
                *query_keys, col("score").alias("floor")
            )
            round_queries = queries.join(kth_scores, query_keys, "left")
        round_queries = round_queries.withColumn(
            "shard", explode(sequence(lit(shard_ids[0]), lit(shard_ids[-1])))
        )
        candidates = vectors.filter(col("shard").between(shard_ids[0], shard_ids[-1]))
        candidates = candidates.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k)

        cogrouped = round_queries.groupBy("shard", "block").cogroup(
            candidates.groupBy("shard", "block")
        )
        hits = cogrouped.applyInArrow(
            search_shard, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        rank = row_number().over(
            Window.partitionBy(*query_keys).orderBy(desc("score"), "vec_id")
        )
        return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return pa.schema([(name, pa.int64()) for name in _HIT_COLUMNS]).empty_table()
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    root = Ball(shard["vec_id"].to_numpy(), _to_matrix(shard, dim))
    lower_bounds = block["floor"].fill_null(NO_SCORE).to_numpy()
    hits = search(
        root, block["query_id"].to_numpy(), _to_matrix(block, dim), lower_bounds, k
    )
    has_score = hits.scores > NO_SCORE
    hit_queries = block.select(_HIT_COLUMNS[:2]).take(np.nonzero(has_score)[0])
    return pa.table(
        [*hit_queries.columns, hits.ids[has_score], hits.scores[has_score]],
        names=_HIT_COLUMNS,
    )


def _to_matrix(table: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((table.num_rows, dim), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
