"""Equi-joins that keep partitions balanced when join keys are skewed."""

import logging
from collections.abc import Sequence
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.functions.nulls import not_null
from starloom.session import (
    fits_broadcast,
    repartition_if_small,
    stage,
    shuffle_partition_count,
)

logger = logging.getLogger(__name__)

# A key is hot if it accounts for more than one slice of a join's workload.
SLICES_PER_TASK = 4
# Salt grid cells are hash-partitioned, so many small cells are needed to even out collisions.
CELLS_PER_SLICE = 8
# Keys are hash-partitioned across this many sketches so that no single task merges them all.
NUM_SKETCHES = 64
# With this many counters, a sketch's error stays near a third of a slice.
COUNTERS_PER_SLICE = 8
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% at two million keys.
FILTER_WORDS = 1 << 19

_SKETCHED_TYPES = ("int", "bigint", "string")
_SIDES = ("_left", "_right")
_SALT_COUNT_COLUMNS = ("_left_salts", "_right_salts")


class HotKeys:
    """A thread-safe cache of a table's hot keys, computed on first use and shared across joins."""

    def __init__(self, df: DataFrame, *keys: str):
        self._lock = Lock()
        self._find = cache(partial(_plan_salt_grids, df, None, list(keys)))

    def grids(self) -> DataFrame | None:
        with self._lock:
            return self._find()


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    right_repeats: bool = False,
    costly_left: bool = False,
    hot_keys: HotKeys | None = None,
    costly_result: bool = False,
) -> DataFrame:
    """Return ``left.join(right, on, how)`` for an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    ``right`` is broadcast if it fits the session's broadcast threshold. Otherwise each hot key is salted
    into a grid of cells: a left row goes to one grid row and a right row to one grid column, so
    every pair is joined exactly once. Null keys never match and are distributed across all tasks.

    Set ``right_repeats`` for an inner or left join in which ``right`` can have many rows per key. Set
    ``costly_result`` to stop Spark from coalescing the join's shuffle partitions based on input size.

    Detecting hot keys takes an extra scan of the key columns. Set ``costly_left`` to stage ``left``
    rather than compute it twice. Joins whose left sides have the same keys can share ``hot_keys``,
    which affects only partitioning and never the result.

    Adaptive query execution (AQE) is not a substitute: it cannot split a skewed partition when the other
    side comes directly from an aggregation, and it does not detect skew caused by join fan-out.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in (
        ("inner", "left")
        if right_repeats
        else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"Cannot salt a join of type {how!r}.")
    if fits_broadcast(right):
        # Fan-out can be high, so even a small left side should use every core.
        return (repartition_if_small(left) if right_repeats else left).join(
            broadcast(right), keys, how
        )

    left = stage(left) if costly_left else left
    grids = (
        hot_keys.grids()
        if hot_keys
        else _plan_salt_grids(left, right if right_repeats else None, keys)
    )
    salted_left = _add_salt(left, grids, keys, *_SIDES)
    salted_right = _add_salt(
        right.filter(not_null(*keys)), grids, keys, *reversed(_SIDES)
    ).drop(*_SALT_COUNT_COLUMNS)
    join_keys = [*keys, *_SIDES]
    if costly_result:
        salted_left = _repartition_salted(salted_left, join_keys)
        salted_right = _repartition_salted(salted_right, join_keys)
    joined = salted_left.join(
        salted_right.withColumn("_matched", lit(True)), join_keys, how
    )
    if right_repeats:
        # A replicated left row always matches in some cell, so drop its unmatched replicas.
        joined = joined.filter("_matched OR _right_salts = 1")
    return joined.drop(*_SIDES, *_SALT_COUNT_COLUMNS, "_matched")


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter ``df`` with a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys``.

    If ``keys`` is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    key = struct(*keys.columns).alias("_key")

    def join_with_keys(candidates: DataFrame) -> DataFrame:
        return skew_join(
            candidates.select("*", key), keys.select(key), "_key", how
        ).drop("_key")

    if fits_broadcast(keys.select(key)):
        return join_with_keys(df)
    candidates, unmatched = _split_by_bloom_filter(df, keys)
    return (
        unmatched.union(join_with_keys(candidates))
        if how == "left_anti"
        else join_with_keys(candidates)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`filter_by_keys`, but avoids shuffling ``df`` and may keep false positives."""
    if fits_broadcast(keys.select(struct(*keys.columns))):
        return filter_by_keys(df, keys)
    return _split_by_bloom_filter(df, keys)[0]


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches. Each key sets three bits of one word."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = expr(f"pmod({hash_sql}, {FILTER_WORDS})").alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    # Cast the keys first, because equal values of different types hash differently.
    cast_keys = keys.select(
        *[
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys.columns
        ]
    )
    bloom = cast_keys.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = df.select("*", word_index).join(broadcast(bloom), "_word", "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def _plan_salt_grids(
    left: DataFrame, right: DataFrame | None, keys: list[str]
) -> DataFrame | None:
    """Return the hot keys with their salt grid dimensions, or None if there are no hot keys.

    The slice count bounds the number of hot keys regardless of table size, so the result is safe to
    broadcast. Grid dimensions are proportional to the key's row count on each side to minimize replication.
    """
    can_sketch = (
        right is None
        and len(keys) == 1
        and left.select(*keys).dtypes[0][1] in _SKETCHED_TYPES
    )
    counts = (
        _estimate_key_counts(left, *keys)
        if can_sketch
        else _exact_key_counts(left, right, keys)
    )
    slices = expr("_left * _right / _work") * _slice_count(left)
    grids = stage(
        counts.filter(slices > 1)
        .withColumn("_cells", slices * CELLS_PER_SLICE)
        .withColumn(
            "_left_salts",
            expr("int(ceil(least(sqrt(_cells * _left / _right), _cells, _left)))"),
        )
        .select(
            *keys,
            "_left_salts",
            expr("int(ceil(least(_cells / _left_salts, _right))) AS _right_salts"),
        )
    )
    if grids.isEmpty():
        return None
    logger.info("Join on %s has hot keys", ", ".join(keys))
    return grids


def _estimate_key_counts(left: DataFrame, key: str) -> DataFrame:
    """Approximate :func:`_exact_key_counts` with frequent-items sketches, whose size is independent of cardinality."""
    num_counters = max(COUNTERS_PER_SLICE * _slice_count(left) // NUM_SKETCHES, 32)
    values = left.filter(not_null(key)).select(col(key).alias("value"))
    sketches = values.groupBy(pmod(xxhash64("value"), lit(NUM_SKETCHES))).agg(
        expr(f"approx_top_k(value, {num_counters}, {num_counters})").alias("frequent"),
        count("*").alias("rows"),
    )
    merged = sketches.agg(
        flatten(collect_list("frequent")).alias("frequent"),
        F.sum("rows").alias("_work"),
    )
    counts = (
        merged.select(inline("frequent"), "_work")
        .groupBy("item", "_work")
        .agg(F.sum("count").alias("rows"))
    )
    return counts.selectExpr(
        f"item AS `{key}`", "double(rows) AS _left", "1D AS _right", "_work"
    )


def _exact_key_counts(
    left: DataFrame, right: DataFrame | None, keys: list[str]
) -> DataFrame:
    """Return per-key row counts as ``_left`` and ``_right``, and the total join workload as ``_work``.

    Many-to-many joins need exact counts: a key can dominate the output without being frequent on either side.
    """

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.filter(not_null(*keys))
            .groupBy(*keys)
            .agg(count("*").cast("double").alias(count_col))
        )

    if right is None:
        counts = count_by_key(left, "_left").withColumn("_right", lit(1.0))
    else:
        counts = (
            count_by_key(left, "_left")
            .join(count_by_key(right, "_right"), keys, "full")
            .fillna(1.0, _SIDES)
        )
    return counts.withColumn("_work", counts.agg(expr("sum(_left * _right)")).scalar())


def _add_salt(
    df: DataFrame, grids: DataFrame | None, keys: list[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row one salt for ``side`` and replicate it across all salts for ``other_side``."""
    if grids is None:
        with_salt_counts = df.withColumns(dict.fromkeys(_SALT_COUNT_COLUMNS, lit(1)))
    else:
        with_salt_counts = df.join(broadcast(grids), keys, "left").fillna(
            1, _SALT_COUNT_COLUMNS
        )
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    num_salts = when(has_null_key, _slice_count(df) * CELLS_PER_SLICE).otherwise(
        col(f"{side}_salts")
    )
    # Hashing the partition id spreads out identical rows. Unlike a random salt, it is stable across task retries.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    salted = with_salt_counts.withColumn(side, when(num_salts > 1, salt).otherwise(0))
    # If a generator reads a constant-folded column, Catalyst can prune the wrong column downstream.
    other_salts = (
        lit([0]) if grids is None else expr(f"sequence(0, {other_side}_salts - 1)")
    )
    return salted.withColumn(other_side, explode(other_salts))


def _repartition_salted(salted: DataFrame, join_keys: list[str]) -> DataFrame:
    # Prevent constant folding, which would remove the salt from the join keys and cause a second shuffle.
    non_foldable = salted.withColumns(
        {side: when(spark_partition_id() >= 0, col(side)) for side in _SIDES}
    )
    return non_foldable.repartition(
        shuffle_partition_count(salted.sparkSession), *join_keys
    )


def _slice_count(df: DataFrame) -> int:
    return SLICES_PER_TASK * shuffle_partition_count(df.sparkSession)
