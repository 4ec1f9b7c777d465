"""Sequential ids and running aggregates that avoid putting a whole table or key in one window partition."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    explode,
    expr,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from starloom.session import checkpoint, shuffle_partition_count

MAX_LOCAL_COPIES = 32
COPIES_PER_CHUNK = 1_000
# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def with_sequential_id(
    df: DataFrame, id_col: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ids beginning at ``start``.

    Ids follow ``order_by``, ascending with nulls last; if it is empty, no shuffle is needed.
    Rows are checkpointed first so that ids are stable across task retries.
    """
    snapshot = (
        _sort_and_checkpoint(df, [asc_nulls_last(col) for col in order_by])
        if order_by
        else checkpoint(df)
    )
    (sizes,) = _partition_sums(snapshot, lit(1))
    return _assign_row_numbers(snapshot, id_col, sizes, start)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``. Large counts are split across tasks."""
    return _explode_copies(_split_and_repartition(df, count_col), count_col)


def repeat_with_sequential_id(
    df: DataFrame, count_col: str, id_col: str, start: int = 1
) -> DataFrame:
    """Like :func:`repeat_rows`, but prepend a column of consecutive ids beginning at ``start``.

    Rows are checkpointed and counted before being exploded, and only those with large counts are shuffled.
    """
    snapshot = checkpoint(df)
    is_small = F.col(count_col) <= MAX_LOCAL_COPIES
    small_sizes, large_sizes = _partition_sums(
        snapshot, when(is_small, F.col(count_col)), when(~is_small, F.col(count_col))
    )
    small_df = _assign_row_numbers(
        _explode_copies(snapshot.filter(is_small), count_col),
        id_col,
        small_sizes,
        start,
    )
    if not any(large_sizes):
        return small_df
    chunks = checkpoint(_split_and_repartition(snapshot.filter(~is_small), count_col))
    (sizes,) = _partition_sums(chunks, F.col(count_col))
    return small_df.unionByName(
        _assign_row_numbers(
            _explode_copies(chunks, count_col), id_col, sizes, start + sum(small_sizes)
        )
    )


def split_count(df: DataFrame, count_col: str, chunk_size: Column) -> DataFrame:
    """Split each row's positive ``count_col`` into rows with counts of at most ``chunk_size``, indexed by ``piece``."""
    offsets = sequence(lit(0).cast("bigint"), F.col(count_col) - 1, chunk_size)
    chunks = df.select("*", posexplode(offsets).alias("piece", "_start"))
    return chunks.withColumn(
        count_col, least(chunk_size, F.col(count_col) - F.col("_start"))
    ).drop("_start")


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same ``keys``, sorted by ``order_by``.

    Each aggregate is given as ``name=(function, column)``, using ``F.sum``, ``F.min`` or ``F.max``, and
    is null for a key's first row.

    Rows are range-partitioned into evenly sized blocks, so a hot key spans several. Each block is
    aggregated independently, seeded with an extra row holding the aggregate of the key's preceding blocks.
    """
    blocks = _sort_and_checkpoint(df, [*keys, *order_by]).withColumn(
        "_block", spark_partition_id()
    )
    blocks = blocks.withColumns(
        {name: F.col(column) for name, (_, column) in aggregates.items()}
    )

    def exclusive_scan(
        input_df: DataFrame, group_cols: list[str], sort_cols: list[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: fn(name).over(window) for name, (fn, _) in aggregates.items()}
        )

    totals = blocks.groupBy(*keys, "_block").agg(
        *[fn(name).alias(name) for name, (fn, _) in aggregates.items()]
    )
    seed_rows = exclusive_scan(totals, [*keys], ["_block"]).dropna(
        how="all", subset=list(aggregates)
    )
    seeded = blocks.withColumn("_real", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    result = exclusive_scan(
        seeded, [*keys, "_block"], [asc_nulls_first("_real"), *order_by]
    )
    return result.filter("_real").drop("_block", "_real")


def _split_and_repartition(df: DataFrame, count_col: str) -> DataFrame:
    return (
        split_count(df, count_col, lit(COPIES_PER_CHUNK))
        .drop("piece")
        .repartition(shuffle_partition_count(df.sparkSession))
    )


def _explode_copies(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally and checkpoint, breaking ties by source partition so duplicate sort keys do not cause skew."""
    tagged = df.withColumn("_origin", spark_partition_id())
    return checkpoint(tagged.orderBy(*order_by, "_origin").drop("_origin"))


def _partition_sums(df: DataFrame, *columns: Column) -> list[list[int]]:
    """Return the per-partition sums of each column. Only the sums are collected to the driver."""
    sums = {
        pid: totals
        for pid, *totals in df.groupBy(spark_partition_id())
        .agg(*map(F.sum, columns))
        .collect()
    }
    partition_ids = range(max(sums, default=-1) + 1)
    return [
        [sums[pid][i] or 0 if pid in sums else 0 for pid in partition_ids]
        for i in range(len(columns))
    ]


def _assign_row_numbers(
    df: DataFrame, id_col: str, partition_sizes: list[int], start: int
) -> DataFrame:
    """Prepend consecutive row numbers. The partitions of ``df`` must be stable and match ``partition_sizes``."""
    offsets = accumulate(partition_sizes, initial=start)
    first_id = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        spark_partition_id(),
    )
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return df.select((first_id + position).alias(id_col), "*")
