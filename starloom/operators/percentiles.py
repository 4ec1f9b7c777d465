"""Exact percentiles for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log1p, signum

from starloom.functions.nulls import not_null
from starloom.functions.numbers import integer_divide
from starloom.operators.joins import skew_join
from starloom.session import stage

# The first histogram is logarithmic and covers all 64-bit integers with 1,400 buckets. Later ones are linear.
BUCKETS_PER_LOG_UNIT = 16
BUCKETS_PER_RANGE = 1_024
MAX_SORT_ROWS = 1_000_000


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percent: int,
    output_col: str,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return, per group, the smallest integer in ``value_col`` with at least ``percent``% of values at or below it.

    Null values are ignored, and keys must not be null. Spark's ``percentile`` holds a whole group
    in memory. This function instead uses histograms to narrow down the range containing the target
    rank, and sorts its values only once it has at most ``max_sort_rows`` rows.
    """
    value = col(value_col)
    low = col("_low")
    high = col("_high")
    values = df.filter(not_null(value_col)).select(*keys, value_col)
    log_bucket = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * BUCKETS_PER_LOG_UNIT
    )
    rank = integer_divide(
        F.sum("_rows").over(Window.partitionBy(*keys)) * percent + 99, 100
    )
    histogram = _build_histogram(values, keys, value, log_bucket).withColumn(
        "_rank", greatest(rank, lit(1))
    )
    while True:
        ranges = stage(_find_rank_bucket(histogram, keys))
        candidates = skew_join(values, ranges, keys).filter(value.between(low, high))
        if ranges.filter((col("_rows") > max_sort_rows) & (low < high)).isEmpty():
            break
        bucket_width = integer_divide(high - low, BUCKETS_PER_RANGE) + 1
        histogram = _build_histogram(
            candidates,
            [*keys, "_rank"],
            value,
            integer_divide(value - low, bucket_width),
        )
    return _find_rank_bucket(
        _build_histogram(candidates, [*keys, "_rank"], value, value), keys
    ).select(*keys, low.alias(output_col))


def _build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, bucket: Column
) -> DataFrame:
    grouped = df.groupBy(*keys, bucket.alias("_band"))
    return grouped.agg(
        count("*").alias("_rows"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )


def _find_rank_bucket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the bucket containing ``_rank`` for each group, with the rank made relative to that bucket."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = histogram.withColumn(
        "_rank", col("_rank") - (F.sum("_rows").over(cumulative_window) - col("_rows"))
    )
    return ranked.filter("_rank BETWEEN 1 AND _rows").drop("_band")
