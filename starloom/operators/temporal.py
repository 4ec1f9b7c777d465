"""Time-based joins and aggregations that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starloom.functions.nulls import not_null
from starloom.functions.times import time_bucket
from starloom.operators.ordering import aggregate_preceding_rows


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's ``[started_at, ended_at]`` intervals that are at most ``max_gap`` apart.

    Returns the keys, a 1-based ``run_number``, the merged bounds and the sums of ``sum_cols``.
    A point in time is an interval with equal bounds, and the output can be merged again incrementally.

    Intervals that start in the same time bucket of width ``max_gap`` always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket, even for hot keys.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    buckets = intervals.groupBy(
        *keys, time_bucket(col("started_at"), max_gap).alias("_slot")
    ).agg(*aggregations)
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("started_at") > previous_max_end + max_gap, lit(True))
    return (
        buckets.withColumn("_opens_run", is_run_start)
        .withColumn(
            "run_number",
            count_if("_opens_run").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "run_number")
        .agg(*aggregations)
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    The right columns are null if there is no match. Timestamp ties resolve to the greatest right row,
    comparing columns from left to right. Null keys and null timestamps never match.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]
    right_rows = right.filter(not_null(key, right_time)).select(
        key,
        col(right_time).alias("_at"),
        lit(False).alias("_asks"),
        struct(*right_cols).alias("_offer"),
    )
    left_rows = left.withColumns({"_at": col(left_time), "_asks": lit(True)})
    timeline = left_rows.unionByName(right_rows, allowMissingColumns=True)
    matched = aggregate_preceding_rows(
        timeline, [key], ["_at", "_asks"], _match=(F.max, "_offer")
    )
    return matched.filter("_asks").select(*left.columns, "_match.*")


def sum_within_ranges(
    ranges: DataFrame,
    points: DataFrame,
    key: str,
    start: Column,
    end: Column,
    group_by: Sequence[str],
) -> DataFrame:
    """Sum ``value`` over the points ``(key, at, value)`` that fall within each range with the same key.

    Both bounds are inclusive. Returns one ``total`` per ``group_by`` group of ranges; a point in two
    ranges of a group is counted twice. Keys and timestamps must not be null.

    A range's total is the running sum at its end minus the running sum before its start. Pass
    fractional values as decimals to avoid losing precision in the subtraction.
    """
    boundaries = array(
        struct(start.alias("_at"), lit(-1).alias("_sign")),
        struct(end.alias("_at"), lit(1).alias("_sign")),
    )
    boundary_rows = ranges.select(*dict.fromkeys([key, *group_by]), inline(boundaries))
    point_rows = points.select(
        key, col("at").alias("_at"), lit(0).alias("_sign"), col("value").alias("_value")
    )
    timeline = boundary_rows.unionByName(point_rows, allowMissingColumns=True)
    running_sums = aggregate_preceding_rows(
        timeline, [key], ["_at", "_sign"], _so_far=(F.sum, "_value")
    )
    signed_sum = when(col("_sign") > 0, col("_so_far")).otherwise(-col("_so_far"))
    return (
        running_sums.filter("_sign != 0")
        .groupBy(*group_by)
        .agg(coalesce(F.sum(signed_sum), lit(0)).alias("total"))
    )
