"""Click volumes by ad, week, platform and device."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from starloom.functions.nulls import not_null
from starloom.functions.times import date_range, week_start
from starloom.plans.vocabulary import DEVICE_TYPES
from starloom.sources.feeds import Feeds

CUBE_DIMENSIONS = ("platform", "week_start_date", "device_type")
# A sketch is exact up to 2**13 values and has a standard error of 1.1% above that.
SKETCH_BITS = 13


def cube_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks, distinct clients and distinct ads for every subset of :data:`CUBE_DIMENSIONS`.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4, 2 and 1, in that order.

    ``DataFrame.cube`` with two distinct counts would shuffle 24 copies of every row. Instead, rows are
    pre-aggregated and repartitioned by client or ad, then expanded into grouping sets within each partition.
    """
    weekly_clicks = _with_week_start(clicks)
    grouping_id = col("total_level")
    bits = dict(zip(CUBE_DIMENSIONS, (4, 2, 1), strict=True))
    masked_dimensions = {
        name: when(grouping_id.bitwiseAND(bit) == 0, col(name))
        for name, bit in bits.items()
    }

    def build_cube(distinct_col: str, output_col: str) -> DataFrame:
        base_counts = (
            weekly_clicks.groupBy(distinct_col, *CUBE_DIMENSIONS)
            .count()
            .repartition(distinct_col)
        )
        return (
            base_counts.withColumn("total_level", explode(lit(list(range(8)))))
            .withColumns(masked_dimensions)
            .groupBy(distinct_col, grouping_id, *CUBE_DIMENSIONS)
            .agg(F.sum("count").alias("count"))
            .groupBy(grouping_id, *CUBE_DIMENSIONS)
            .agg(
                F.sum("count").alias("total_clicks"),
                count(distinct_col).alias(output_col),
            )
        )

    partial_cubes = build_cube("client_id", "client_count").unionByName(
        build_cube("ads_id", "ad_count"), allowMissingColumns=True
    )
    measures = [
        F.max(name).alias(name) for name in ("total_clicks", "client_count", "ad_count")
    ]
    return partial_cubes.groupBy("total_level", *CUBE_DIMENSIONS).agg(*measures)


def rank_weekly_ads(clicks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` ads per platform and week, ranked by distinct clients and then by clicks."""
    totals = (
        _with_week_start(clicks.filter(not_null("client_id", "ads_id", "timestamp")))
        .groupBy("platform", "week_start_date", "ads_id")
        .agg(
            count_distinct("client_id").alias("reach"), count("*").alias("total_clicks")
        )
    )
    # Spark applies the row number limit before the shuffle, so a window never holds all of a week's ads.
    rank_window = Window.partitionBy("platform", "week_start_date").orderBy(
        desc("reach"), desc("total_clicks"), "ads_id"
    )
    ranked = totals.withColumn("position", row_number().over(rank_window)).filter(
        col("position") <= top_n
    )
    return ranked.select(
        "platform", "week_start_date", "position", "ads_id", "reach", "total_clicks"
    )


def compute_weekly_click_trends(clicks: DataFrame) -> DataFrame:
    """Return each ad's clicks for every week from its first to its last, with change, moving average and running total."""
    counts = (
        _with_week_start(clicks.filter(not_null("ads_id", "timestamp")))
        .groupBy("ads_id", "week_start_date")
        .count()
    )
    week = col("week_start_date")
    ad_window = Window.partitionBy("ads_id").orderBy("week_start_date")
    fill_end_date = coalesce(date_sub(lead(week).over(ad_window), 1), week)
    gap_filled = counts.withColumn("until", fill_end_date).select(
        "ads_id",
        "count",
        posexplode(date_range(week, col("until"), step=7)).alias(
            "quiet", "week_start_date"
        ),
    )
    total_clicks = col("total_clicks")
    return gap_filled.withColumn(
        "total_clicks", when(col("quiet") == 0, col("count")).otherwise(0)
    ).select(
        "ads_id",
        week,
        total_clicks,
        (total_clicks - lag(total_clicks).over(ad_window)).alias("click_change"),
        avg(total_clicks).over(ad_window.rowsBetween(-3, 0)).alias("mean_4_weeks"),
        F.sum(total_clicks)
        .over(ad_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_clicks"),
    )


def estimate_device_clicks(clicks: DataFrame) -> DataFrame:
    """Return each ad's row count and approximate distinct counts of click timestamps per device type and of devices."""

    def estimate_distinct(col_name: str, condition: Column) -> Column:
        # Hash first so the sketch accepts timestamps and counts empty strings, which it would otherwise skip.
        hashed = when(condition & col(col_name).isNotNull(), xxhash64(col_name))
        return theta_sketch_estimate(theta_sketch_agg(hashed, SKETCH_BITS))

    return clicks.groupBy("ads_id").agg(
        count("*").alias("total_rows"),
        *[
            estimate_distinct("timestamp", col("device_type") == name).alias(
                f"clicks_{name.lower()}"
            )
            for name in DEVICE_TYPES
        ],
        estimate_distinct("device_id", lit(True)).alias("device_count"),
    )


def ad_clicks_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count clicks, clients and ads by platform, week and device type, with all subtotals."""
    return cube_clicks(Feeds(spark, source_dir).clicks)


def top_ads_per_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the top ten ads by reach for each week and platform."""
    return rank_weekly_ads(Feeds(spark, source_dir).clicks)


def weekly_ads_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ad's weekly click trend, including weeks with no clicks."""
    return compute_weekly_click_trends(Feeds(spark, source_dir).clicks)


def approx_device_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each ad's clicks by device and its number of devices, shuffling sketches instead of values."""
    return estimate_device_clicks(Feeds(spark, source_dir).clicks)


def _with_week_start(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("week_start_date", week_start(col("timestamp")))
