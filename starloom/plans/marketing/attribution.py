"""Attribution of conversions to preceding clicks.

A single client can have very many of both, so these jobs avoid a row-level join of clicks to conversions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from starloom.functions.nulls import not_null
from starloom.functions.numbers import assignment_cast
from starloom.functions.text import fold_ascii
from starloom.functions.times import time_bucket
from starloom.operators.joins import skew_join
from starloom.operators.temporal import as_of_join, merge_intervals, sum_within_ranges
from starloom.plans.vocabulary import ATTRIBUTION_WINDOW, CONVERSION, DEVICE_TYPES
from starloom.plans.warehouse.inserts import extract_conversion_values
from starloom.session import run_concurrently, stage
from starloom.sources.feeds import Feeds


def get_client_conversions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``(user_id, converted_at, client_id)`` for known users, deduplicated by user and conversion time."""
    conversions = (
        events.filter(col("event_type") == CONVERSION)
        .filter(not_null("user_id", "timestamp"))
        .select("user_id", col("timestamp").alias("converted_at"))
        .distinct()
    )
    return _with_client_id(conversions, users)


def attribute_last_touch(
    conversions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join each row of :func:`get_client_conversions` to the latest click in its lookback ``window``, if any.

    Timestamp ties resolve to the smallest platform and ad ID.
    """
    conversions = stage(conversions)
    deduplicated_clicks = (
        _filter_converter_clicks(clicks, conversions)
        .groupBy("client_id", "clicked_at")
        .agg(F.min(struct("platform", "ads_id")).alias("ad"))
        .select("client_id", "clicked_at", "ad.*")
    )
    matched = as_of_join(
        conversions, deduplicated_clicks, "client_id", "converted_at", "clicked_at"
    )
    is_in_window = col("clicked_at") >= col("converted_at") - window
    attribution_cols = [
        when(is_in_window, col(name)).alias(name)
        for name in ("platform", "ads_id", "clicked_at")
    ]
    return matched.select(*conversions.drop("client_id").columns, *attribution_cols)


def attribute_linear(
    conversions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Split each conversion equally among the distinct clicks in its lookback ``window``.

    Takes the output of :func:`get_client_conversions`. Returns each ad's ``credit`` per platform and
    the number of conversions it contributed to.
    """
    spark = clicks.sparkSession
    ad_keys = ["platform", "ads_id"]
    converted_at = col("at")
    clicked_at = col("clicked_at")
    grouped_conversions = conversions.filter(not_null("client_id")).groupBy(
        "client_id", col("converted_at").alias("at")
    )
    conversion_counts = stage(grouped_conversions.agg(count("*").alias("won")))
    touches = stage(_filter_converter_clicks(clicks, conversion_counts).distinct())

    def compute_credit() -> DataFrame:
        points = touches.withColumns({"at": clicked_at, "value": lit(1)})
        touch_counts = sum_within_ranges(
            conversion_counts,
            points,
            "client_id",
            converted_at - window,
            converted_at,
            ["client_id", "at", "won"],
        )
        share = (col("won") / col("total")).cast("decimal(38,24)")
        shares = touch_counts.filter("total > 0").withColumn("value", share)
        ad_credits = sum_within_ranges(
            touches, shares, "client_id", clicked_at, clicked_at + window, ad_keys
        )
        return ad_credits.select(*ad_keys, col("total").cast("double").alias("credit"))

    def count_touched_conversions() -> DataFrame:
        # Merge a client's clicks on the same ad where their windows overlap, to avoid double-counting conversions.
        intervals = touches.withColumns(
            {"started_at": clicked_at, "ended_at": clicked_at}
        )
        merged = merge_intervals(intervals, ["client_id", *ad_keys], window)
        points = conversion_counts.withColumnRenamed("won", "value")
        ad_totals = sum_within_ranges(
            merged,
            points,
            "client_id",
            col("started_at"),
            col("ended_at") + window,
            ad_keys,
        )
        return ad_totals.filter("total > 0").withColumnRenamed(
            "total", "touched_conversions"
        )

    credits, counts = run_concurrently(spark, compute_credit, count_touched_conversions)
    return credits.join(counts, ad_keys)


def compute_conversion_rates(
    conversions: DataFrame, clicks: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each ad's distinct clicks per device, and the share followed by a conversion within ``window``.

    Time buckets are as wide as the window, so each click only needs comparing with two values: the last
    conversion in its own bucket and the first conversion in the next.
    """
    converted_at = col("converted_at")
    clicked_at = col("timestamp")
    bucket = time_bucket(converted_at, window)
    conversion_bounds = (
        conversions.filter(not_null("client_id"))
        .withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy("client_id", "slot")
        .agg(
            F.max(when(bucket == col("slot"), converted_at)).alias("last_here"),
            F.min(when(bucket > col("slot"), converted_at)).alias("first_next"),
        )
    )
    normalized_device = fold_ascii(col("device_type"))
    device = when(
        normalized_device.isin([name.lower() for name in DEVICE_TYPES]),
        normalized_device,
    ).otherwise("other")
    distinct_clicks = (
        clicks.filter(not_null("ads_id", "timestamp"))
        .drop("received_at")
        .distinct()
        .select(
            "client_id",
            time_bucket(clicked_at, window).alias("slot"),
            "ads_id",
            device.alias("device"),
            clicked_at,
        )
    )
    is_converted = (col("last_here") >= clicked_at) | (
        col("first_next") <= clicked_at + window
    )
    return (
        skew_join(
            distinct_clicks,
            stage(conversion_bounds),
            ["client_id", "slot"],
            "left",
            costly_left=True,
        )
        .groupBy("ads_id", "device")
        .agg(
            count("*").alias("total_clicks"),
            count_if(is_converted).alias("converted_clicks"),
        )
        .withColumn("conversion_rate", col("converted_clicks") / col("total_clicks"))
    )


def attribute_revenue(
    events: DataFrame, users: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return last-touch conversions and revenue per ad; unattributed conversions are grouped under a null ad.

    Conversion events are deduplicated, keeping the largest amount that fits the amount column's type.
    """
    amount = assignment_cast(col("amount"), DecimalType(10, 2))
    orders = (
        extract_conversion_values(events.filter(not_null("user_id", "timestamp")))
        .groupBy("user_id", col("timestamp").alias("converted_at"))
        .agg(F.max(amount).alias("amount"))
    )
    attributed = attribute_last_touch(_with_client_id(orders, users), clicks)
    return attributed.groupBy("platform", "ads_id").agg(
        count("*").alias("conversions"),
        count("amount").alias("priced_conversions"),
        F.sum("amount").alias("revenue"),
    )


def last_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each conversion to the last ad its user clicked in the preceding week."""
    feeds = Feeds(spark, source_dir)
    return attribute_last_touch(
        get_client_conversions(feeds.events, feeds.users), feeds.clicks
    )


def linear_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each conversion evenly across the preceding week's clicks, and sum the credit per ad."""
    feeds = Feeds(spark, source_dir)
    return attribute_linear(
        get_client_conversions(feeds.events, feeds.users), feeds.clicks
    )


def ad_conversion_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each ad's deduplicated clicks per device and the share that led to a conversion within a week."""
    feeds = Feeds(spark, source_dir)
    return compute_conversion_rates(
        get_client_conversions(feeds.events, feeds.users), feeds.clicks
    )


def ad_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum order amounts per ad, attributing each conversion to the last click in the preceding week."""
    feeds = Feeds(spark, source_dir)
    return attribute_revenue(feeds.events, feeds.users, feeds.clicks)


def _with_client_id(conversions: DataFrame, users: DataFrame) -> DataFrame:
    return skew_join(
        conversions, users.select("user_id", "client_id"), "user_id", costly_left=True
    )


def _filter_converter_clicks(clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return converting clients' clicks with no nulls in the selected columns. Only this small subset needs sorting."""
    touches = clicks.select(
        "client_id", "platform", "ads_id", col("timestamp").alias("clicked_at")
    )
    valid_touches = touches.filter(not_null(*touches.columns))
    return skew_join(
        valid_touches,
        conversions.select("client_id").distinct(),
        "client_id",
        "left_semi",
    )
