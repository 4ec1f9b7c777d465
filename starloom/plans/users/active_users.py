"""Daily, weekly and monthly active user counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of, date_range, month_start, week_start
from starloom.operators.stacking import stack
from starloom.session import checkpoint, new_scratch_path
from starloom.sources.feeds import Feeds
from starloom.sources.tables import TableSpec

WINDOW_DAYS = (1, 7, 28)
# A sketch keeps at most 2**14 hashes, or 128 KiB, which gives a standard error of 0.8%.
SKETCH_BITS = 14
DAILY_SKETCHES = TableSpec(
    "daily_user_sketches", "event_date date, total_events bigint, users binary"
)


def count_rolling_users(
    events: DataFrame, window_days: tuple[int, ...] = WINDOW_DAYS
) -> DataFrame:
    """Return exact active user counts for each trailing window, plus the new user count, for every calendar day.

    Each active day starts an interval that ends before the user's next one. Intervals never overlap, so
    sums can replace distinct counts. The intervals are aggregated before being exploded into days.
    """
    valid_events = events.filter(not_null("user_id", "timestamp"))
    active_days = valid_events.select(
        "user_id", day_of(col("timestamp")).alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = least(
        datediff(lead("day").over(user_window), "day"), lit(max(window_days))
    )
    intervals = checkpoint(
        active_days.select(
            "day",
            interval_days.alias("lasts"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "lasts")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )

    def sum_within(column: str, days: int) -> Column:
        return F.sum(when(col("age") < days, col(column)))

    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", "age").alias("event_date"))
        .agg(
            *[sum_within("users", n).alias(f"active_{n}d") for n in window_days],
            sum_within("new_users", 1).alias("new_users"),
        )
    )
    date_spine = intervals.select(
        explode(date_range(F.min("day"), F.max("day"))).alias("event_date")
    )
    return date_spine.join(counts, "event_date", "left").fillna(0)


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return each day's event count and a theta sketch of its users. The sketch is independent of row order."""
    return (
        events.filter(not_null("user_id", "timestamp"))
        .groupBy(day_of(col("timestamp")).alias("event_date"))
        .agg(
            count("*").alias("total_events"),
            theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )


def estimate_period_users(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_daily_sketches` to estimate active users per day, week and month."""
    periods = {"day": day_of, "week": week_start, "month": month_start}
    by_period = {
        name: sketches.withColumn("period_start", truncate(col("event_date")))
        for name, truncate in periods.items()
    }
    estimated_users = theta_sketch_estimate(theta_union_agg("users", SKETCH_BITS))
    grouped = stack(by_period, "period").groupBy("period", "period_start")
    return grouped.agg(
        F.sum("total_events").alias("total_events"),
        estimated_users.alias("active_users"),
    )


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count active users per day and over trailing 7-day and 28-day windows."""
    return count_rolling_users(Feeds(spark, source_dir).events)


def approx_active_users(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily user sketches and estimate daily, weekly and monthly active users from the sketches alone."""
    table = DAILY_SKETCHES.at(spark, target or new_scratch_path(spark, "sketches"))
    return estimate_period_users(
        table.overwrite(build_daily_sketches(Feeds(spark, source_dir).events)).read()
    )
