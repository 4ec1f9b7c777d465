"""Anomaly detection and forecasting for daily event volume by event type.

Events are aggregated by type and day first, so each window partition has at most one row per day.
"""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    size,
    sort_array,
    sqrt,
    try_divide,
    weekday,
    when,
)

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of, date_range
from starloom.plans.models import DEFAULT_CUTOFF
from starloom.session import checkpoint
from starloom.sources.feeds import Feeds

BASELINE_DAYS = 28
# Daily volume above which an event type's own weekday seasonality outweighs the global prior.
PATTERN_PRIOR_EVENTS = 180


def count_daily_events(events: DataFrame) -> DataFrame:
    """Return ``total_events`` per event type and day, omitting days with no events."""
    valid_events = events.filter(not_null("event_type", "timestamp"))
    grouped = valid_events.groupBy(
        "event_type", day_of(col("timestamp")).alias("event_date")
    )
    return checkpoint(grouped.agg(F.count("*").alias("total_events")))


def flag_anomalous_days(counts: DataFrame, z_threshold: int = 3) -> DataFrame:
    """Flag outliers in :func:`count_daily_events` against the preceding four weeks, treating missing days as zero."""
    filled = _fill_missing_days(
        counts, _event_date_bound(counts, F.min), _event_date_bound(counts, F.max)
    )
    baseline_window = (
        Window.partitionBy("event_type")
        .orderBy("event_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    count = col("total_events").cast("decimal(18,0)")
    moments = {
        "days": F.count("*"),
        "sum": F.sum(count),
        "squares": F.sum(count * count),
    }
    rolling_stats = filled.withColumns(
        {name: moment.over(baseline_window) for name, moment in moments.items()}
    )
    # Scaling by the number of days keeps both values integral, so the comparison is exact at the threshold.
    deviation = count * BASELINE_DAYS - col("sum")
    variance = col("squares") * BASELINE_DAYS - col("sum") * col("sum")
    anomaly = (
        when(deviation * deviation <= variance * z_threshold**2, "none")
        .when(deviation > 0, "high")
        .otherwise("low")
    )
    return rolling_stats.filter(col("days") == BASELINE_DAYS).select(
        *counts.columns,
        (col("sum").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt(variance) / BASELINE_DAYS).alias("baseline_stddev"),
        anomaly.alias("anomaly"),
    )


def forecast_volumes(
    counts: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast :func:`count_daily_events` per event type from ``cutoff`` onward, alongside the actual counts.

    The forecast is the type's recent level times a weekday factor. Both use the interquartile mean
    of historical values, so campaign spikes and outages do not bias the forecast.
    """
    history = counts.filter(col("event_date") < lit(cutoff))
    filled = _fill_missing_days(
        history, _event_date_bound(history, F.min), lit(cutoff - timedelta(1))
    )
    filled = filled.withColumn("weekday", weekday("event_date"))
    # Fit weekday factors on all history except days with no events: one outlier date could add years of those.
    factors = _weekday_factors(filled.join(history, "event_date", "left_semi"))

    recent = filled.filter(col("event_date") >= lit(cutoff - timedelta(BASELINE_DAYS)))
    grouped = (
        recent.join(factors, ["event_type", "weekday"], "left")
        .fillna(1.0, "factor")
        .groupBy("event_type")
    )
    levels = grouped.agg(
        _interquartile_mean(try_divide("total_events", "factor")).alias("level")
    )

    horizon = date_range(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    future = levels.withColumn("event_date", explode(horizon)).withColumn(
        "weekday", weekday("event_date")
    )
    return (
        future.join(factors, ["event_type", "weekday"], "left")
        .join(counts, ["event_type", "event_date"], "left")
        .fillna({"level": 0.0, "factor": 1.0, "total_events": 0})
        .withColumns(
            {
                "forecast": col("level") * col("factor"),
                "actual_events": col("total_events"),
            }
        )
        .select("event_type", "event_date", "forecast", "actual_events")
    )


def daily_event_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days when an event type's volume is over three standard deviations from its trailing four-week mean."""
    return flag_anomalous_days(count_daily_events(Feeds(spark, source_dir).events))


def daily_event_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each event type's daily volume for the four weeks from ``cutoff``."""
    return forecast_volumes(count_daily_events(Feeds(spark, source_dir).events), cutoff)


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return weekday volume relative to each type's daily average, shrinking rare types toward the global pattern."""
    weekday_means = history.groupBy("event_type", "weekday").agg(
        _interquartile_mean(col("total_events")).alias("own")
    )
    joined = weekday_means.join(
        weekday_means.groupBy("weekday").agg(F.sum("own").alias("common")), "weekday"
    )
    window = Window.partitionBy("event_type")
    global_factor = coalesce(try_divide("common", avg("common").over(window)), lit(1.0))
    factor = (col("own") + PATTERN_PRIOR_EVENTS * global_factor) / (
        avg("own").over(window) + PATTERN_PRIOR_EVENTS
    )
    return joined.select("event_type", "weekday", factor.alias("factor"))


def _interquartile_mean(value: Column) -> Column:
    """Return the mean excluding the lowest and highest 25% of values. Intended for small groups."""
    ordered = sort_array(collect_list(value.cast("double")))
    trim_count = floor(size(ordered) / 4).cast("int")
    trimmed = F.slice(ordered, trim_count + 1, size(ordered) - 2 * trim_count)
    return try_divide(
        aggregate(trimmed, lit(0.0), lambda acc, x: acc + x), size(trimmed)
    )


def _fill_missing_days(
    counts: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return a row for every event type and day in the date range, filling missing counts with zero."""
    types = (
        counts.select("event_type")
        .distinct()
        .withColumns({"first": start_date, "last": end_date})
    )
    date_spine = types.select(
        "event_type", explode(date_range(col("first"), col("last"))).alias("event_date")
    )
    return date_spine.join(counts, ["event_type", "event_date"], "left").fillna(
        0, "total_events"
    )


def _event_date_bound(counts: DataFrame, agg_func: Callable[[str], Column]) -> Column:
    return counts.agg(agg_func("event_date")).scalar()
