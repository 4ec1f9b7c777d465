"""Null, cardinality, skew and late-arrival profiles of the raw tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.functions.times import day_of, micros_between
from starloom.operators.percentiles import exact_percentile
from starloom.operators.stacking import stack
from starloom.sources.feeds import Feeds

TIMESTAMPED_FEEDS = ("user_events", "facebook_ads", "instagram_ads")
WAREHOUSE_SOURCES = ("users", "user_transactions", *TIMESTAMPED_FEEDS)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count and the count of its most frequent value.

    All columns share one scan and one shuffle. Values are unpivoted into one slot per data type to preserve types.
    """
    slots = {
        f"slot_{n}": data_type
        for n, data_type in enumerate(sorted({data_type for _, data_type in df.dtypes}))
    }

    def to_slot_struct(name: str, column_type: str) -> Column:
        return struct(
            *[
                (
                    col(name) if column_type == slot_type else lit(None).cast(slot_type)
                ).alias(slot)
                for slot, slot_type in slots.items()
            ]
        )

    structs = [to_slot_struct(name, column_type) for name, column_type in df.dtypes]
    value_counts = (
        df.select(posexplode(array(*structs)))
        .select("pos", "col.*")
        .groupBy("pos", *slots)
        .count()
    )
    # Add a zero count per column so that the columns of an empty table still appear in the result.
    positions = df.sparkSession.range(len(structs), numPartitions=1).select(
        col("id").cast("int").alias("pos")
    )
    counts = value_counts.unionByName(
        positions.withColumn("count", lit(0)), allowMissingColumns=True
    )

    has_value = greatest(lit(False), *[col(slot).isNotNull() for slot in slots])
    non_null_count = when(has_value, col("count")).otherwise(0)
    return counts.groupBy(get(lit(df.columns), "pos").alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - non_null_count).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
    )


def measure_lateness(
    arrivals: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Summarise the arrival delays of ``(table_name, timestamp, received_at)`` rows per table and received date.

    ``reopened_days`` is the number of distinct earlier event dates among the rows received on that date.
    """
    event_time = col("timestamp")
    received_at = col("received_at")
    keys = ["table_name", "received_date"]
    delays = arrivals.withColumns(
        {
            "received_date": day_of(received_at),
            "delay": micros_between(event_time, received_at),
        }
    )
    summary = delays.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_if(event_time.isNull()).alias("untimed_rows"),
        count_if(received_at < event_time).alias("early_rows"),
        count_if(col("delay") > late_threshold // timedelta(microseconds=1)).alias(
            "late_rows"
        ),
        F.max("delay").alias("max_delay_us"),
        count_distinct(
            when(day_of(event_time) < col("received_date"), day_of(event_time))
        ).alias("reopened_days"),
    )
    return summary.join(
        exact_percentile(delays, keys, "delay", 99, "p99_delay_us"), keys, "left"
    ).select(
        *keys,
        "row_count",
        "untimed_rows",
        "early_rows",
        "late_rows",
        "p99_delay_us",
        "max_delay_us",
        "reopened_days",
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five warehouse sources."""
    feeds = Feeds(spark, source_dir)
    return stack(
        {name: profile_columns(feeds.read(name)) for name in WAREHOUSE_SOURCES},
        "table_name",
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late-arriving data per feed and day, to help size the lookback window for a refresh."""
    feeds = Feeds(spark, source_dir)
    arrivals = {
        name: feeds.read(name).select("timestamp", "received_at")
        for name in TIMESTAMPED_FEEDS
    }
    return measure_lateness(stack(arrivals, "table_name"))
