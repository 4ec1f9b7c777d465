"""Streaming jobs that maintain tables from the event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of, month_start
from starloom.plans.vocabulary import LOGIN
from starloom.plans.warehouse.refresh import count_daily_user_events
from starloom.session import new_scratch_path, stage
from starloom.sources.feeds import Feeds, StreamingFeeds
from starloom.sources.tables import TableSpec
from starloom.streaming.runner import batch_writer, run_available_now, merge_partitions

EVENT_DEDUP_KEY = ("user_id", "event_type", "timestamp", "event_data")
USER_BUCKETS = 16

DAILY_EVENT_COUNTS = TableSpec(
    "daily_event_counts",
    "event_date date, event_type string, total_events bigint, last_event_at timestamp_ntz, month date",
    partition_by="month",
)
USER_ACTIVITY = TableSpec(
    "user_activity",
    "user_id bigint, total_events bigint, last_login timestamp_ntz, last_event_at timestamp_ntz, "
    "last_event_type string, bucket int",
    partition_by="bucket",
)
UNIQUE_EVENTS = TableSpec(
    "unique_events",
    "user_id bigint, event_type string, timestamp timestamp_ntz, event_data string, event_hash bigint, day date",
    partition_by="day",
)


def daily_events_writer(
    events: DataFrame, users: DataFrame, target: str
) -> DataStreamWriter:
    """Merge each batch's events from known users into the counts per day and event type."""
    table = DAILY_EVENT_COUNTS.at(events.sparkSession, target)

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(
            "event_date", "event_type", month_start(col("event_date")).alias("month")
        ).agg(
            F.sum("total_events").alias("total_events"),
            F.max("last_event_at").alias("last_event_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        user_counts = count_daily_user_events(batch_df, users).withColumnRenamed(
            "events", "total_events"
        )
        merge_partitions(
            table, aggregate_counts(user_counts), aggregate_counts, batch_id
        )

    return batch_writer(events, table, process_batch)


def user_activity_writer(
    events: DataFrame, target: str, num_buckets: int = USER_BUCKETS
) -> DataStreamWriter:
    """Upsert each batch's activity into a table with one row per user.

    Users are hash-partitioned into ``num_buckets`` buckets, a count that must not change for an existing
    table. Each batch rewrites only the buckets that contain its users.
    """
    table = USER_ACTIVITY.at(events.sparkSession, target)
    event_time = col("timestamp")
    activity = events.filter(not_null("user_id")).select(
        "user_id",
        lit(1).alias("total_events"),
        when(col("event_type") == LOGIN, event_time).alias("last_login"),
        event_time.alias("last_event_at"),
        when(event_time.isNotNull(), col("event_type")).alias("last_event_type"),
        pmod(F.hash("user_id"), lit(num_buckets)).alias("bucket"),
    )

    def aggregate_activity(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy("user_id", "bucket").agg(
            F.sum("total_events").alias("total_events"),
            F.max("last_login").alias("last_login"),
            F.max(struct("last_event_at", "last_event_type")).alias("latest"),
        )
        return aggregated.select("*", "latest.*").drop("latest")

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        merge_partitions(
            table, aggregate_activity(batch_df), aggregate_activity, batch_id
        )

    return batch_writer(activity, table, upsert)


def unique_events_writer(events: DataFrame, target: str) -> DataStreamWriter:
    """Deduplicate each batch and append the events that are not already stored.

    Duplicates share a timestamp, so only the batch's day partitions are scanned, initially by hash alone.
    Stored payloads are read for exact comparison only from partitions with a hash match.
    """
    table = UNIQUE_EVENTS.at(events.sparkSession, target)
    dedup_key = struct(*EVENT_DEDUP_KEY).alias("event")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = batch_df.distinct()
        if table.exists():
            new_events = stage(new_events)
            stored_hashes = table.read(table.partitions_of(new_events)).select(
                "event_hash", "day"
            )
            hash_matches = stage(
                stored_hashes.join(
                    new_events.select("event_hash"), "event_hash", "left_semi"
                )
            )
            candidates = table.read(table.partitions_of(hash_matches)).join(
                hash_matches, "event_hash", "left_semi"
            )
            new_events = new_events.select("*", dedup_key).join(
                candidates.select(dedup_key), "event", "left_anti"
            )
        table.append(new_events, batch_id)

    derived_columns = {
        "event_hash": xxhash64(*EVENT_DEDUP_KEY),
        "day": day_of(col("timestamp")),
    }
    return batch_writer(
        events.select(*EVENT_DEDUP_KEY).withColumns(derived_columns),
        table,
        process_batch,
    )


def stream_daily_events(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain exact event counts per day and type, including all late-arriving events."""
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        daily_events_writer(
            StreamingFeeds(spark, source_dir).events,
            Feeds(spark, source_dir).users,
            target,
        )
    )
    return DAILY_EVENT_COUNTS.at(spark, target).read().drop("month")


def stream_user_activity(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each user's event count, last login and latest event."""
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        user_activity_writer(StreamingFeeds(spark, source_dir).events, target)
    )
    return USER_ACTIVITY.at(spark, target).read().drop("bucket")


def stream_event_dedup(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the event stream, no matter how late a duplicate arrives."""
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        unique_events_writer(StreamingFeeds(spark, source_dir).events, target)
    )
    return UNIQUE_EVENTS.at(spark, target).read().drop("event_hash", "day")
