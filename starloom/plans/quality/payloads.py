"""Validation and profiling of JSON event payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, lit, struct, when

from starloom.functions.json_text import (
    object_entries,
    json_kind,
    deduplicate_entries,
    node_kind,
    parse_document,
    skeleton,
)
from starloom.functions.nulls import not_null
from starloom.operators.ordering import repeat_rows
from starloom.plans.warehouse.schema import INVALID_JSON, REJECTED_PAYLOADS
from starloom.session import new_scratch_path, stage
from starloom.sources.feeds import Feeds


def check_payloads(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row count and maximum payload length per event type and JSON type, plus the invalid events.

    Both come from a single scan: invalid events are part of the grouping key, so the aggregation preserves them.
    """
    classified = events.withColumn("json_kind", json_kind(col("event_data")))
    invalid_event = when(col("json_kind") == "invalid", struct(*events.columns))
    groups = stage(
        classified.groupBy("event_type", "json_kind", invalid_event.alias("event")).agg(
            count("*").alias("row_count"),
            F.max(length("event_data")).alias("max_length"),
        )
    )
    counts = groups.groupBy("event_type", "json_kind").agg(
        F.sum("row_count").alias("row_count"), F.max("max_length").alias("max_length")
    )
    return counts, repeat_rows(
        groups.filter(not_null("event")).select("event.*", "row_count"), "row_count"
    )


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Return the event count and first and last seen times per event type, top-level key and value type."""
    time_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    layouts = (
        events.withColumns(
            {"first_seen": col("timestamp"), "last_seen": col("timestamp")}
        )
        .groupBy("event_type", skeleton(col("event_data")).alias("layout"))
        .agg(count("*").alias("event_count"), *time_bounds)
    )
    return (
        layouts.withColumn("document", parse_document(col("layout")))
        .withColumn("members", object_entries(col("document")))
        .select("*", inline(deduplicate_entries(col("members"))))
        .groupBy(
            "event_type",
            col("key").alias("payload_key"),
            node_kind(col("value")).alias("value_kind"),
        )
        .agg(F.sum("event_count").alias("event_count"), *time_bounds)
    )


def json_column_check(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine events with invalid JSON payloads and count all events by JSON type."""
    counts, invalid = check_payloads(Feeds(spark, source_dir).events)
    quarantine = REJECTED_PAYLOADS.at(
        spark, target or new_scratch_path(spark, "quarantine")
    )
    quarantine.overwrite(invalid.withColumn("reason", lit(INVALID_JSON)))
    return counts


def payload_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the payload keys and their value types for each event type."""
    return profile_payload_keys(Feeds(spark, source_dir).events)
