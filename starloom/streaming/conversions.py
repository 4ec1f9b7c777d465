"""Streaming job that joins the click streams to conversions in the event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.nulls import not_null
from starloom.functions.times import time_bucket
from starloom.operators.joins import skew_join
from starloom.plans.vocabulary import CONVERSION
from starloom.session import new_scratch_path, stage
from starloom.sources.feeds import Feeds, StreamingFeeds
from starloom.sources.tables import TableSpec
from starloom.streaming.runner import batch_writer, run_available_now

CONVERSION_WINDOW = timedelta(hours=24)

CLICK_CONVERSIONS = TableSpec(
    "click_conversions",
    "platform string, ads_id string, clicked_at timestamp_ntz, user_id bigint, converted_at timestamp_ntz",
)
# All clicks and conversions seen so far. user_id is set for conversions and null for clicks.
TOUCH_HISTORY = TableSpec(
    "touch_history",
    "batch_id bigint, slot bigint, client_id bigint, timestamp timestamp_ntz, platform string, ads_id string, "
    "user_id bigint",
)


def click_conversions_writer(
    clicks: DataFrame, events: DataFrame, users: DataFrame, target: str
) -> DataStreamWriter:
    """Join each click to the client's conversions in the next 24 hours, appending each pair once both have arrived.

    A stream-stream join would need unbounded state, since a match can arrive arbitrarily late.
    Instead, rows are appended to a history table sorted by day, and each batch reads only its own
    and adjacent days.
    """
    pairs, history = (
        spec.at(clicks.sparkSession, target)
        for spec in (CLICK_CONVERSIONS, TOUCH_HISTORY)
    )
    conversions = events.filter(
        (col("event_type") == CONVERSION) & not_null("user_id")
    ).select("user_id", "timestamp")
    keyed_clicks = clicks.filter(not_null("client_id")).select(
        "client_id", "timestamp", "platform", "ads_id"
    )
    touch_stream = keyed_clicks.unionByName(
        conversions, allowMissingColumns=True
    ).filter(not_null("timestamp"))
    clients = users.filter(not_null("client_id")).select("user_id", "client_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_conversions = skew_join(
            batch_df.filter(not_null("user_id")).select("user_id", "timestamp"),
            clients,
            "user_id",
        )
        touches = batch_df.filter("user_id IS NULL").unionByName(
            keyed_conversions, allowMissingColumns=True
        )
        bucketed = touches.withColumns(
            {
                "batch_id": lit(batch_id),
                "slot": time_bucket(col("timestamp"), CONVERSION_WINDOW),
            }
        )
        incoming = stage(bucketed.sortWithinPartitions("slot"))
        slots = {
            slot + offset
            for (slot,) in incoming.select("slot").distinct().collect()
            for offset in (-1, 0, 1)
        }
        stored = history.read().filter(
            (col("batch_id") < batch_id) & col("slot").isin(slots)
        )
        history.append(incoming, batch_id)
        new_click_pairs = _join_clicks_to_conversions(
            _explode_conversion_slots(stored.unionByName(incoming)),
            _select_clicks(incoming),
        )
        new_conversion_pairs = _join_clicks_to_conversions(
            _select_clicks(stored), _explode_conversion_slots(incoming)
        )
        pairs.append(new_click_pairs.unionByName(new_conversion_pairs), batch_id)

    return batch_writer(touch_stream, pairs, process_batch)


def stream_click_conversions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report every conversion within 24 hours after a click, regardless of arrival order."""
    streams = StreamingFeeds(spark, source_dir)
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        click_conversions_writer(
            streams.clicks, streams.events, Feeds(spark, source_dir).users, target
        )
    )
    return CLICK_CONVERSIONS.at(spark, target).read()


def _select_clicks(touches: DataFrame) -> DataFrame:
    clicked_at = col("timestamp").alias("clicked_at")
    return touches.filter("user_id IS NULL").select(
        "client_id", "slot", "platform", "ads_id", clicked_at
    )


def _explode_conversion_slots(touches: DataFrame) -> DataFrame:
    """Explode each conversion into the time buckets that can contain matching clicks: its own and the previous one."""
    slots = explode(array("slot", col("slot") - 1)).alias("slot")
    converted_at = col("timestamp").alias("converted_at")
    return touches.filter(not_null("user_id")).select(
        "client_id", slots, "user_id", converted_at
    )


def _join_clicks_to_conversions(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Join clicks and conversions, passed in either order. ``incoming`` is broadcast if it is small enough."""
    in_window = col("converted_at").between(
        col("clicked_at"), col("clicked_at") + CONVERSION_WINDOW
    )
    return skew_join(
        history, incoming, ["client_id", "slot"], right_repeats=True
    ).filter(in_window)
