"""Markov chain attribution: each channel's contribution to conversion probability, based on users' click journeys."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from starloom.functions.nulls import not_null
from starloom.operators.joins import skew_join
from starloom.operators.ordering import aggregate_preceding_rows
from starloom.plans.vocabulary import CONVERSION, DEVICE_TYPES
from starloom.sources.feeds import Feeds

START, WON, LOST = "start", "won", "lost"
_OPENING, _DURING, _CLOSING = range(3)


def count_transitions(
    users: DataFrame, events: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Count the transitions from ``origin`` to ``state`` across all journeys.

    A journey runs from ``start`` through the channels (platform and device) of a user's clicks to ``won``
    at their first conversion, or to ``lost`` after their last click.

    Users of one client share the same clicks and differ only in where their journeys end. Each client therefore
    has one timeline of journey starts and ends, and each click is counted once per active journey.
    """
    device_type = when(
        col("device_type").isin(*DEVICE_TYPES), col("device_type")
    ).otherwise("other")
    channel = concat_ws(":", "platform", device_type)
    touches = clicks.filter(not_null("client_id", "timestamp")).select(
        "client_id", "timestamp", channel.alias("state")
    )
    touches = skew_join(
        touches, users.select("client_id").distinct(), "client_id", "left_semi"
    )
    touches = touches.distinct().withColumns(
        {"phase": lit(_DURING), "step": struct("timestamp", "state")}
    )

    first_conversions = (
        events.filter(col("event_type") == CONVERSION)
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    journeys = (
        users.filter(not_null("client_id"))
        .join(first_conversions, "user_id", "left")
        .groupBy("client_id", "timestamp")
        .count()
    )
    is_converted = col("timestamp").isNotNull()
    start_marker = (lit(_OPENING), lit(START), col("count"))
    end_marker = (
        when(is_converted, _DURING).otherwise(_CLOSING),
        when(is_converted, WON).otherwise(LOST),
        -col("count"),
    )
    boundaries = journeys.select(
        "client_id",
        "timestamp",
        stack(lit(2), *start_marker, *end_marker).alias("phase", "state", "change"),
    )

    is_click = col("step").isNotNull()
    timeline = aggregate_preceding_rows(
        touches.unionByName(boundaries, allowMissingColumns=True),
        ["client_id"],
        ["phase", "timestamp", ~is_click, "state"],
        previous=(F.max, "step"),
        open_journeys=(F.sum, "change"),
    )
    # Exclude empty journeys, which end before any click.
    transition_count = when(is_click, col("open_journeys")).when(
        col("previous").isNotNull(), -col("change")
    )
    origin = coalesce("previous.state", lit(START))
    return (
        timeline.filter(transition_count > 0)
        .groupBy(origin.alias("origin"), "state")
        .agg(F.sum(transition_count).alias("moves"))
    )


def conversion_probability(
    transitions: Mapping[tuple[str, str], int], removed_channel: str | None = None
) -> float:
    """Return the probability of reaching ``won`` from ``start``, treating transitions to ``removed_channel`` as lost."""
    states = sorted({origin for origin, _ in transitions})
    outgoing_counts = np.array(
        [
            sum(n for (origin, _), n in transitions.items() if origin == state)
            for state in states
        ]
    )
    transient_counts = np.array(
        [
            [
                transitions.get((src, dst), 0) * (dst != removed_channel)
                for dst in states
            ]
            for src in states
        ]
    )
    conversion_counts = np.array([transitions.get((state, WON), 0) for state in states])
    return float(
        np.linalg.solve(np.diag(outgoing_counts) - transient_counts, conversion_counts)[
            states.index(START)
        ]
    )


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Return the conversion probability with and without each channel, from the output of :func:`count_transitions`.

    There are eight channels, so the chain has under 100 distinct transitions at any scale and is solved on the driver.
    """
    transitions = {
        (origin, state): count for origin, state, count in transition_counts.collect()
    }
    channels = sorted({origin for origin, _ in transitions} - {START})
    probabilities = {
        "channel": pa.array(channels, pa.string()),
        "base_probability": pa.array(
            [conversion_probability(transitions) for _ in channels], pa.float64()
        ),
        "probability_without": pa.array(
            [conversion_probability(transitions, channel) for channel in channels],
            pa.float64(),
        ),
    }
    effects = transition_counts.sparkSession.createDataFrame(pa.table(probabilities))
    return effects.withColumn(
        "removal_effect", 1 - try_divide("probability_without", "base_probability")
    )


def markov_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the share of conversions that would be lost without each channel."""
    feeds = Feeds(spark, source_dir)
    return compute_removal_effects(
        count_transitions(feeds.users, feeds.events, feeds.clicks)
    )
