"""Incremental refresh of summary tables from a new batch, without rescanning earlier raw rows.

Each summary has a ledger table with the pre-aggregated counts it needs from each batch. Both tables
record the load number with their rows, so refreshes are idempotent: one interrupted between the two
writes can be retried, and rerunning a completed one is a no-op.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from starloom.functions.nulls import is_one_of, not_null
from starloom.functions.times import day_of, start_of_day
from starloom.operators.joins import skew_join
from starloom.operators.ordering import with_sequential_id
from starloom.plans.warehouse.ad_facts import (
    WEEKLY_KEY,
    client_weights,
    event_counts,
    weekly_ad_fact,
    weekly_clicks,
)
from starloom.plans.warehouse.inserts import next_key
from starloom.plans.warehouse.schema import FACT_WEEKLY_ADS
from starloom.session import new_scratch_path, scratch, run_concurrently, stage
from starloom.sources.feeds import Feeds
from starloom.sources.tables import Table, TableSpec

SECOND_BATCH_START = date(2025, 3, 1)

DAILY_EVENTS = TableSpec(
    "daily_events",
    "event_date date, event_type string, total_events bigint, active_users bigint, load_number int",
    partition_by="event_date",
)
DAILY_USER_LEDGER = TableSpec(
    "daily_user_ledger",
    "event_date date, event_type string, user_id bigint, events bigint, load_number int",
)

MERGED_WEEKLY_ADS = TableSpec(
    "merged_weekly_ads",
    f"{FACT_WEEKLY_ADS.columns}, first_load int, last_load int",
    primary_key="ad_id",
    partition_by="week_start_date",
)
CLICK_LEDGER = TableSpec(
    "click_ledger",
    "client_id bigint, week_start_date date, ads_id string, device_type string, clicks bigint, load_number int",
)
EVENT_LEDGER = TableSpec(
    "event_ledger", "user_id bigint, events bigint, conversions bigint, load_number int"
)


def count_daily_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of events with a type and payload, per known user, day and type.

    Aggregating before the join limits skew: each user contributes at most one row per day and type.
    """
    counts = (
        events.filter(not_null("user_id", "event_type", "event_data"))
        .groupBy("user_id", day_of(col("timestamp")).alias("event_date"), "event_type")
        .agg(count("*").alias("events"), F.max("timestamp").alias("last_event_at"))
    )
    return counts.join(users.select("user_id"), "user_id", "left_semi")


def refresh_daily_events(
    events: DataFrame, users: DataFrame, target: str, load_number: int
) -> Table:
    """Add a batch of events to the actual daily counts under ``target``, overwriting only the affected partitions."""
    spark = events.sparkSession
    summary = DAILY_EVENTS.at(spark, target)
    ledger = DAILY_USER_LEDGER.at(spark, target)
    if summary.holds(load_number):
        return summary
    batch = count_daily_user_events(events, users).withColumn(
        "load_number", lit(load_number)
    )
    # Sort by date so later batches can skip unaffected days using Parquet min/max statistics.
    ledger.append(batch.sortWithinPartitions("event_date"), load_number)
    affected_days = summary.partitions_of(
        ledger.read().filter(col("load_number") == load_number)
    )
    counts = (
        ledger.read()
        .filter(is_one_of(col("event_date"), affected_days))
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("events").alias("total_events"),
            count_distinct("user_id").alias("active_users"),
        )
    )
    return summary.overwrite_partitions(
        counts.withColumn("load_number", lit(load_number)), affected_days, load_number
    )


def merge_weekly_ads(
    clicks: DataFrame,
    events: DataFrame,
    users: DataFrame,
    target: str,
    load_number: int,
) -> Table:
    """Upsert a batch of clicks and events into the weekly ad fact under ``target``.

    Only the batch's deltas are computed, and only the affected week partitions are overwritten. Existing
    rows keep their ``ad_id`` and new ones continue the sequence. ``first_load`` and ``last_load`` record
    which batches inserted and last updated a row.
    """
    spark = clicks.sparkSession
    fact = MERGED_WEEKLY_ADS.at(spark, target)
    if fact.holds(load_number):
        return fact

    def append_to_ledger(spec: TableSpec, counts: DataFrame) -> DataFrame:
        return (
            spec.at(spark, target)
            .append(counts.withColumn("load_number", lit(load_number)), load_number)
            .read()
        )

    click_counts = (
        weekly_clicks(clicks)
        .groupBy("client_id", *WEEKLY_KEY)
        .agg(F.sum("clicks").alias("clicks"))
    )
    ledgers = run_concurrently(
        spark,
        lambda: append_to_ledger(CLICK_LEDGER, click_counts),
        lambda: append_to_ledger(EVENT_LEDGER, event_counts(events)),
    )
    with scratch(spark):
        deltas = stage(
            _compute_weekly_deltas(*ledgers, users, col("load_number") == load_number)
        )
        affected_weeks = fact.partitions_of(deltas)
        tagged_deltas = deltas.withColumns(
            dict.fromkeys(("first_load", "last_load"), lit(load_number))
        )
        merged = stage(
            fact.read(affected_weeks)
            .unionByName(tagged_deltas, allowMissingColumns=True)
            .groupBy(*WEEKLY_KEY)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("total_clicks", "total_impressions")
                ],
                *[F.min(name).alias(name) for name in ("ad_id", "first_load")],
                F.max("last_load").alias("last_load"),
            )
        )
        inserted = with_sequential_id(
            merged.filter("ad_id IS NULL").drop("ad_id"),
            "ad_id",
            WEEKLY_KEY,
            next_key(fact),
        )
        return fact.overwrite_partitions(
            merged.filter("ad_id IS NOT NULL").unionByName(inserted),
            affected_weeks,
            load_number,
        )


def daily_events_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = SECOND_BATCH_START,
) -> DataFrame:
    """Build actual daily event counts from the rows received before ``cutoff``, then refresh them with the rest."""
    feeds = Feeds(spark, source_dir)
    target = target or new_scratch_path(spark, "daily-events")
    for load_number, in_batch in _arrival_batch_filters(cutoff).items():
        refresh_daily_events(
            feeds.events.filter(in_batch), feeds.users, target, load_number
        )
    return DAILY_EVENTS.at(spark, target).read()


def fact_weekly_ads_merge(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = SECOND_BATCH_START,
) -> DataFrame:
    """Build the weekly ad fact from the rows received before ``cutoff``, then merge in the rest."""
    feeds = Feeds(spark, source_dir)
    target = target or new_scratch_path(spark, "weekly-ads")
    for load_number, in_batch in _arrival_batch_filters(cutoff).items():
        merge_weekly_ads(
            feeds.clicks.filter(in_batch),
            feeds.events.filter(in_batch),
            feeds.users,
            target,
            load_number,
        )
    change_type = when(col("first_load") == load_number, "inserted").when(
        col("last_load") == load_number, "updated"
    )
    fact = MERGED_WEEKLY_ADS.at(spark, target).read()
    return fact.withColumn("change_type", change_type.otherwise("unchanged")).drop(
        "first_load", "last_load"
    )


def _compute_weekly_deltas(
    clicks: DataFrame, events: DataFrame, users: DataFrame, in_batch: Column
) -> DataFrame:
    """Return a batch's deltas from the ledgers: new clicks at current weight, earlier clicks at the weight increase."""
    active_users = users.join(events.filter(in_batch), "user_id", "left_semi")
    affected_clients = stage(
        clicks.filter(in_batch)
        .select("client_id")
        .union(active_users.select("client_id"))
        .distinct()
    )
    affected_users = stage(
        skew_join(
            users.select("user_id", "client_id"),
            affected_clients,
            "client_id",
            "left_semi",
        )
    )
    user_events = stage(events.join(affected_users, "user_id", "left_semi"))

    def compute_weights(counts: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("events", "conversions")]
        return client_weights(affected_users, counts.groupBy("user_id").agg(*totals))

    new_weights, old_weights = run_concurrently(
        users.sparkSession,
        lambda: compute_weights(user_events),
        lambda: compute_weights(user_events.filter(~in_batch)),
    )
    joined = new_weights.join(
        old_weights.select("client_id", col("impressions").alias("before")), "client_id"
    )
    weight_deltas = stage(
        joined.withColumn("impressions", expr("impressions - before")).filter(
            "impressions > 0"
        )
    )
    clicks_to_reweight = skew_join(
        clicks.filter(~in_batch), weight_deltas, "client_id", "left_semi"
    )
    return weekly_ad_fact(clicks.filter(in_batch), new_weights).unionByName(
        weekly_ad_fact(clicks_to_reweight, weight_deltas)
    )


def _arrival_batch_filters(cutoff: date) -> dict[int, Column]:
    before_cutoff = col("received_at") < start_of_day(cutoff)
    return {1: before_cutoff, 2: ~before_cutoff}
