"""Streaming jobs that maintain tables from the two click streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of, date_range
from starloom.operators.joins import skew_join
from starloom.operators.temporal import merge_intervals
from starloom.plans.warehouse.ad_facts import (
    WEEKLY_KEY,
    client_weights,
    event_counts,
    weekly_ad_fact,
    weekly_clicks,
)
from starloom.plans.warehouse.dimensions import ad_dimension
from starloom.plans.warehouse.schema import DIM_ADS
from starloom.session import new_scratch_path, scratch, stage
from starloom.sources.feeds import Feeds, StreamingFeeds
from starloom.sources.tables import TableSpec
from starloom.streaming.runner import batch_writer, run_available_now, merge_partitions

BURST_GAP = timedelta(seconds=60)
BURST_CLICKS = 5

WEEKLY_AD_TOTALS = TableSpec(
    "weekly_ad_totals",
    "week_start_date date, ads_id string, device_type string, total_clicks bigint, total_impressions bigint",
    partition_by="week_start_date",
)
# Runs (click sessions) are partitioned by day. The few that span midnight go in the null partition.
CLICK_RUNS = TableSpec(
    "click_runs",
    "client_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, total_clicks bigint, "
    "facebook_clicks bigint, day date",
    partition_by="day",
)


def ad_dimension_writer(clicks: DataFrame, target: str) -> DataStreamWriter:
    """Append clicks to ``dim_ads`` using Spark's file sink, whose metadata log gives exactly-once semantics."""
    table = DIM_ADS.at(clicks.sparkSession, target)
    writer = ad_dimension(clicks).writeStream.format("parquet")
    return writer.options(
        path=table.path, checkpointLocation=f"{table.state_path}/checkpoint"
    )


def weekly_ads_writer(
    clicks: DataFrame, users: DataFrame, events: DataFrame, target: str
) -> DataStreamWriter:
    """Add each batch's weighted clicks to the weekly ad totals. Weights are fixed when the writer is created."""
    table = WEEKLY_AD_TOTALS.at(clicks.sparkSession, target)
    weights = client_weights(users, event_counts(events))

    def sum_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*WEEKLY_KEY).agg(
            *[F.sum(c).alias(c) for c in ("total_clicks", "total_impressions")]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partitions(
            table,
            weekly_ad_fact(weekly_clicks(batch_df), weights),
            sum_totals,
            batch_id,
        )

    return batch_writer(
        clicks.select("client_id", "ads_id", "device_type", "timestamp"),
        table,
        process_batch,
    )


def click_runs_writer(
    clicks: DataFrame, target: str, gap: timedelta = BURST_GAP
) -> DataStreamWriter:
    """Sessionize each client's clicks into runs, with at most ``gap`` between consecutive clicks.

    Short runs are stored too, since they may grow. Each batch is merged only with its own clients' runs
    from the days within ``gap`` of its clicks. Only partitions with a changed run are rewritten.
    """
    table = CLICK_RUNS.at(clicks.sparkSession, target)
    click_intervals = clicks.filter(not_null("client_id", "timestamp")).select(
        "client_id",
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        lit(1).alias("total_clicks"),
        (col("platform") == "facebook").cast("int").alias("facebook_clicks"),
    )

    def sessionize(intervals: DataFrame) -> DataFrame:
        first_day, last_day = (
            day_of(col(bound)) for bound in ("started_at", "ended_at")
        )
        runs = merge_intervals(
            intervals, ["client_id"], gap, ["total_clicks", "facebook_clicks"]
        ).drop("run_number")
        return runs.withColumn("day", when(first_day == last_day, first_day))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.append(sessionize(batch_df), batch_id)
            return
        batch_df = stage(batch_df)
        candidate_days = date_range(
            day_of(col("started_at") - gap), day_of(col("started_at") + gap)
        )
        candidates = table.read(
            [
                None,
                *table.partitions_of(
                    batch_df.select(explode(candidate_days).alias("day"))
                ),
            ]
        )
        stored = stage(
            skew_join(
                candidates,
                stage(batch_df.select("client_id").distinct()),
                "client_id",
                "left_semi",
            )
        )
        merged = stage(sessionize(batch_df.unionByName(stored.drop("day"))))
        # Any run affected by a batch gains clicks, so these columns are enough to detect changes.
        run_key = ["client_id", "started_at", "total_clicks"]
        deletes = stored.join(merged, run_key, "left_anti")
        inserts = merged.join(stored, run_key, "left_anti")
        days = table.partitions_of(deletes)
        table.overwrite_partitions(
            table.read(days).join(deletes, run_key, "left_anti").unionByName(inserts),
            days,
            batch_id,
        )

    return batch_writer(click_intervals, table, process_batch)


def stream_dim_ads(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally append both ad feeds to the ad dimension."""
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        ad_dimension_writer(StreamingFeeds(spark, source_dir).clicks, target)
    )
    return spark.read.schema(DIM_ADS.columns).parquet(f"{target}/{DIM_ADS.name}")


def stream_weekly_ads(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update the weekly ad fact table from the click streams."""
    feeds = Feeds(spark, source_dir)
    target = target or new_scratch_path(spark, "stream")
    with scratch(spark):
        run_available_now(
            weekly_ads_writer(
                StreamingFeeds(spark, source_dir).clicks,
                feeds.users,
                feeds.events,
                target,
            )
        )
    return WEEKLY_AD_TOTALS.at(spark, target).read()


def stream_click_bursts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Detect likely bots: runs of five or more clicks by one client, each within a minute of the previous one."""
    target = target or new_scratch_path(spark, "stream")
    run_available_now(
        click_runs_writer(StreamingFeeds(spark, source_dir).clicks, target)
    )
    return (
        CLICK_RUNS.at(spark, target)
        .read()
        .filter(col("total_clicks") >= BURST_CLICKS)
        .drop("day")
    )
