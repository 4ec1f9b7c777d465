"""Source-to-warehouse row count reconciliation, computed without loading the warehouse."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from starloom.functions.json_text import is_json
from starloom.functions.times import day_of
from starloom.operators.joins import skew_join
from starloom.plans.users.activity import summarize_activity
from starloom.session import stage
from starloom.sources.feeds import Feeds

EVENT_OUTCOMES = (
    "unknown_user",
    "no_type",
    "no_payload",
    "invalid_payload",
    "loaded_events",
)


def predict_fanout(summary: DataFrame) -> DataFrame:
    """Return each user's row count and share of the user dimension, given ``summarize_activity`` output."""
    count_columns = [
        "event_rows",
        "transaction_rows",
        "facebook_rows",
        "instagram_rows",
    ]
    # The product can overflow 64 bits for a very active user.
    dim_rows = reduce(
        mul, [greatest(name, lit(1)).cast("decimal(38,0)") for name in count_columns]
    )
    fanout = stage(
        summary.select("user_id", *count_columns, dim_rows.alias("dim_rows"))
    )
    total = fanout.agg(F.sum("dim_rows").cast("double")).scalar()
    return fanout.withColumn("dim_share", col("dim_rows").cast("double") / total)


def reconcile_daily_events(events: DataFrame, summary: DataFrame) -> DataFrame:
    """Return counts for each of :data:`EVENT_OUTCOMES` and the daily fact's count after fan-out, per day and type."""
    payload = col("event_data")
    known_user_outcome = (
        when(col("event_type").isNull(), "no_type")
        .when(payload.isNull(), "no_payload")
        .when(is_json(payload), "loaded_events")
        .otherwise("invalid_payload")
    )
    classified = events.select(
        "user_id",
        day_of(col("timestamp")).alias("event_date"),
        "event_type",
        known_user_outcome.alias("fate"),
    )
    fanout = stage(summary.select("user_id", _event_fanout_factor().alias("copies")))
    outcome = when(col("copies").isNull(), "unknown_user").otherwise(col("fate"))
    return (
        skew_join(classified, fanout, "user_id", "left")
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("source_events"),
            *[count_if(outcome == name).alias(name) for name in EVENT_OUTCOMES],
            F.sum(when(outcome == "loaded_events", col("copies")).otherwise(0)).alias(
                "fact_events"
            ),
        )
    )


def dim_user_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each user's join fan-out in the user dimension, with the contributing row counts per source."""
    return predict_fanout(summarize_activity(*Feeds(spark, source_dir).user_tables))


def daily_event_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source events with the daily fact, reporting drop reasons and duplication from join fan-out."""
    feeds = Feeds(spark, source_dir)
    return reconcile_daily_events(feeds.events, summarize_activity(*feeds.user_tables))


def _event_fanout_factor() -> Column:
    one = lit(1)
    return (
        greatest("transaction_rows", one)
        * greatest("facebook_rows", one)
        * greatest("instagram_rows", one)
    )
