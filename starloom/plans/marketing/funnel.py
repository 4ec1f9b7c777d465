"""Conversion funnel: ad click, login, conversion, payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of
from starloom.operators.joins import skew_join
from starloom.plans.vocabulary import CONVERSION, LOGIN
from starloom.session import stage
from starloom.sources.feeds import Feeds

FUNNEL_STEPS = ("login", "converted", "paying")


def compute_funnel_cutoffs(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return, per user and step in :data:`FUNNEL_STEPS`, the latest click time from which the step is still reached.

    A user who reaches a step from one click also reaches it from any earlier click. Each user's history
    is therefore traversed backwards once, instead of forwards from every click.
    """
    event_time = col("timestamp")
    last_payment = transactions.groupBy("user_id").agg(
        F.max("transaction_date").alias("paid_on")
    )
    conversion_days = (
        events.filter(col("event_type") == CONVERSION)
        .groupBy("user_id", day_of(event_time).alias("day"))
        .agg(F.max(event_time).alias("timestamp"))
    )
    last_conversions = (
        conversion_days.join(last_payment, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.max(event_time).alias("last"),
            F.max(when(col("day") <= col("paid_on"), event_time)).alias("last_paid"),
        )
    )
    logins = events.filter(
        (col("event_type") == LOGIN) & not_null("user_id", "timestamp")
    ).select("user_id", event_time)
    return (
        skew_join(logins, stage(last_conversions), "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.max(event_time).alias("login"),
            F.max(when(event_time <= col("last"), event_time)).alias("converted"),
            F.max(when(event_time <= col("last_paid"), event_time)).alias("paying"),
        )
    )


def count_funnel_steps(
    users: DataFrame, events: DataFrame, transactions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Count, per ad, the users who clicked it and those who then completed each funnel step in order."""
    first_clicks = (
        clicks.filter(not_null("client_id", "ads_id", "timestamp"))
        .groupBy("client_id", "ads_id")
        .agg(F.min("timestamp").alias("clicked_at"))
    )
    cutoffs = users.filter(not_null("client_id")).join(
        compute_funnel_cutoffs(events, transactions), "user_id", "left"
    )
    cutoff_counts = stage(
        cutoffs.groupBy("client_id", *FUNNEL_STEPS).agg(count("*").alias("users"))
    )
    step_counts = [
        F.sum(when(col("clicked_at") <= col(step), col("users")).otherwise(0)).alias(
            f"{step}_users"
        )
        for step in FUNNEL_STEPS
    ]
    funnel_entries = skew_join(
        first_clicks, cutoff_counts, "client_id", right_repeats=True, costly_left=True
    )
    return funnel_entries.groupBy("ads_id").agg(
        F.sum("users").alias("clicked_users"), *step_counts
    )


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, per ad, the users who logged in, converted and paid after their first click."""
    return count_funnel_steps(*Feeds(spark, source_dir).user_tables)
