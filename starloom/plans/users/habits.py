"""User behavior metrics: sessions, cohort retention, and transaction recency and frequency."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit

from starloom.functions.nulls import not_null
from starloom.functions.numbers import integer_divide
from starloom.functions.times import week_start
from starloom.operators.temporal import merge_intervals
from starloom.plans.vocabulary import CONVERSION
from starloom.session import stage
from starloom.sources.feeds import Feeds

SESSION_GAP = timedelta(minutes=30)


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into numbered sessions, splitting on inactivity longer than ``gap``."""
    event_intervals = events.filter(not_null("user_id", "timestamp")).select(
        "user_id",
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        lit(1).alias("total_events"),
        col("event_type").eqNullSafe(CONVERSION).cast("int").alias("conversions"),
    )
    sessions = merge_intervals(
        event_intervals, ["user_id"], gap, ["total_events", "conversions"]
    )
    return sessions.withColumnRenamed("run_number", "session_number")


def measure_retention(
    users: DataFrame, events: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return weekly retention per registration-week cohort: the share of its users with an event or transaction."""
    cohort_users = users.filter(not_null("register_date")).withColumn(
        "cohort_week", week_start(col("register_date"))
    )
    cohort_sizes = cohort_users.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    active_weeks = (
        events.select("user_id", week_start(col("timestamp")).alias("week"))
        .union(transactions.select("user_id", week_start(col("transaction_date"))))
        .distinct()
    )
    week_offset = integer_divide(datediff("week", "cohort_week"), 7).cast("int")
    return (
        active_weeks.join(cohort_users, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def measure_recency_frequency(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each known user's transaction frequency, longest gap and recency as of the latest date among them all."""
    daily_counts = (
        transactions.filter(not_null("user_id", "transaction_date"))
        .groupBy("user_id", "transaction_date")
        .count()
    )
    previous_date = lag("transaction_date").over(
        Window.partitionBy("user_id").orderBy("transaction_date")
    )
    user_stats = stage(
        daily_counts.withColumn("gap", datediff("transaction_date", previous_date))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("total_transactions"),
            count("*").alias("transaction_days"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.max("gap").alias("longest_gap_days"),
        )
        .join(users.select("user_id", "register_date"), "user_id")
    )
    return user_stats.select(
        "user_id",
        "total_transactions",
        "transaction_days",
        "first_date",
        "last_date",
        datediff("first_date", "register_date").alias("days_to_first"),
        datediff(user_stats.agg(F.max("last_date")).scalar(), "last_date").alias(
            "recency_days"
        ),
        "longest_gap_days",
    )


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return sessionize_events(Feeds(spark, source_dir).events)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly retention for each registration-week cohort."""
    feeds = Feeds(spark, source_dir)
    return measure_retention(feeds.users, feeds.events, feeds.transactions)


def transaction_recency_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each paying user's recency, frequency, days to first transaction and longest gap."""
    feeds = Feeds(spark, source_dir)
    return measure_recency_frequency(feeds.transactions, feeds.users)
