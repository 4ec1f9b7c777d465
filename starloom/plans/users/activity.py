"""Per-user activity across all sources. A client's clicks are attributed in full to every user who shares it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    when,
    year,
)

from starloom.functions.nulls import not_null
from starloom.functions.numbers import engagement_score, integer_divide
from starloom.functions.times import start_of_day
from starloom.operators.joins import skew_join
from starloom.operators.ordering import aggregate_preceding_rows
from starloom.operators.stacking import stack
from starloom.plans.vocabulary import LOGIN
from starloom.session import stage
from starloom.sources.feeds import Feeds

PERCENTILES = (25, 50, 75, 90, 99)


def summarize_activity(
    users: DataFrame, events: DataFrame, transactions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per user with the row count and latest timestamp from each source.

    Each source is pre-aggregated to one row per join key. Spark prunes any columns the caller
    does not select.
    """
    click_totals = clicks.groupBy("client_id").agg(
        count("*").alias("click_rows"),
        count_if(col("platform") == "facebook").alias("facebook_rows"),
        count_if(col("platform") == "instagram").alias("instagram_rows"),
        F.max("timestamp").alias("last_click_at"),
    )
    event_totals = events.groupBy("user_id").agg(
        count("*").alias("event_rows"),
        F.max("timestamp").alias("last_event_at"),
        F.max(when(col("event_type") == LOGIN, col("timestamp"))).alias(
            "last_login_at"
        ),
    )
    transaction_totals = transactions.groupBy("user_id").agg(
        count("*").alias("transaction_rows"),
        start_of_day(F.max("transaction_date")).alias("last_transaction_at"),
    )
    return (
        skew_join(
            users.select("user_id", "client_id", "register_date"),
            click_totals,
            "client_id",
            "left",
        )
        .join(event_totals, "user_id", "left")
        .join(transaction_totals, "user_id", "left")
        .fillna(
            0,
            [
                "click_rows",
                "facebook_rows",
                "instagram_rows",
                "event_rows",
                "transaction_rows",
            ],
        )
        .withColumn(
            "activity", col("event_rows") + col("transaction_rows") + col("click_rows")
        )
    )


def union_activity(
    users: DataFrame, events: DataFrame, transactions: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return one row per registration, transaction, event and click of a known user."""

    def to_log_entries(
        df: DataFrame, key: str, detail: Column, activity_at: Column
    ) -> DataFrame:
        return df.select(
            key,
            detail.cast("string").alias("detail"),
            start_of_day(activity_at).alias("activity_at"),
        )

    null_detail = lit(None)
    timestamp = col("timestamp")
    registrations = to_log_entries(
        users.filter(not_null("register_date")),
        "user_id",
        null_detail,
        col("register_date"),
    )
    entries_by_source = {
        "transaction": to_log_entries(
            transactions, "user_id", null_detail, col("transaction_date")
        ),
        "event": to_log_entries(events, "user_id", col("event_type"), timestamp),
    }
    client_clicks = clicks.select(
        "client_id",
        col("platform").alias("source"),
        col("ads_id").alias("detail"),
        timestamp.alias("activity_at"),
    )
    user_clicks = skew_join(
        client_clicks,
        users.select("client_id", "user_id"),
        "client_id",
        right_repeats=True,
    )
    return (
        skew_join(
            stack(entries_by_source, "source"),
            users.select("user_id"),
            "user_id",
            "left_semi",
        )
        .unionByName(user_clicks.drop("client_id"))
        .unionByName(registrations.withColumn("source", lit("registration")))
        .select("user_id", "source", "detail", "activity_at")
    )


def score_engagement(summary: DataFrame) -> DataFrame:
    """Return the user fact's columns, but with actual counts and timestamps from :func:`summarize_activity`."""
    registered_at = start_of_day(col("register_date"))
    return summary.select(
        "user_id",
        coalesce("last_login_at", registered_at).alias("last_login"),
        greatest(
            registered_at, "last_event_at", "last_transaction_at", "last_click_at"
        ).alias("last_activity"),
        col("transaction_rows").alias("total_transactions"),
        col("click_rows").alias("total_ads_clicks"),
        col("event_rows").alias("total_events"),
        engagement_score(
            col("transaction_rows"), col("click_rows"), col("event_rows")
        ).alias("engagement_score"),
    )


def rank_by_activity(summary: DataFrame) -> DataFrame:
    """Return each user's rank and decile by descending activity. Tied users get the same rank and decile.

    To avoid sorting all users, only the distinct activity values are ranked and then joined back.
    """
    activity = stage(summary.select("user_id", "activity"))
    histogram = aggregate_preceding_rows(
        activity.groupBy("activity").count(),
        [],
        [desc("activity")],
        ahead=(F.sum, "count"),
    )
    preceding_count = coalesce("ahead", lit(0))
    decile = integer_divide(preceding_count * 10, activity.agg(count("*")).scalar()) + 1
    ranks = histogram.select(
        "activity",
        (preceding_count + 1).alias("activity_rank"),
        decile.cast("int").alias("decile"),
    )
    return skew_join(activity, stage(ranks), "activity").select(
        "user_id", "activity", "activity_rank", "decile"
    )


def estimate_activity_percentiles(
    summary: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return approximate activity percentiles per registration year, with a rank error of at most 0.1%."""
    estimates = percentile_approx(
        "activity", [percentile / 100 for percentile in percentiles], accuracy=1_000
    )
    yearly_stats = summary.groupBy(year("register_date").alias("register_year")).agg(
        count("*").alias("user_count"), estimates.alias("estimates")
    )
    exploded = yearly_stats.select(
        "*", posexplode("estimates").alias("position", "activity")
    )
    percentile = get(lit(list(percentiles)), "position")
    return exploded.select(
        "register_year", percentile.alias("percentile"), "user_count", "activity"
    )


def activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union every user's registration, transactions, clicks and events into one log."""
    return union_activity(*Feeds(spark, source_dir).user_tables)


def user_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's actual activity totals, last login, last activity and engagement score."""
    return score_engagement(summarize_activity(*Feeds(spark, source_dir).user_tables))


def engagement_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all users by activity and bucket them into deciles for targeting."""
    return rank_by_activity(summarize_activity(*Feeds(spark, source_dir).user_tables))


def approx_engagement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate user activity percentiles for each registration year."""
    return estimate_activity_percentiles(
        summarize_activity(*Feeds(spark, source_dir).user_tables)
    )
