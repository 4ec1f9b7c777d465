"""User profiles and duplicate account detection, at one row per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from starloom.functions.nulls import not_null
from starloom.functions.text import fold_ascii, full_name
from starloom.functions.times import completed_years
from starloom.operators.joins import skew_join
from starloom.session import stage
from starloom.sources.feeds import Feeds


def profile_users(users: DataFrame, events: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return each user's name, age in completed years at registration, first click and latest event.

    Timestamp ties are broken by the lowest platform and ad id for clicks, and by the highest event type for events.
    """
    first_clicks = (
        clicks.filter(not_null("ads_id", "timestamp"))
        .groupBy("client_id")
        .agg(F.min(struct("timestamp", "platform", "ads_id")).alias("click"))
    )
    last_events = (
        events.filter(not_null("event_type", "timestamp"))
        .groupBy("user_id")
        .agg(F.max(struct("timestamp", "event_type")).alias("event"))
    )
    user_attributes = users.select(
        "user_id",
        "client_id",
        full_name(col("first_name"), col("last_name")).alias("name"),
        completed_years(col("dob"), col("register_date")).alias("age"),
    )
    joined = skew_join(user_attributes, first_clicks, "client_id", "left").join(
        last_events, "user_id", "left"
    )
    return joined.select(
        "user_id",
        "name",
        "age",
        col("click.platform").alias("first_platform"),
        col("click.ads_id").alias("first_ads_id"),
        col("click.timestamp").alias("first_click_at"),
        col("event.event_type").alias("last_event_type"),
        col("event.timestamp").alias("last_event_at"),
    )


def find_duplicate_emails(users: DataFrame) -> DataFrame:
    """Return accounts that share a normalised email address, with the earliest registered account as the primary."""
    with_email_key = users.filter(col("email").contains("@")).withColumn(
        "email_key", fold_ascii(col("email"))
    )
    registration_order = struct(
        col("register_date").isNull(), "register_date", "user_id"
    )
    duplicate_emails = (
        with_email_key.groupBy("email_key")
        .agg(
            min_by("user_id", registration_order).alias("primary_user_id"),
            count("*").alias("account_count"),
        )
        .filter("account_count > 1")
    )
    accounts = skew_join(
        with_email_key.select("user_id", "email_key"),
        stage(duplicate_emails),
        "email_key",
    )
    return accounts.select("user_id", "email_key", "primary_user_id", "account_count")


def user_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per user with name, age, first ad clicked and latest event."""
    feeds = Feeds(spark, source_dir)
    return profile_users(feeds.users, feeds.events, feeds.clicks)


def duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find accounts that share an email address, ignoring case and padding, and identify the primary account."""
    return find_duplicate_emails(Feeds(spark, source_dir).users)
