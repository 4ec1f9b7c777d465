"""User conversion propensity model."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from starloom.functions.times import day_of, start_of_day
from starloom.operators.joins import skew_join
from starloom.plans.models import DEFAULT_CUTOFF
from starloom.plans.vocabulary import CONVERSION, LOGIN
from starloom.session import run_concurrently, stage
from starloom.sources.feeds import Feeds

HORIZON_DAYS = 28
# Exponential decay over the full history keeps features comparable between the training and scoring dates.
HALF_LIFE_DAYS = 90
FEATURES = (
    "events",
    "recent_events",
    "logins",
    "conversions",
    "transactions",
    "clicks",
    "recent_clicks",
)


def build_feature_snapshot(
    users: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    clicks: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return point-in-time :data:`FEATURES` and the future ``converted`` label for users registered before ``as_of``."""

    def filter_before_cutoff(
        df: DataFrame, time_column: str, days_ahead: int = 0
    ) -> DataFrame:
        filtered = df.filter(
            col(time_column) < start_of_day(as_of + timedelta(days_ahead))
        )
        return filtered.withColumn(
            "days_ago", datediff(lit(as_of), day_of(col(time_column)))
        )

    def decayed_count(condition: Column) -> Column:
        weight = F.pow(0.5, col("days_ago") / HALF_LIFE_DAYS).cast("decimal(16,15)")
        return F.sum(when(condition, weight)).cast("double")

    is_past = col("days_ago") > 0
    is_recent = col("days_ago").between(1, HORIZON_DAYS)
    is_conversion = col("event_type") == CONVERSION
    event_features = (
        filter_before_cutoff(events, "timestamp", HORIZON_DAYS)
        .groupBy("user_id")
        .agg(
            decayed_count(is_past).alias("events"),
            count_if(is_recent).alias("recent_events"),
            decayed_count(is_past & (col("event_type") == LOGIN)).alias("logins"),
            decayed_count(is_past & is_conversion).alias("conversions"),
            bool_or(~is_past & is_conversion).alias("converted"),
        )
    )
    transaction_features = (
        filter_before_cutoff(transactions, "transaction_date")
        .groupBy("user_id")
        .agg(decayed_count(is_past).alias("transactions"))
    )
    clicks_by_client = filter_before_cutoff(clicks, "timestamp").groupBy("client_id")
    click_features = clicks_by_client.agg(
        decayed_count(is_past).alias("clicks"),
        count_if(is_recent).alias("recent_clicks"),
    )
    registered_users = users.filter(col("register_date") < lit(as_of)).select(
        "user_id", "client_id"
    )
    return (
        skew_join(registered_users, click_features, "client_id", "left")
        .join(event_features, "user_id", "left")
        .join(transaction_features, "user_id", "left")
        .fillna(dict.fromkeys(FEATURES, 0) | {"converted": False})
        .select("user_id", *[log1p(name).alias(name) for name in FEATURES], "converted")
    )


def fit_propensity_model(training: DataFrame) -> Column:
    """Fit a logistic regression on :func:`build_feature_snapshot` output and return a probability expression for scoring."""
    row_count, positive_count = training.agg(count("*"), count_if("converted")).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    labelled = training.withColumn("label", col("converted").cast("double"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labelled
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        vectors
    )
    terms = [
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def conversion_propensity(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each user's conversion probability and actual outcome for the four weeks from ``cutoff``.

    The model is trained on a snapshot from four weeks earlier, so all training labels precede the cutoff.
    """
    tables = Feeds(spark, source_dir).user_tables
    probability, scoring_snapshot = run_concurrently(
        spark,
        lambda: fit_propensity_model(
            stage(build_feature_snapshot(*tables, cutoff - timedelta(HORIZON_DAYS)))
        ),
        lambda: stage(build_feature_snapshot(*tables, cutoff)),
    )
    return scoring_snapshot.select(
        "user_id", probability.alias("probability"), "converted"
    )
