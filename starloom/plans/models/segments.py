"""Behavioural user segmentation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, lit, log1p

from starloom.plans.users.activity import summarize_activity, score_engagement
from starloom.session import checkpoint, run_concurrently, stage
from starloom.sources.feeds import Feeds

COUNT_COLUMNS = ("total_events", "total_transactions", "total_ads_clicks")
NUM_INITIALIZATIONS = 3


def segment_users(totals: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` from k-means on log-transformed :data:`COUNT_COLUMNS`, numbered from least to most active.

    Many users have the same three counts, so the model is fitted to the distinct points, weighted by
    user count. The lowest-cost model of several initialisations is used.
    """
    features = [log1p(name) for name in COUNT_COLUMNS]
    distinct_points = checkpoint(
        totals.groupBy(*COUNT_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(array(*features)))
    )
    centroids = [
        row.features.toArray() for row in distinct_points.take(num_segments + 1)
    ]
    if len(centroids) > num_segments:
        estimators = [
            KMeans(k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=1e-2)
            for seed in range(NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            totals.sparkSession,
            *[partial(estimator.fit, distinct_points) for estimator in estimators]
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return totals.withColumn(
        "segment",
        _nearest_centroid(
            features, sorted((centroid.tolist() for centroid in centroids), key=sum)
        ),
    )


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster users into five segments by their event, transaction and ad click counts."""
    engagement = score_engagement(
        summarize_activity(*Feeds(spark, source_dir).user_tables)
    )
    return segment_users(stage(engagement.select("user_id", *COUNT_COLUMNS)))


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    if not centroids:
        return lit(0)
    distances = array(
        *[
            sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
