"""Ad audience analysis: demographics, reach, overlap and identity clusters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from starloom.functions.nulls import not_null
from starloom.functions.times import year_difference
from starloom.operators.components import connected_components
from starloom.operators.joins import skew_join
from starloom.operators.overlap import find_overlapping_sets
from starloom.session import stage
from starloom.sources.feeds import Feeds


def compute_audience_demographics(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Return the count and share of each ad's users by gender and ten-year age band at registration."""
    age = year_difference(col("dob"), col("register_date"))
    age_band = when(age.between(0, 99), age - age % 10)
    # Each user has one client, so per-client counts can be summed without double-counting.
    client_demographics = users.groupBy(
        "client_id", "gender", age_band.alias("age_band")
    ).count()
    segments = (
        skew_join(
            _distinct_ad_clients(clicks),
            client_demographics,
            "client_id",
            right_repeats=True,
            costly_left=True,
        )
        .groupBy("ads_id", "gender", "age_band")
        .agg(F.sum("count").alias("user_count"))
    )
    audience_size = F.sum("user_count").over(Window.partitionBy("ads_id"))
    return segments.withColumn("audience_share", col("user_count") / audience_size)


def compute_reach(clicks: DataFrame) -> DataFrame:
    """Return each ad's reach (distinct clients), its breakdown by platform, and click frequency metrics."""
    per_client = (
        clicks.filter(not_null("client_id", "ads_id"))
        .groupBy("ads_id", "client_id")
        .agg(
            count("*").alias("clicks"),
            count_if(col("platform") == "facebook").alias("on_facebook"),
        )
    )
    click_count = col("clicks")
    facebook_clicks = col("on_facebook")
    return per_client.groupBy("ads_id").agg(
        F.sum(click_count).alias("total_clicks"),
        count("*").alias("reach"),
        count_if(facebook_clicks == click_count).alias("facebook_only"),
        count_if(facebook_clicks == 0).alias("instagram_only"),
        count_if(facebook_clicks.between(1, click_count - 1)).alias("both_platforms"),
        count_if(click_count > 1).alias("repeat_clients"),
        F.max(click_count).alias("max_frequency"),
    )


def compute_audience_overlap(clicks: DataFrame) -> DataFrame:
    """Return the pairs of ads that share at least two clients, with the Jaccard index of their audiences."""
    pairs = find_overlapping_sets(_distinct_ad_clients(clicks), "ads_id", "client_id")
    ad_pairs = pairs.toDF(
        "ads_id_a", "ads_id_b", "shared_clients", "reach_a", "reach_b"
    )
    shared_clients = col("shared_clients")
    return ad_pairs.withColumn(
        "jaccard", shared_clients / (col("reach_a") + col("reach_b") - shared_clients)
    )


def cluster_clients(clicks: DataFrame) -> DataFrame:
    """Cluster clients by shared devices, and return each client with its cluster's smallest client ID and size.

    Empty and all-zero device IDs are placeholders and create no edges. Each client on a device is linked
    to that device's smallest client ID, which connects them all with one edge per client.
    """
    valid_device_id = when(col("device_id").rlike("[^0]"), col("device_id")).alias(
        "device_id"
    )
    client_devices = stage(
        clicks.filter(not_null("client_id"))
        .select("client_id", valid_device_id)
        .distinct()
    )
    valid_pairs = client_devices.filter(not_null("device_id"))
    device_stats = valid_pairs.groupBy("device_id").agg(
        F.min("client_id").alias("anchor"), count("*").alias("clients")
    )
    with_anchor = skew_join(
        valid_pairs, device_stats.filter("clients > 1").drop("clients"), "device_id"
    )
    edges = stage(
        with_anchor.filter("client_id != anchor").select("client_id", "anchor")
    )
    components = connected_components(edges).toDF(
        "client_id", "cluster_id", "cluster_size"
    )
    clients = (
        client_devices.select("client_id")
        .distinct()
        .join(components, "client_id", "left")
    )
    return clients.withColumn("cluster_id", coalesce("cluster_id", "client_id")).fillna(
        1, "cluster_size"
    )


def ad_audience_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down the registered users who clicked each ad by gender and age."""
    feeds = Feeds(spark, source_dir)
    return compute_audience_demographics(feeds.clicks, feeds.users)


def ad_reach_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the clients that each ad reached, on one platform or both, and how often they clicked."""
    return compute_reach(Feeds(spark, source_dir).clicks)


def ad_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of ads with overlapping audiences."""
    return compute_audience_overlap(Feeds(spark, source_dir).clicks)


def client_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster clients that share devices, directly or transitively, to count households instead of client IDs."""
    return cluster_clients(Feeds(spark, source_dir).clicks)


def _distinct_ad_clients(clicks: DataFrame) -> DataFrame:
    return (
        clicks.filter(not_null("ads_id", "client_id"))
        .select("ads_id", "client_id")
        .distinct()
    )
