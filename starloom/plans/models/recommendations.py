"""Ad recommendations per client.

Clients are modelled as a mixture of latent topics (the ``taste_*`` columns), each with its own distribution
over ads, fitted by expectation-maximisation (EM). Ads are then ranked once per topic. No client is scored
against all ads, so the cost scales only with the click history.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from starloom.functions.nulls import not_null
from starloom.functions.times import start_of_day
from starloom.operators.joins import skew_join
from starloom.operators.ordering import split_count, with_sequential_id
from starloom.plans.models import DEFAULT_CUTOFF
from starloom.session import stage, shuffle_partition_count
from starloom.sources.feeds import Feeds

TOPIC_COLUMNS = tuple(f"taste_{i}" for i in range(16))
# EM stops once an iteration improves the log-likelihood per click by no more than this.
TOLERANCE = 0.01
RANKS_PER_CHUNK = 256
# Pseudo-count per topic, distributed by overall ad popularity, so that no ad has zero probability.
PRIOR_CLICKS = 10.0
# Sum in fixed point (millionths). Floating-point sums depend on order and could break ties differently between runs.
_TO_FIXED_POINT = "floor({} * 1e6)"
_FIXED_POINT_SUM = "sum({}) / 1e6"
_STABLE_SUM = _FIXED_POINT_SUM.format(_TO_FIXED_POINT)


def fit_topic_model(
    history: DataFrame, tolerance: float = TOLERANCE
) -> tuple[DataFrame, DataFrame]:
    """Return client topic weights and per-topic ad probabilities, fitted on distinct (client, ad) pairs."""
    # Initialise each client's topic by hashing one of its ads, which tends to group similar clients from the start.
    initial_topic = min_by(
        pmod(xxhash64("ads_id"), lit(len(TOPIC_COLUMNS))),
        xxhash64("client_id", "ads_id"),
    )
    seeded = history.groupBy("client_id").agg(initial_topic.alias("seed"))
    clients = seeded.selectExpr(
        "client_id",
        *[f"double(seed = {n}) AS {topic}" for n, topic in enumerate(TOPIC_COLUMNS)],
    )
    # Between iterations, weights are stored in the fixed-point form used for summing, where most of them are zero.
    fixed_point_columns = _per_topic_columns(f"int({_TO_FIXED_POINT})")
    weights = clients.select("client_id", *fixed_point_columns)
    click_blocks = history.withColumn(
        "block",
        pmod(F.hash("client_id"), lit(shuffle_partition_count(history.sparkSession))),
    )
    routing_table = stage(click_blocks.select("block", "ads_id").distinct())
    gain, log_likelihood = math.inf, -math.inf
    while gain > tolerance:
        ads = _estimate_ad_probabilities(history, weights)
        clients = _estimate_client_topic_weights(click_blocks, routing_table, ads)
        weights = stage(
            clients.select(
                "client_id", "ads_clicked", "likelihood", *fixed_point_columns
            )
        )
        (new_log_likelihood,) = weights.agg(
            expr(f"coalesce({_STABLE_SUM.format('likelihood')} / sum(ads_clicked), 0)")
        ).first()
        gain = new_log_likelihood - log_likelihood
        log_likelihood = new_log_likelihood
    return stage(clients), ads


def recommend(
    history: DataFrame, clients: DataFrame, ads: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` unclicked ads from each client's dominant topic.

    For a client who has clicked ``n`` ads, only the topic's first ``n + top_k`` ads are needed as
    candidates. Long rank ranges are split into chunks and distributed across tasks.
    """
    ad_count = ads.count()
    scored = ads.select(
        "ads_id", posexplode(array(*TOPIC_COLUMNS)).alias("taste", "score")
    )
    ranked = with_sequential_id(
        scored.withColumn("misfit", -col("score")),
        "place",
        ["taste", "misfit", "ads_id"],
        start=0,
    )
    rank_lookup = ranked.select("place", "ads_id", "score")

    topic_offset = (
        array_position(array(*TOPIC_COLUMNS), greatest(*TOPIC_COLUMNS)) - 1
    ) * ad_count
    candidate_count = least(col("ads_clicked") + top_k, lit(ad_count))
    candidates = _explode_rank_ranges(
        clients.select(
            "client_id", topic_offset.alias("first"), candidate_count.alias("places")
        )
    )
    unclicked = skew_join(candidates, rank_lookup, "place", costly_left=True).join(
        history, ["client_id", "ads_id"], "left_anti"
    )
    # Spark applies the top-k limit within each task before this window's shuffle.
    position = row_number().over(Window.partitionBy("client_id").orderBy("place"))
    return unclicked.select(
        "client_id", position.alias("position"), "ads_id", "score"
    ).filter(col("position") <= top_k)


def ad_recommendations(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend the top five unclicked ads per client, based on clicks before ``cutoff``."""
    past_clicks = Feeds(spark, source_dir).clicks.filter(
        col("timestamp") < start_of_day(cutoff)
    )
    history = stage(
        past_clicks.filter(not_null("client_id", "ads_id"))
        .select("client_id", "ads_id")
        .distinct()
    )
    return recommend(history, *fit_topic_model(history))


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Explode each range into ``places`` rows of consecutive ranks, starting at ``first``."""
    chunks = split_count(rank_ranges, "places", lit(RANKS_PER_CHUNK))
    repartitioned = chunks.repartition(
        shuffle_partition_count(rank_ranges.sparkSession), "client_id", "piece"
    )
    start = col("first") + col("piece").cast("bigint") * RANKS_PER_CHUNK
    return repartitioned.select(
        "client_id", explode(sequence(start, start + col("places") - 1)).alias("place")
    )


def _estimate_ad_probabilities(history: DataFrame, weights: DataFrame) -> DataFrame:
    weighted = skew_join(
        history, weights.select("client_id", *TOPIC_COLUMNS), "client_id"
    )
    clicks = stage(
        weighted.groupBy("ads_id").agg(
            count("*").alias("reach"), *_per_topic_columns(_FIXED_POINT_SUM)
        )
    )
    total_reach, *totals = (
        clicks.agg(F.sum("reach"), *_per_topic_columns(_STABLE_SUM)).fillna(1).first()
    )
    with_prior = clicks.withColumn("prior", col("reach") * (PRIOR_CLICKS / total_reach))
    probabilities = [
        f"({t} + prior) / {total + PRIOR_CLICKS}D AS {t}"
        for t, total in zip(TOPIC_COLUMNS, totals, strict=True)
    ]
    return with_prior.selectExpr("ads_id", *probabilities)


def _estimate_client_topic_weights(
    click_blocks: DataFrame, routing_table: DataFrame, ads: DataFrame
) -> DataFrame:
    """Run the E-step, shuffling ad probabilities once per client block in ``routing_table`` instead of once per click."""
    log_probs = array(
        *[
            expr(_TO_FIXED_POINT.format(f"ln({topic})")).cast("int")
            for topic in TOPIC_COLUMNS
        ]
    )
    routed_ads = skew_join(
        routing_table, ads.select("ads_id", log_probs.alias("logs")), "ads_id"
    )
    log_prob_sums = [
        expr(_FIXED_POINT_SUM.format(f"logs[{n}]")).alias(topic)
        for n, topic in enumerate(TOPIC_COLUMNS)
    ]
    return (
        click_blocks.unionByName(routed_ads, allowMissingColumns=True)
        .repartitionById(shuffle_partition_count(click_blocks.sparkSession), "block")
        .withColumn(
            "logs",
            first("logs", ignorenulls=True).over(Window.partitionBy("block", "ads_id")),
        )
        .filter(not_null("client_id"))
        .groupBy("block", "client_id")
        .agg(count("*").alias("ads_clicked"), *log_prob_sums)
        .withColumn("best", greatest(*TOPIC_COLUMNS))
        .select(
            "client_id", "ads_clicked", "best", *_per_topic_columns("exp({} - best)")
        )
        .withColumn("total", expr(" + ".join(TOPIC_COLUMNS)))
        .select(
            "client_id",
            "ads_clicked",
            expr("best + ln(total) AS likelihood"),
            *_per_topic_columns("{} / total"),
        )
    )


def _per_topic_columns(template: str) -> list[Column]:
    """Build one column per topic from a SQL template, substituting the topic's column name for ``{}``."""
    return [expr(f"{template.format(topic)} AS {topic}") for topic in TOPIC_COLUMNS]
