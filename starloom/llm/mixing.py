"""Resample a corpus to match target domain weights when a document may belong to several domains.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the
domains. A document with ``tokens`` tokens that is sampled at ``rate`` is expected to contribute
``rate * tokens * posterior`` to each domain. Projected gradient descent then finds nonnegative rates
whose token totals match the targets in the least-squares sense.

Only built-in Spark functions are used. Each descent step is one aggregation over a few numeric
columns per document, and only totals per domain, or per pair of domains, are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import document_key, keyed_rows, repartition_if_small
from starloom.llm.expressions import deterministic_rand
from starloom.llm.sampling import SampleSize, sample_examples
from starloom.operators.ordering import COPIES_PER_CHUNK, repeat_rows, split_count
from starloom.session import stage

logger = logging.getLogger(__name__)

SAMPLE = SampleSize(documents=4_000, characters=8_000_000)
# Tokens are hashed into this many buckets, which bounds the size of the model table.
NUM_BUCKETS = 1 << 15
# A token is a word or a run of punctuation.
_TOKEN = r"[^\s\p{Z}\p{Punct}]+|\p{Punct}+"
_STEPS_PER_STAGE = 12
_LINE_SEARCH_STEPS = (1.0, 0.5, 0.1, 0.01)


@dataclass(frozen=True)
class DomainModel:
    """A fitted naive Bayes domain classifier.

    ``evidence`` has at most ``NUM_BUCKETS`` rows: a ``bucket`` and its per-domain log probabilities ``e0, e1, ...``.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame


@dataclass(frozen=True)
class MixConfig:
    """Configuration of the target domain mix.

    ``weights`` are relative, and unlisted domains default to ``other_weight``. The target token count is
    ``size`` times that of the corpus. Sampling rates have no upper bound unless ``max_rate`` is set.
    ``tolerance`` is the allowed error in each domain's token total, as a fraction of the whole mix.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if (
            min(*self.weights.values(), self.other_weight, self.size, self.max_rate) < 0
            or self.tolerance <= 0
        ):
            raise ValueError(
                "Weights, size and rate must not be negative, and the tolerance must be positive."
            )


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, sample_size: SampleSize = SAMPLE
) -> DomainModel:
    """Fit the classifier on at most ``sample_size`` of the ``docs`` labelled in ``labels(doc_id, domain)``."""
    examples = sample_examples(
        docs,
        labels.select("doc_id", col("domain").cast("string").alias("label")),
        sample_size,
    )
    tokens = examples.select(
        "label", "weight", posexplode(_tokens()).alias("place", "token")
    )
    counts = stage(
        tokens.groupBy("label", _bucket()).agg(
            F.count("*").alias("uses"),
            F.sum(when(col("place") == 0, col("weight"))).alias("documents"),
        )
    )
    totals = sorted(
        counts.groupBy("label").agg(F.sum("uses"), F.sum("documents")).collect()
    )

    # Smooth every domain by the same frequency, so that unseen tokens do not favour small domains.
    smoothing = len(totals) / max(sum(num_tokens for _, num_tokens, _ in totals), 1) / 2
    log_likelihoods = [
        log(
            F.sum(when(col("label") == domain, col("uses")).otherwise(0)) / num_tokens
            + smoothing
        ).alias(f"e{k}")
        for k, (domain, num_tokens, _) in enumerate(totals)
    ]
    return DomainModel(
        tuple(domain for domain, _, _ in totals),
        tuple(math.log(num_docs) for _, _, num_docs in totals),
        counts.groupBy("bucket").agg(F.sum("uses").alias("uses"), *log_likelihoods),
    )


def fit_sampling_rates(
    docs: DataFrame, model: DomainModel, config: MixConfig
) -> DataFrame:
    """Return ``(doc_id, tokens, domain, posteriors, rate, copies)`` for every row of ``docs(doc_id, text)``.

    ``domain`` is the most likely domain, with ties broken by name. ``copies`` is ``rate`` after seeded
    stochastic rounding. Duplicate rows each count towards the totals and get the same number of copies.

    Null or blank text gets a null domain and rate 0. Domains that are not predicted for any document are
    excluded from the targets. If the remaining targets are infeasible, the closest fit is used and a
    warning is logged. If no domain has a target, every non-blank document gets the rate ``config.size``.
    """
    posteriors = [
        struct(lit(domain).alias("domain"), F.round(f"p{k}", 9).alias("probability"))
        for k, domain in enumerate(model.domains)
    ]
    return repeat_rows(_compute_sampling_rates(docs, model, config), "repeats").select(
        "key.doc_id",
        "tokens",
        "domain",
        array(*posteriors)
        .cast("array<struct<domain: string, probability: double>>")
        .alias("posteriors"),
        "rate",
        "copies",
    )


def sample_mix(docs: DataFrame, model: DomainModel, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, with all columns, repeated ``copies`` times (see :func:`fit_sampling_rates`)."""
    copies = stage(
        _compute_sampling_rates(docs, model, config)
        .filter("copies > 0")
        .select("key", "copies")
    )
    # Rates can be arbitrarily large, so split large counts into chunks to bound the array size.
    chunks = split_count(copies, "copies", lit(COPIES_PER_CHUNK))
    return (
        keyed_rows(docs)
        .join(chunks, "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _tokens() -> Column:
    return regexp_extract_all("text", lit(_TOKEN), 0)


def _bucket() -> Column:
    return xxhash64("token").bitwiseAND(NUM_BUCKETS - 1).alias("bucket")


def _compute_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``(key, repeats, tokens, domain, p0, p1, ...)``. Token scores are pre-aggregated before the shuffle."""
    domain_ids = range(len(model.domains))
    tokens = (
        repartition_if_small(docs)
        .select(document_key(), "text")
        .select("key.*", posexplode_outer(_tokens()))
    )
    doc_totals = (
        tokens.toDF("doc_id", "text_hash", "place", "token")
        .withColumn("bucket", _bucket())
        .join(broadcast(model.evidence), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            count_if(expr("coalesce(place, 0) = 0")).alias("repeats"),
            coalesce(F.max("place") + 1, lit(0)).cast("bigint").alias("tokens"),
            *[coalesce(F.sum(f"e{k}"), lit(0.0)).alias(f"e{k}") for k in domain_ids],
        )
    )
    # Tokens in a document are highly correlated, so divide the log-likelihood by the square root of their count.
    damping = col("repeats") * sqrt(greatest("tokens", lit(1)))
    scored = doc_totals.withColumns(
        {f"e{k}": col(f"e{k}") / damping + model.log_priors[k] for k in domain_ids}
    )
    scores = array(*[f"e{k}" for k in domain_ids]).cast("array<double>")
    unnormalised = scored.withColumn("top", array_max(scores)).withColumns(
        {
            f"p{k}": when(col("tokens") > 0, exp(col(f"e{k}") - col("top"))).otherwise(
                0.0
            )
            for k in domain_ids
        }
    )
    normaliser = greatest(lit(1.0), sum((col(f"p{k}") for k in domain_ids), lit(0.0)))
    top_domains = [
        when(col(f"p{k}") == 1, domain) for k, domain in enumerate(model.domains)
    ]
    return unnormalised.select(
        struct("doc_id", "text_hash").alias("key"),
        "repeats",
        "tokens",
        coalesce(*top_domains, lit(None).cast("string")).alias("domain"),
        *[(col(f"p{k}") / normaliser).alias(f"p{k}") for k in domain_ids],
    )


def _compute_sampling_rates(
    docs: DataFrame, model: DomainModel, config: MixConfig
) -> DataFrame:
    """Return the posteriors with ``rate`` and ``copies`` columns added."""
    initial_rate = min(config.size, config.max_rate)
    df = stage(_compute_posteriors(docs, model)).withColumn(
        "rate", when(col("tokens") > 0, initial_rate).otherwise(0.0)
    )
    predicted_domains, *masses = df.agg(
        collect_set("domain"), *_expected_token_totals(len(model.domains), lit(1.0))
    ).first()
    weights = {
        k: config.weights.get(name, config.other_weight)
        for k, name in enumerate(model.domains)
        if name in predicted_domains
    }
    if any(weights.values()) and initial_rate > 0:
        tokens_per_weight = config.size * sum(masses) / sum(weights.values())
        df = _optimise_rates(
            df,
            masses,
            {k: weight * tokens_per_weight for k, weight in weights.items()},
            config,
        )
    df = df.withColumn("rate", F.round("rate", 9))
    return df.withColumn(
        "copies", floor(col("rate") + deterministic_rand(lit(config.seed), "key"))
    )


def _expected_token_totals(num_domains: int, rate: Column) -> list[Column]:
    """Return an aggregate expression for each domain's expected token count at ``rate``."""
    return [F.sum(rate * expr(f"p{k} * tokens * repeats")) for k in range(num_domains)]


def _optimise_rates(
    df: DataFrame,
    masses: Sequence[float],
    targets: Mapping[int, float],
    config: MixConfig,
) -> DataFrame:
    """Minimise the sum of ``(total - target) ** 2 / mass`` over the domains by accelerated projected gradient.

    Scaling each document's step by its token count bounds the curvature by 1, which allows a unit step
    size (Beck and Teboulle, 2009). Momentum restarts whenever the loss increases. Convergence is slow when
    a rare domain needs very high rates, so a projected line search runs periodically (Moré and Toraldo, 1991).
    """

    def compute_loss(totals: Sequence[float]) -> float:
        return sum(
            (totals[k] - target) ** 2 / masses[k] for k, target in targets.items()
        )

    abs_tolerance = config.tolerance * sum(targets.values())
    totals = prev_totals = [min(config.size, config.max_rate) * mass for mass in masses]
    df = df.withColumn("before", col("rate"))
    momentum_steps = 0
    loss = math.inf
    for step in count(1):
        momentum = momentum_steps / (momentum_steps + 3)
        gradient = sum(
            col(f"p{k}")
            * (
                (totals[k] + momentum * (totals[k] - prev_totals[k]) - target)
                / masses[k]
            )
            for k, target in targets.items()
        )
        updated_rate = col("rate") + momentum * (col("rate") - col("before")) - gradient
        df = df.withColumns(
            {"before": col("rate"), "rate": _clip_rate(updated_rate, config)}
        )
        df = df if step % _STEPS_PER_STAGE else stage(df)
        prev_totals, totals = (
            totals,
            df.agg(*_expected_token_totals(len(masses), col("rate"))).first(),
        )

        max_error = max(abs(totals[k] - target) for k, target in targets.items())
        if max_error <= abs_tolerance:
            return df
        prev_loss, loss = loss, compute_loss(totals)
        momentum_steps = momentum_steps + 1 if loss <= prev_loss else 0
        stalled = (
            max(abs(totals[k] - prev_totals[k]) for k in targets) <= abs_tolerance / 100
        )
        if stalled or step % _STEPS_PER_STAGE == 0:
            best_rate, best_totals = min(
                _line_search_candidates(df, masses, totals, targets, config),
                key=lambda candidate: compute_loss(candidate[1]),
            )
            if (
                compute_loss(best_totals) < loss
                and max(abs(best_totals[k] - totals[k]) for k in targets)
                > abs_tolerance / 100
            ):
                df, totals, loss, momentum_steps = (
                    stage(df.withColumn("rate", best_rate)),
                    best_totals,
                    compute_loss(best_totals),
                    0,
                )
            elif stalled:
                logger.warning(
                    "The target weights are out of reach; a domain misses its target by %.0f tokens",
                    max_error,
                )
                return df


def _line_search_candidates(
    df: DataFrame,
    masses: Sequence[float],
    totals: Sequence[float],
    targets: Mapping[int, float],
    config: MixConfig,
) -> list[tuple[Column, Sequence[float]]]:
    """Return ``(rate, totals)`` for each step size towards the least-squares fit. Rates at a bound stay fixed."""
    is_free = (col("rate") > 0) & (col("rate") < config.max_rate)
    domain_ids = list(targets)
    posteriors = df.filter(is_free).select(
        "*", posexplode(array(*[f"p{k}" for k in domain_ids])).alias("place", "share")
    )
    jacobian = np.zeros((len(masses), len(domain_ids)))
    for pos, *sums in (
        posteriors.groupBy("place")
        .agg(*_expected_token_totals(len(masses), col("share")))
        .collect()
    ):
        jacobian[:, pos] = sums
    scale = np.sqrt(masses)[domain_ids]
    residuals = np.array([targets[k] - totals[k] for k in domain_ids])
    coefs = (
        np.linalg.lstsq(
            jacobian[domain_ids] / np.outer(scale, scale),
            residuals / scale,
            rcond=1e-12,
        )[0]
        / scale
    )
    direction = when(
        is_free,
        sum(
            col(f"p{k}") * coef
            for k, coef in zip(domain_ids, coefs.tolist(), strict=True)
        ),
    )
    rates = [
        _clip_rate(col("rate") + step_size * direction.otherwise(0.0), config)
        for step_size in _LINE_SEARCH_STEPS
    ]
    return list(
        zip(
            rates,
            df.agg(
                *[array(*_expected_token_totals(len(masses), rate)) for rate in rates]
            ).first(),
            strict=True,
        )
    )


def _clip_rate(rate: Column, config: MixConfig) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(config.max_rate)))
