"""Tests for data mixing, comparing expected and sampled token totals with their targets."""

from collections import Counter

import numpy as np
import pytest

from starloom.llm.jobs import TRAINING_MIX, mixing_rates
from starloom.llm.mixing import (
    MixConfig,
    sample_mix,
    fit_domain_model,
    fit_sampling_rates,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose

pytestmark = pytest.mark.usefixtures("no_python_tasks")

# Languages "aa" and "ee" share vocabulary, so their shortest texts are ambiguous between the two.
CORPUS = [
    (n, prose(n, 1 + n % 9, language), language)
    for n, language in enumerate(["aa"] * 900 + ["bb", "ee"] * 300)
]


def fit_model(docs):
    return fit_domain_model(docs, docs.selectExpr("doc_id", "lang AS domain"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(documents(spark, CORPUS))


def as_arrays(rates_df) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of each document's tokens per domain, sampling rate and copy count."""
    rows = rates_df.orderBy("doc_id").collect()
    tokens = [
        [row.tokens * posterior.probability for posterior in row.posteriors]
        for row in rows
    ]
    return (
        np.array(tokens),
        np.array([row.rate for row in rows]),
        np.array([row.copies for row in rows]),
    )


def test_token_totals_meet_targets_with_minimal_rate_adjustment(spark, model):
    config = MixConfig({"aa": 2}, size=0.5, tolerance=1e-6)
    tokens, rates, copies = as_arrays(
        fit_sampling_rates(documents(spark, CORPUS), model, config)
    )
    targets = tokens.sum() * 0.5 * np.array([0.5, 0.25, 0.25])
    posteriors = tokens / tokens.sum(axis=1, keepdims=True)
    assert (posteriors.max(axis=1) < 0.9).sum() > 10
    assert rates @ tokens == pytest.approx(targets, rel=1e-4)
    assert copies @ tokens == pytest.approx(targets, rel=0.15)
    optimal_rates = 0.5 + posteriors @ np.linalg.solve(
        tokens.T @ posteriors, targets - 0.5 * tokens.sum(axis=0)
    )
    assert rates == pytest.approx(optimal_rates, abs=1e-3)


def test_unreachable_targets_clip_rates_and_log_warning(spark, model, caplog):
    rates_df = fit_sampling_rates(
        documents(spark, CORPUS),
        model,
        MixConfig({"bb": 1}, other_weight=0, max_rate=2),
    )
    mean_rate_by_domain = dict(
        collect_rows(rates_df.filter("tokens > 4").groupBy("domain").avg("rate"))
    )
    assert mean_rate_by_domain == pytest.approx({"aa": 0, "bb": 2, "ee": 0}, abs=0.01)
    assert rates_df.filter("rate < 0 OR rate > 2").isEmpty()
    assert "out of reach" in caplog.text


def test_training_mix_upsamples_rare_domain_to_target(spark, model, caplog):
    docs = documents(
        spark,
        [
            (n, prose(n, 50, name), name)
            for n, name in enumerate(["aa"] * 198 + ["bb"] * 2)
        ],
    )
    tokens, rates, _ = as_arrays(fit_sampling_rates(docs, model, TRAINING_MIX))
    assert rates @ tokens == pytest.approx([5_000, 5_000, 0], abs=2)
    assert sample_mix(docs, model, TRAINING_MIX).filter(
        "lang = 'bb'"
    ).count() == pytest.approx(100, abs=2)
    assert "out of reach" not in caplog.text


def test_redistributes_weight_of_missing_domain(spark, model):
    docs = documents(
        spark, [(n, prose(n, 50, "aa" if n % 4 else "bb")) for n in range(100)]
    )
    tokens, rates, _ = as_arrays(fit_sampling_rates(docs, model, MixConfig({"ee": 5})))
    assert rates @ tokens == pytest.approx([2_500, 2_500, 0], abs=1)


@pytest.mark.usefixtures("cluster_plans")
def test_sampled_corpus_matches_per_document_copy_counts(spark, model):
    docs = documents(spark, CORPUS)
    copies = dict(
        collect_rows(
            fit_sampling_rates(docs, model, MixConfig()).select("doc_id", "copies")
        )
    )
    sampled_rows = collect_rows(sample_mix(docs.repartition(7), model, MixConfig()))
    assert Counter(row[:3] for row in sampled_rows) == +Counter(
        {row: copies[row[0]] for row in CORPUS}
    )
    assert {0, 1, 2} <= set(copies.values())


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_model(docs)
    rows = fit_sampling_rates(docs, model, MixConfig()).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert {
        (row.domain, row.rate, row.copies) for row in rows if row.doc_id in (1, 2, 3)
    } == {(None, 0, 0)}
    assert [row.tokens for row in rows if row.doc_id == 6] == [60, 60]
    sampled_df = sample_mix(docs, model, MixConfig())
    assert sampled_df.columns == docs.columns and sampled_df.count() == sum(
        row.copies for row in rows
    )


def test_handles_empty_corpus_or_no_labels(spark, model):
    assert fit_sampling_rates(documents(spark, []), model, MixConfig()).isEmpty()
    rates_df = fit_sampling_rates(
        documents(spark, [(1, "tari, mo")]),
        fit_model(documents(spark, [])),
        MixConfig(),
    )
    assert_same_rows(rates_df, [(1, 3, None, [], 1.0, 1)])


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"aa": -1})


def test_meets_training_mix_targets_on_sample_data(spark, sample_dir):
    tokens, rates, _ = as_arrays(mixing_rates(spark, sample_dir))
    assert rates @ tokens / tokens.sum() == pytest.approx(
        [0.16, 0.48, 0.16, 0.16, 0.04], abs=2e-4
    )
