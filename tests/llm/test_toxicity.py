"""Tests for the toxicity classifier chain: held-out accuracy and label dependencies. The insults are made up."""

import random

import numpy as np
import pytest

from starloom.llm.jobs import toxicity_scores
from starloom.llm.sampling import SampleSize
from starloom.llm.toxicity import fit_classifier_chain, score_toxicity
from tests.compare import collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_dataframe,
    make_edge_case_documents,
    prose,
)

INSULTS = ["grobnik", "flarg", "zonkhead"]
THREATS = ["smush", "vaporate"]
LABEL_SCHEMA = "doc_id bigint, insult int, threat int"


def make_comments(doc_ids: range) -> list[tuple]:
    def make_comment(doc_id: int) -> tuple:
        rng = random.Random(-doc_id)
        is_insult = rng.random() < 0.2
        is_threat = is_insult and rng.random() < 0.5
        parts = [
            prose(doc_id, rng.randint(5, 200)),
            f"{rng.choice(INSULTS) if is_insult else prose(-doc_id, 1)}!".upper(),
        ]
        return (
            doc_id,
            ",".join(parts + [rng.choice(THREATS)] * is_threat),
            int(is_insult),
            int(is_threat),
        )

    return [make_comment(doc_id) for doc_id in doc_ids]


def fit(spark, rows, **options):
    docs_df = documents(spark, [row[:2] for row in rows])
    return fit_classifier_chain(
        docs_df,
        make_dataframe(spark, [(row[0], *row[2:]) for row in rows], LABEL_SCHEMA),
        ["insult", "threat"],
        **options,
    )


@pytest.fixture(scope="module")
def chain(spark):
    partly_labelled = [
        (*row[:3], None if row[0] % 5 == 0 else row[3])
        for row in make_comments(range(1, 2_000))
    ]
    return fit(spark, partly_labelled, sample=SampleSize(1_000, 10**7))


def test_detects_both_categories_in_held_out_comments(spark, chain):
    held_out = make_comments(range(5_000, 5_500))
    scored_df = score_toxicity(
        documents(spark, [row[:2] for row in held_out]), chain
    ).select("doc_id", "insult", "threat")
    assert (
        np.mean(
            [
                actual[1:] == row[2:]
                for actual, row in zip(
                    sorted(collect_rows(scored_df)), held_out, strict=True
                )
            ]
        )
        >= 0.99
    )


def test_later_classifier_uses_earlier_category_as_feature(chain):
    assert [len(classifier.of_earlier) for classifier in chain] == [1, 2]
    assert chain[1].of_earlier[1] > 0


def test_classifier_does_not_rely_on_overfitted_predecessor(spark):
    # Both labels share one random value, and a unique token per row lets the first classifier memorise it.
    rng = random.Random(1)
    rows = [(n, f"common only{n}", *[rng.randint(0, 1)] * 2) for n in range(600)]
    assert abs(fit(spark, rows)[1].of_earlier[1]) < 2


def test_detects_insult_at_end_of_long_text(spark, chain):
    clean_text = prose(0, 50_000)
    scored_df = score_toxicity(
        documents(spark, [(1, clean_text), (2, f"{clean_text} grobnik flarg")]), chain
    )
    assert sorted(collect_rows(scored_df.select("doc_id", "insult"))) == [
        (1, False),
        (2, True),
    ]


def test_handles_edge_case_rows(spark, chain):
    docs_df = make_edge_case_documents(spark)
    label_rows = [
        (None, 1, 1),
        (1, 1, 0),
        (2, 0, None),
        (6, 1, 0),
        (6, 0, 0),
        (7, 1, 1),
        (9, 0, 0),
    ]
    labels_df = make_dataframe(spark, label_rows, LABEL_SCHEMA)
    for model in (
        chain,
        fit_classifier_chain(docs_df, labels_df, ["insult", "threat"]),
    ):
        rows = collect_rows(
            score_toxicity(docs_df, model).select(
                "text", "insult_probability", "threat_probability"
            )
        )
        assert len(rows) == len(EDGE_CASE_ROWS)
        assert all(
            0 <= p <= bool((text or "").strip())
            for text, *probabilities in rows
            for p in probabilities
        )


def test_flags_nothing_without_training_labels(spark):
    untrained_chain = fit(spark, [])
    scored_df = score_toxicity(documents(spark, [(1, "grobnik")]), untrained_chain)
    assert collect_rows(scored_df.select("insult", "threat_probability")) == [
        (False, 0.0)
    ]
    assert score_toxicity(documents(spark, []), untrained_chain).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    labels_df.filter("doc_id % 4 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/sf0.1/documents.parquet")
    held_out_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    y_pred, y_true = np.array(
        collect_rows(
            toxicity_scores(spark, tmp_path).join(held_out_df, "doc_id")[
                "toxic", "truth"
            ]
        )
    ).T
    # Some sample documents are labelled toxic but contain none of the indicative words, which limits recall.
    assert y_pred[y_true].mean() >= 0.85 and y_pred[~y_true].mean() <= 0.005
