"""Tests for word arrays, bounded sampling and logistic regression."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import words
from starloom.llm.linear import SparseRows, fit_logistic, sigmoid
from starloom.llm.sampling import SampleSize, sample_examples
from starloom.llm.words import Lists, split_words, text_slices
from tests.compare import assert_same_rows, collect_rows


def as_lists(lists: Lists) -> list[list]:
    return [part.tolist() for part in np.split(lists.values, lists.offsets[1:])][:-1]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text("ab \n\u00a0🙂", max_size=12), max_size=6))
def test_split_words_matches_str_split(texts):
    vocabulary, word_ids = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    decoded = word_ids.look_up(vocabulary.to_numpy(zero_copy_only=False))
    assert as_lists(decoded) == [(text or "").split() for text in texts]


def test_expand_and_sums_handle_empty_lists():
    table = Lists.of_sizes(np.array([7, 8, 9]), np.array([2, 0, 1]))
    expanded = Lists.of_sizes(np.array([2, 0, 1]), np.array([0, 2, 1, 0])).expand(table)
    assert as_lists(expanded) == [[], [9, 7, 8], [], []]
    assert expanded.sums().tolist() == [0, 24, 0, 0]


def test_slices_cover_each_text_once_without_splitting_it(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["aaaa", None, "b" * 35, "", "cccccc", "dddddd"]
    batches = [texts[batch_slice] for batch_slice in text_slices(pa.array(texts))]
    assert sum(batches, []) == texts and len(batches) > 2


def test_logistic_regression_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    group = rng.integers(3, size=30_000)
    features = SparseRows(
        Lists.of_sizes(group, np.ones(len(group), int)),
        np.ones(len(group), np.float32),
        3,
    )
    labels = rng.random(len(group)) < np.array([0.1, 0.6, 0.9])[group]
    coefficients, (intercept,) = fit_logistic(
        features, np.ones((len(group), 1)), labels, np.ones(len(group)), 0.01
    )
    assert sigmoid(coefficients + intercept) == pytest.approx([0.1, 0.6, 0.9], abs=0.02)


@pytest.mark.parametrize(
    ("size", "common"), [(SampleSize(100, 10**6), 50), (SampleSize(100, 200), 10)]
)
def test_sample_is_bounded_deterministic_and_keeps_rare_labels(spark, size, common):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", "id < 3 AS label"
    )
    sample = collect_rows(sample_examples(docs, docs, size))
    assert Counter(label for label, *_ in sample) == {True: 3, False: common}
    assert sum(weight for *_, weight in sample) == pytest.approx(5_000)
    assert_same_rows(
        sample_examples(docs.repartition(3), docs.repartition(5), size), sample
    )


def test_rejects_too_many_distinct_labels(spark):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "'text' AS text", "id AS label"
    )
    with pytest.raises(ValueError, match="at most 1000 labels"):
        sample_examples(docs, docs, SampleSize(100, 100))
