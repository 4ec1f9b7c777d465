"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import jaccard_join
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.jobs import near_duplicate_classes
from starloom.llm.minhash import Banding, jaccard_matrix, word_ngrams
from tests import datasets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import documents, make_edge_case_documents, prose


def ngrams(text: str | None) -> set:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_similar_pairs(rows) -> list[tuple]:
    ngram_sets = sorted((doc_id, ngrams(text)) for doc_id, text in rows)
    overlaps = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(ngram_sets, 2)
    )
    return [
        (a, b, shared / (total - shared))
        for a, b, shared, total in overlaps
        if shared and 5 * shared >= 4 * (total - shared)
    ]


def brute_force_clusters(rows) -> list[tuple]:
    edges = brute_force_similar_pairs(rows)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b, _ in edges:
        if b not in clusters[a]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    degree = Counter(node for edge in edges for node in edge[:2])
    return [
        (doc_id, min(cluster), degree[doc_id], len(cluster))
        for doc_id, cluster in clusters.items()
    ]


def make_duplicate_corpus() -> list[tuple]:
    """Build a corpus: one third exact duplicates, many near duplicates, a chain, a shared passage and a pair at 0.8."""
    rng = random.Random(3)

    def mutate(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
        return " ".join(words)

    chain = [prose("chain", 200)]
    while len(chain) < 25:
        chain.append(mutate(chain[-1], 3))
    numbered_words = [f"w{number}" for number in range(15)]
    texts = (
        [prose("hot")] * 150
        + [mutate(prose("near", 150), rng.randint(1, 3)) for _ in range(160)]
        + chain
    )
    texts += [
        f"{prose('passage', 60)} {prose(n, rng.randint(3, 40))}" for n in range(80)
    ]
    texts += [" ".join(numbered_words[:length]) for length in (11, 12, 14)]
    texts += ["Two words", "two\n WORDS ", "words two", "two words more", "", None]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (1.0, 0.9)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theory():
    words = [[f"{pair}w{number}" for number in range(104)] for pair in range(1_000)]
    texts = pa.array(
        [" ".join(pair_words[:length]) for pair_words in words for length in (84, 104)]
    )
    assert (
        jaccard_matrix(word_ngrams(texts[:2], 5), np.array([0]), np.array([1])) == 0.8
    )
    buckets = Banding(31, 6).buckets(word_ngrams(texts, 5)).values.reshape(-1, 2, 31)
    collisions = (buckets[:, 0] == buckets[:, 1]).sum(axis=1)
    probability = 0.8**6
    assert collisions.mean() == pytest.approx(31 * probability, rel=0.04)
    assert collisions.var() == pytest.approx(
        31 * probability * (1 - probability), rel=0.15
    )


@pytest.mark.usefixtures("cluster_plans")
def test_clusters_and_degrees_are_exact_when_groups_span_many_blocks(spark):
    assert_same_rows(
        JaccardJoin(block_texts=16).classes(documents(spark, make_duplicate_corpus())),
        brute_force_clusters(make_duplicate_corpus()),
    )


def test_keeps_one_document_per_cluster_when_groups_span_many_blocks(spark):
    deduplicated_df = JaccardJoin(block_texts=16).deduplicate(
        documents(spark, make_duplicate_corpus())
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        list(
            {
                (cluster_id,)
                for _, cluster_id, *_ in brute_force_clusters(make_duplicate_corpus())
            }
        ),
    )


@pytest.fixture
def visit_counts(monkeypatch):
    """Record the number of text-to-block assignments for each join that the test runs."""
    counts, original_visits = [], jaccard_join._visits

    def count_visits(assigned_df):
        visits_df = original_visits(assigned_df)
        counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard_join, "_visits", count_visits)
    return counts


def test_large_near_duplicate_group_is_counted_with_linear_work(spark, visit_counts):
    # Only the last text is too dissimilar to be in the core, although it matches every other text.
    rows = [(n, f"{prose('form', 100)} number{n}") for n in range(3_000)]
    rows += [(3_000, rows[0][1]), (3_001, f"{prose('form', 100)} {prose('tail', 20)}")]
    clusters_df = JaccardJoin(block_texts=50).classes(documents(spark, rows))
    assert_same_rows(clusters_df, [(doc_id, 0, 3_001, 3_002) for doc_id, _ in rows])
    assert len(rows) < visit_counts[0] < 1.1 * len(rows)


def test_near_threshold_group_is_deduplicated_without_pairwise_comparison(
    spark, visit_counts
):
    # Each text omits the start or end of the template, so the two halves of the group have a similarity of 0.83.
    words = prose("form", 140).split()
    rows = [
        (n, " ".join([*(words[11:] if n % 2 else words[:-11]), f"number{n}"]))
        for n in range(1_000)
    ]
    assert collect_rows(
        JaccardJoin(block_texts=50).deduplicate(documents(spark, rows)).select("doc_id")
    ) == [(0,)]
    assert visit_counts == [0]


def test_texts_sharing_only_boilerplate_are_separated_with_linear_work(
    spark, visit_counts
):
    # The boilerplate puts about 370 texts in one bucket per band. The first 20 also have a true near duplicate.
    rows = [(n, f"{prose('disclaimer', 100)} {prose(n, 40)}") for n in range(3_000)]
    rows += [(3_000 + n, f"{text} postscript") for n, text in rows[:20]]
    clusters_df = JaccardJoin(block_texts=20).classes(documents(spark, rows))
    assert_same_rows(
        clusters_df,
        [(n, n % 3_000, 1, 2) if n % 3_000 < 20 else (n, n, 0, 1) for n, _ in rows],
    )
    # Pairwise comparison would replicate each text to nearly all 150 blocks.
    assert visit_counts[0] < 15 * len(rows)


def test_pairs_and_membership_cover_every_edge(spark):
    pairs_df, membership_df = JaccardJoin(block_texts=50).pairs(
        documents(spark, make_duplicate_corpus())
    )
    text_id_by_doc = dict(collect_rows(membership_df))
    edges = {
        (*sorted((text_id_by_doc[a], text_id_by_doc[b])), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(make_duplicate_corpus())
    }
    assert_same_rows(pairs_df, [edge for edge in edges if edge[0] != edge[1]])
    assert len(text_id_by_doc) == len(make_duplicate_corpus()) and any(
        jaccard == 0.8 for *_, jaccard in edges
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    singletons = [
        (doc_id, doc_id, 0, 1)
        for doc_id in (1, 2, 3, 4, 5, 7, 7, None, None, 9, -(2**63))
    ]
    assert_same_rows(JaccardJoin().classes(docs), singletons + [(6, 6, 1, 2)] * 2)
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df, collect_rows(docs.distinct()))


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in datasets.read(sample_dir, "documents")
    ]
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir), brute_force_clusters(rows)
    )
