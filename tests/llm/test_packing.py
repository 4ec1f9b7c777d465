"""Tests for sequence packing: bin packing optimality, tokenizer parity and text round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import tokenizing
from starloom.llm.bin_completion import (
    RemainingItems,
    best_fit_decreasing,
    complete_bins,
    generate_completions,
    waste_lower_bound,
)
from starloom.llm.jobs import packed_pieces
from starloom.llm.packing import DEFAULT_TOKENIZER, SequencePacker, assemble_sequences
from tests import datasets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_chunks(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2]
    bounds = pairwise([0, *sorted(range(len(ids), 0, -capacity))])
    return [
        (doc_id, n, a, b - a, np.array(ids[a:b], "<u4").tobytes())
        for n, (a, b) in enumerate(bounds)
    ]


def sequence_lengths(chunks_df) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, *span in sorted(
        collect_rows(chunks_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append(span)
    for spans in sequences.values():
        assert [offset for offset, _ in spans] == [
            0,
            *accumulate(length for _, length in spans),
        ][:-1]
    return [sum(spans[-1]) for spans in sequences.values()]


@cache
def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    if not items:
        return 0
    other_indices = range(1, len(items))
    subsets = (
        subset
        for count in range(len(items))
        for subset in combinations(other_indices, count)
    )
    return 1 + min(
        fewest_bins(tuple(items[i] for i in other_indices if i not in subset), capacity)
        for subset in subsets
        if items[0] + sum(items[i] for i in subset) <= capacity
    )


def assert_optimal(items: list[int], capacity: int) -> int:
    bins = complete_bins(items, capacity, 10**6)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(items)
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert len(bins) == fewest_bins(tuple(sorted(items, reverse=True)), capacity)
    assert (
        sum(items) + waste_lower_bound(RemainingItems(items), capacity)
        <= len(bins) * capacity
    )
    return len(bins)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 21), max_size=9))
def test_small_cases_are_packed_optimally(items):
    assert_optimal(items, 21)


def test_bin_completion_beats_best_fit_when_possible():
    rng, bins_saved = random.Random(0), 0
    for _ in range(400):
        items = [rng.randint(12, 55) for _ in range(11)]
        bins_saved += len(best_fit_decreasing(items, 100)) - assert_optimal(items, 100)
    assert bins_saved >= 10


def test_zero_step_budget_returns_initial_solution():
    items = [5, 4, 4, 3, 2, 2]
    assert [len(complete_bins(items, 10, max_steps)) for max_steps in (0, 100)] == [
        3,
        2,
    ]


def test_generates_only_undominated_completions():
    completions = [
        completion
        for completion in generate_completions(RemainingItems([6, 5, 3, 2, 2]), 10)
        if completion is not None
    ]
    assert completions == [(5, 3, 2), (6, 2, 2), (6, 3)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    fragments = [*"ab Z 19 ' 's 'll . ,! é 🙂 山 <|endoftext|> <| _".split()]
    fragments += [*"    \n\n\t\r\x1c\x00\x85\xa0\u2003\u3000\u180e"]
    encoder = tokenizing.WordCachingEncoder(tokenizer(name).to_str())
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1_000)
        ]
        actual = encoder.encode(
            pa.array(["cut off", *texts, None], pa.large_string())[1:]
        )
        expected = [
            encoding.ids
            for encoding in tokenizer(name).encode_batch(
                [*texts, ""], add_special_tokens=False
            )
        ]
        assert [
            actual.values[start:end].tolist() for start, end in pairwise(actual.offsets)
        ] == expected


@pytest.mark.usefixtures("cluster_plans")
def test_texts_round_trip_through_packed_sequences(spark):
    texts = {n: prose(n, n % 50, "cc") for n in range(400)} | {
        400 + n: " a" * n for n in (62, 63, 64, 127, 128)
    }
    chunks_df = SequencePacker(capacity=64, group_size=100).pack(
        documents(spark, texts.items())
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in collect_rows(assemble_sequences(chunks_df))
    }
    restored = defaultdict(list)
    for doc_id, _, start, length, _, sequence_id, offset in sorted(
        collect_rows(chunks_df)
    ):
        assert start == len(restored[doc_id]) and (length == 64 or start == 0)
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert {
        doc_id: tokenizer().decode(ids[:-1]) for doc_id, ids in restored.items()
    } == texts
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) == 64 and len(lengths) <= 1.03 * sum(lengths) / 64


def test_handles_edge_case_rows(spark):
    chunks_df = SequencePacker().pack(make_edge_case_documents(spark))
    expected = [
        chunk
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for chunk in reference_chunks(doc_id, text, 1024)
    ]
    assert Counter(collect_rows(chunks_df.drop("sequence_id", "offset"))) == Counter(
        expected
    )
    assert max(sequence_lengths(chunks_df)) == 1024
    assert SequencePacker().pack(documents(spark, [])).isEmpty()


def test_sample_data_uses_no_more_sequences_than_best_fit(spark, sample_dir):
    docs = datasets.read(sample_dir, "documents")
    chunks_df = packed_pieces(spark, sample_dir)
    expected = [
        chunk
        for doc in docs
        for chunk in reference_chunks(doc["doc_id"], doc["text"], 1024)
    ]
    assert_same_rows(
        chunks_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) <= 1024 and len(lengths) <= len(
        best_fit_decreasing([chunk[3] for chunk in expected], 1024)
    )
