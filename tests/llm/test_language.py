"""Tests for language identification: held-out accuracy, error correction and ambiguity."""

import random
from dataclasses import replace

import numpy as np
import pytest

from starloom.llm.jobs import language_id
from starloom.llm.language import (
    generate_codewords,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    make_edge_case_documents,
    prose,
)

LANGUAGES = sorted(SYLLABLES)


def make_labelled_docs(
    start_id: int, count: int, num_words: int, languages=tuple(LANGUAGES)
) -> list[tuple]:
    doc_labels = [
        (n, languages[n % len(languages)]) for n in range(start_id, start_id + count)
    ]
    return [(n, prose(n, num_words, language), language) for n, language in doc_labels]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, make_labelled_docs(0, 70, 80)))


def predict(spark, model, texts) -> list[tuple]:
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    return [
        row[1:]
        for row in sorted(
            collect_rows(
                predictions_df.select("doc_id", "lang_pred", "score", "ambiguous")
            )
        )
    ]


@pytest.mark.parametrize("languages", [2, 3, 5, 6, 40])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_identifies_short_unseen_texts(spark, model):
    unseen = make_labelled_docs(1_000, 700, 6)
    predictions = predict(spark, model, [text.upper() for _, text, _ in unseen])
    assert (
        np.mean(
            [
                prediction[0] == row[2]
                for prediction, row in zip(predictions, unseen, strict=True)
            ]
        )
        >= 0.99
    )


def test_decoding_corrects_flipped_bits(model):
    margins = 3.0 * model.code
    margins[:, :4] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(LANGUAGES)))


def test_decoding_downweights_unreliable_bits(model):
    binary_model = replace(model, code=np.array([[1, 1], [-1, -1]]))
    margins = np.array([[1.0, -2.0]])
    assert (
        replace(binary_model, reliability=np.full((2, 2), 0.5)).decode(margins).argmax()
        == 1
    )
    assert (
        replace(binary_model, reliability=np.array([[0.9, 0.1]] * 2))
        .decode(margins)
        .argmax()
        == 0
    )


def test_only_mixed_language_texts_are_flagged_ambiguous(spark, model):
    mixed_texts = [
        f"{prose(1, 1_000 - gg_words, 'bb')} {prose(2, gg_words, 'gg')}"
        for gg_words in range(0, 1_001, 5)
    ]
    predictions = predict(spark, model, mixed_texts)
    assert [(predictions[index][0], predictions[index][2]) for index in (0, -1)] == [
        ("bb", False),
        ("gg", False),
    ]
    flagged = [
        index
        for index, (_, score, ambiguous) in enumerate(predictions)
        if ambiguous and score < 0.6
    ]
    assert flagged and all(50 < index < 150 for index in flagged)


def test_prediction_uses_full_text(spark, model):
    assert (
        predict(spark, model, [f"{prose(1, 20_000, 'aa')} {prose(2, 90_000, 'cc')}"])[
            0
        ][0]
        == "cc"
    )


def test_training_uses_entire_sample(spark):
    # Each rare word is a unique character, inserted at one position in a single text.
    rare_words = [chr(0x4E00 + n) for n in range(200)]
    rows = []
    for n, text, language in make_labelled_docs(
        0, len(rare_words), 1_500, ("aa", "bb")
    ):
        words = text.split()
        words.insert(
            random.Random(n).randrange(len(words)), " ".join([rare_words[n]] * 16)
        )
        rows.append((n, " ".join(words), language))
    predictions = predict(spark, fit_language_model(documents(spark, rows)), rare_words)
    assert (
        np.mean(
            [
                prediction[0] == row[2]
                for prediction, row in zip(predictions, rows, strict=True)
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    for fitted_model in (model, fit_language_model(docs)):
        predictions_df = identify_languages(docs, fitted_model)
        rows = collect_rows(predictions_df.select("text", "lang_pred", "score", "key"))
        assert len(rows) == len(EDGE_CASE_ROWS) and len(predictions_df.columns) == len(
            set(predictions_df.columns)
        )
        for text, language, score, extra in rows:
            assert (
                (language == "und")
                == (score == 0)
                == (not any(map(str.isalpha, text or "")))
            )
            assert 0 <= score <= 1 and extra == "extra"


def test_handles_single_language_or_empty_training_set(spark):
    assert predict(
        spark, fit_language_model(documents(spark, [(1, "tari")])), ["x", "1"]
    ) == [
        ("aa", 1.0, False),
        ("und", 0.0, False),
    ]
    empty_model = fit_language_model(documents(spark, []))
    assert predict(spark, empty_model, ["tari"]) == [("und", 0.0, False)]
    assert predict(spark, empty_model, []) == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = documents(spark, make_labelled_docs(0, 60, 20, ("aa", "bb")))
    relabelled_df = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'zz', lang) AS lang"
    )
    for name, df in {"true": docs, "false": relabelled_df}.items():
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert_same_rows(
        language_id(spark, tmp_path / "false"),
        collect_rows(language_id(spark, tmp_path / "true")),
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        language_id(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
