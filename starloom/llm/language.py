"""Language identification by error-correcting output codes.

Every language has a codeword, and every bit of the code has a linear classifier over character
n-grams. A text gets the language whose codeword is nearest to the predicted bits, so a wrong bit
is outvoted by the others (Dietterich and Bakiri, 1995). Nearness is measured by loss-weighted
decoding (Escalera, Pujol and Radeva, 2008): the loss of each bit, weighted by how reliable that
bit proved for that language.

Prediction is a single pass over whole texts, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starloom.llm.corpus import repartition_if_small
from starloom.llm.linear import SparseProduct, SparseRows, fit_logistic
from starloom.llm.sampling import SampleSize, sample_examples
from starloom.llm.words import Lists, extend_hashes, split_words, text_slices

UNDETERMINED = "und"
SAMPLE = SampleSize(documents=6_000, characters=8_000_000)
MAX_NGRAM_LENGTH = 4
NUM_BUCKETS = 1 << 17

# Classifiers learn from short runs of words, since short texts are the hard ones.
_MAX_SNIPPET_WORDS = 8
# A language with little text is cut up several times, to get about this many snippets, or its part of that many in all.
_ENOUGH_PER_LANGUAGE = 2_000
_ENOUGH_IN_ALL = 60_000
# A longer text counts as this many n-grams, so that a mix of two languages stays ambiguous at any length.
_EVIDENCE_CAP = 400
_L2_PENALTY = 0.3
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}


@dataclass(frozen=True)
class LanguageModel:
    """``code`` (of +1 and -1) and ``reliability`` have a row per language; the other arrays have one per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    coefficients: np.ndarray
    intercepts: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed confidence in each bit."""
        vocabulary, words = split_words(texts)
        ngrams = _ngram_buckets(vocabulary)
        totals = np.zeros((len(texts), len(self.intercepts)))
        for bit, coefficients in enumerate(self.coefficients):
            totals[:, bit] = words.look_up(ngrams.look_up(coefficients).sums()).sums()
        return (
            totals * _ngram_weights(words.look_up(ngrams.sizes).sums())[:, None]
            + self.intercepts
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's probability of each language, which is greatest for the nearest codeword."""
        distances = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits, so twice the gap in distance is their log odds.
        odds = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return odds / odds.sum(axis=1, keepdims=True)


def generate_codewords(languages: int) -> np.ndarray:
    """Return a row of +1 and -1 per language: every split of a few languages, or well-separated random splits."""
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return (splits >> np.arange(languages)[:, None] & 1) * 2 - 1
    random = np.random.default_rng(0)
    halves = np.tile(
        np.arange(languages)[:, None] % 2 * 2 - 1, math.ceil(10 * math.log2(languages))
    )
    trials = (random.permuted(halves, axis=0) for _ in range(50))
    return min(
        trials,
        key=lambda code: (code.astype(float) @ code.T)[
            np.triu_indices(languages, 1)
        ].max(),
    )


def fit_language_model(docs: DataFrame, sample: SampleSize = SAMPLE) -> LanguageModel:
    """Learn the languages of ``docs(doc_id, text, lang)`` from a sample of at most ``sample``.

    All the sampled text is cut into snippets. Seven in eight fit the classifiers, with equal weight for
    each language, and the rest measure how reliable each bit is.

    Rows with a null in one of those columns, or without a letter, take no part. With no row left,
    the model knows no language.
    """
    examples = sample_examples(
        docs, docs.select("doc_id", col("lang").alias("label")), sample
    ).toArrow()
    examples = examples.filter(_has_letter(examples["text"])).sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    languages, text_counts = np.unique(examples["label"].to_numpy(), return_counts=True)
    code = generate_codewords(len(languages))
    bits = code.shape[1]
    coefficients = np.zeros((bits, NUM_BUCKETS), np.float32)
    intercepts = np.zeros(bits)
    hits = np.ones(code.shape)
    if bits:
        language, words, ngrams = _split_into_snippets(
            examples["text"].combine_chunks(), text_counts
        )
        in_use, ngrams = ngrams.compact()
        snippets = SparseProduct(words, ngrams)
        constant = np.ones((len(language), 1))
        held_out = np.arange(len(language)) % 8 == 0
        weights = (
            ~held_out * len(language) / len(languages) / np.bincount(language)[language]
        )
        for bit, positive in enumerate(code[language].T > 0):
            fitted, (intercepts[bit],) = fit_logistic(
                snippets, constant, positive, weights, _L2_PENALTY
            )
            coefficients[bit, in_use] = fitted
            right = (snippets.dot(fitted) + intercepts[bit] > 0) == positive
            hits[:, bit] += np.bincount(language, right & held_out)
    return LanguageModel(
        tuple(languages),
        code,
        hits / hits.sum(axis=1, keepdims=True),
        coefficients,
        intercepts,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to each row, replacing any columns of those names.

    Only ``text`` is read. ``score`` is the probability of the chosen language, and ``ambiguous`` says
    that it leads the runner-up by less than ``min_lead``. A tie goes to the language that sorts first.
    A null text, a text without a letter and any text under a model without languages get ``und``,
    a score of 0 and no flag.
    """

    @arrow_udf(", ".join(f"{name} {kind}" for name, kind in _PREDICTION_FIELDS.items()))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict(model, texts[part], min_lead) for part in text_slices(texts)]
        )

    # A deterministic call would be repeated inside any filter on its result.
    predicted = repartition_if_small(docs).withColumn(
        "lang_pred", predict.asNondeterministic()("text")
    )
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in _PREDICTION_FIELDS}
    )


def _predict(model: LanguageModel, texts: pa.Array, min_lead: float) -> pa.StructArray:
    known = len(model.languages)
    decided = _has_letter(texts).to_numpy(zero_copy_only=False) & (known > 0)
    probabilities = np.zeros((len(texts), max(known, 2)))
    if decided.any():
        probabilities[decided, :known] = model.decode(
            model.margins(texts.filter(decided))
        )
    runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
    names = pa.array([*model.languages, UNDETERMINED]).take(
        np.where(decided, probabilities.argmax(axis=1), known)
    )
    return pa.StructArray.from_arrays(
        [names, best.round(9), decided & (best - runner_up < min_lead)],
        [*_PREDICTION_FIELDS],
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _ngram_buckets(words: pa.Array) -> Lists:
    """Return the buckets of each word's n-grams. Only letters count, and a space marks both ends."""
    letters = pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )
    padded = [word and f" {word} " for word in letters.to_numpy(zero_copy_only=False)]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    characters = Lists.of_sizes(points, np.fromiter(map(len, padded), np.int64))
    room = np.repeat(characters.offsets[1:], characters.sizes) - np.arange(len(points))

    hashes = np.zeros(len(points), np.uint64)
    buckets = np.empty((len(points), MAX_NGRAM_LENGTH), np.intp)
    for extra in range(MAX_NGRAM_LENGTH):
        hashes = extend_hashes(hashes, np.roll(points, -extra))
        buckets[:, extra] = hashes & np.uint64(NUM_BUCKETS - 1)
    counts = Lists(np.minimum(room, MAX_NGRAM_LENGTH), characters.offsets).sums()
    return Lists.of_sizes(buckets[np.arange(MAX_NGRAM_LENGTH) < room[:, None]], counts)


def _ngram_weights(counts: np.ndarray) -> np.ndarray:
    """The weight of one n-gram in texts of that many, under which evidence grows with the root of the length."""
    return np.sqrt(np.minimum(counts, _EVIDENCE_CAP)) / np.maximum(counts, 1)


def _split_into_snippets(
    texts: pa.Array, text_counts: np.ndarray
) -> tuple[np.ndarray, SparseRows, SparseRows]:
    """Cut texts, sorted by language, into runs of words. Returns their languages and words, and each word's n-grams."""
    random = np.random.default_rng(0)
    vocabulary, words = split_words(texts)
    language = np.repeat(np.arange(len(text_counts)), text_counts)
    enough_words = (
        min(_ENOUGH_PER_LANGUAGE, _ENOUGH_IN_ALL // len(text_counts))
        * (_MAX_SNIPPET_WORDS + 1)
        / 2
    )
    passes = np.ceil(enough_words / np.bincount(language, words.sizes)).astype(np.intp)
    text = np.repeat(np.arange(len(words)), passes[language])
    words = Lists.cut(words.values, words.offsets[text], words.sizes[text])

    cuts = np.cumsum(random.integers(1, _MAX_SNIPPET_WORDS + 1, len(words.values)))
    snippets = Lists(
        words.values, np.union1d(words.offsets, cuts[cuts < len(words.values)])
    )
    ngrams = _ngram_buckets(vocabulary)
    values = np.repeat(
        _ngram_weights(snippets.look_up(ngrams.sizes).sums()).astype(np.float32),
        snippets.sizes,
    )
    return (
        language[text][words.owners[snippets.offsets[:-1]]],
        SparseRows(snippets, values, len(vocabulary)),
        SparseRows(ngrams, np.float32(1), NUM_BUCKETS),
    )
