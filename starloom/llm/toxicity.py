"""Multi-label toxicity classification with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier uses a text's word features and the predicted probabilities of all preceding categories.
Training uses out-of-fold probabilities to avoid target leakage, which would make a classifier rely
on its predecessors more than their accuracy on unseen text justifies.

Inference is a single pass over whole texts and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, pmod, xxhash64

from starloom.llm.corpus import repartition_if_small
from starloom.llm.linear import SparseRows, fit_logistic, sigmoid
from starloom.llm.sampling import SampleSize, sample_examples
from starloom.llm.words import Lists, hash_words, split_words, text_slices

SAMPLE = SampleSize(documents=12_000, characters=36_000_000)
NUM_BUCKETS = 1 << 21
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's coefficients: ``of_words`` for words, ``of_earlier`` for the intercept and preceding categories."""

    category: str
    of_words: np.ndarray
    of_earlier: np.ndarray


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample: SampleSize = SAMPLE,
    num_folds: int = 3,
) -> list[CategoryClassifier]:
    """Fit one classifier per category, in the given order, on a sample no larger than ``sample``.

    ``labels`` has ``doc_id`` and one 0/1 column per category. The sample is stratified equally across
    label combinations and weighted to restore their true proportions. A null label excludes the row
    from that classifier only. A category with no positive examples has probability 0 for every text.
    """
    if num_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds.")
    label_array = array(
        *[coalesce(labels[name].cast("int"), lit(-1)) for name in categories]
    )
    examples = sample_examples(
        docs, labels.select("doc_id", label_array.alias("label")), sample
    )

    @arrow_udf("array<int>")
    def hash_tokens(texts: pa.Array) -> pa.Array:
        buckets = Lists.stack(
            [_word_buckets(texts[part]) for part in text_slices(texts)]
        )
        return pa.ListArray.from_arrays(
            buckets.offsets.astype(np.int32), buckets.values
        )

    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    fold_col = pmod(xxhash64("text"), lit(num_folds)).alias("fold")
    table = examples.select(
        "label", "draw", "weight", fold_col, hash_tokens("text").alias("words")
    ).toArrow()
    table = table.sort_by("draw")
    label_matrix = (
        pc.list_flatten(table["label"]).to_numpy().reshape(-1, len(categories))
    )
    fold_ids = table["fold"].to_numpy()
    weights = table["weight"].to_numpy()
    weights = weights * len(weights) / max(weights.sum(), 1)
    words = Lists.of_sizes(
        pc.list_flatten(table["words"]).to_numpy(),
        pc.list_value_length(table["words"]).to_numpy(),
    )
    return _fit_classifiers(
        categories, _build_features(words), label_matrix, weights, fold_ids
    )


def score_toxicity(
    docs: DataFrame, chain: Sequence[CategoryClassifier], threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``<category>_probability`` column and a boolean ``<category>`` column per classifier.

    Only ``text`` is read. Probabilities above ``threshold`` are flagged. Null or blank texts have probability 0.
    """

    @arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [_predict(chain, texts[part]) for part in text_slices(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1, dtype=np.int32) * len(chain), scores.ravel()
        )

    # Temporarily store the probability array in the first output column to avoid reserving another name.
    temp_col = f"{chain[0].category}_probability"
    probabilities = {model.category: col(temp_col)[i] for i, model in enumerate(chain)}
    scored = repartition_if_small(docs).withColumn(
        temp_col, predict.asNondeterministic()("text")
    )
    return scored.withColumns(
        {
            f"{category}_probability": probability
            for category, probability in probabilities.items()
        }
        | {
            category: probability > threshold
            for category, probability in probabilities.items()
        }
    )


def _fit_classifiers(
    categories: Sequence[str],
    features: SparseRows,
    label_matrix: np.ndarray,
    weights: np.ndarray,
    fold_ids: np.ndarray,
) -> list[CategoryClassifier]:
    """Fit the classifier chain on ``label_matrix``, whose values are 1, 0 or -1 (missing)."""
    active_buckets, features = features.compact()
    dense, chain = np.ones((len(weights), 1)), []
    for category, y in zip(categories, label_matrix.T, strict=True):
        masked_weights = weights * (y >= 0)
        word_coefs = np.zeros(NUM_BUCKETS, np.float32)
        word_coefs[active_buckets], dense_coefs = _fit_classifier(
            features, dense, y > 0, masked_weights
        )
        chain.append(CategoryClassifier(category, word_coefs, dense_coefs))
        if len(chain) < len(categories):
            dense = np.column_stack(
                [
                    dense,
                    _predict_out_of_fold(
                        features, dense, y > 0, masked_weights, fold_ids
                    ),
                ]
            )
    return chain


def _fit_classifier(
    features: SparseRows,
    dense: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    if not weights[is_positive].any():
        return np.zeros(features.width), np.concatenate(
            [[-np.inf], np.zeros(dense.shape[1] - 1)]
        )
    # Only a few words in a text signal toxicity, so favour sparse word coefficients.
    return fit_logistic(features, dense, is_positive, weights, _L2_PENALTY, power=2)


def _predict_out_of_fold(
    features: SparseRows,
    dense: np.ndarray,
    is_positive: np.ndarray,
    weights: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Return each row's probability under a model fitted on the other folds."""
    probabilities = np.zeros(len(fold_ids))
    for holdout_mask in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        word_coefs, dense_coefs = _fit_classifier(
            features, dense, is_positive, weights * ~holdout_mask
        )
        probabilities[holdout_mask] = sigmoid(
            features.dot(word_coefs) + dense @ dense_coefs
        )[holdout_mask]
    return probabilities


def _predict(chain: Sequence[CategoryClassifier], texts: pa.Array) -> np.ndarray:
    words = _word_buckets(texts)
    features = _build_features(words)
    dense = np.ones((len(texts), 1))
    for model in chain:
        dense = np.column_stack(
            [dense, sigmoid(features.dot(model.of_words) + dense @ model.of_earlier)]
        )
    return (dense[:, 1:] * (words.sizes > 0)[:, None]).round(9)


def _word_buckets(texts: pa.Array) -> Lists:
    """Return the distinct hash buckets of each text's words and punctuation sequences."""
    vocabulary, word_ids = split_words(texts)
    tokens, token_ids = split_words(
        pc.replace_substring_regex(vocabulary, r"([^\pL\pM\pN]+)", r" \1 ")
    )
    buckets = word_ids.expand(
        token_ids.look_up((hash_words(tokens) % NUM_BUCKETS).astype(np.int64))
    )
    flat_indices = np.sort(buckets.owners * NUM_BUCKETS + buckets.values)
    text_ids, bucket_ids = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], NUM_BUCKETS
    )
    return Lists.of_sizes(
        bucket_ids.astype(np.int32), np.bincount(text_ids, minlength=len(texts))
    )


def _build_features(words: Lists) -> SparseRows:
    """Build word-presence features. Length normalization is weak so that long texts do not dilute toxic words."""
    scale = (np.maximum(words.sizes, 1) ** -0.25).astype(np.float32)
    return SparseRows(words, np.repeat(scale, words.sizes), NUM_BUCKETS)
