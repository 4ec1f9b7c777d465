"""MinHash LSH banding and exact Jaccard similarity over the word n-grams of a batch of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.words import Lists, extend_hashes, hash_words, split_words

# Process shared n-grams in batches of this size to bound the intermediate matrices.
_NGRAMS_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands * rows`` MinHash values. Texts that match on an entire band become candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs with similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with the given Jaccard similarity match in at least one band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def buckets(self, ngrams: Lists) -> Lists:
        """Return one hash per band for each text, or an empty list for a text without n-grams."""
        has_ngrams = ngrams.sizes > 0
        starts = ngrams.offsets[:-1][has_ngrams]
        ngram_hashes = ngrams.values.astype(np.uint32)
        # Multiplying by an odd number permutes the 32-bit integers.
        permutations = (
            np.random.default_rng(0).integers(
                1 << 32, size=(self.bands, self.rows), dtype=np.uint32
            )
            | 1
        )
        band_hashes = np.tile(
            np.arange(self.bands, dtype=np.uint64) << np.uint64(32), (len(starts), 1)
        )
        for (band, _), multiplier in np.ndenumerate(permutations):
            band_hashes[:, band] = extend_hashes(
                band_hashes[:, band],
                np.minimum.reduceat(ngram_hashes * multiplier, starts),
            )
        return Lists.of_sizes(
            band_hashes.ravel().view(np.int64), has_ngrams * self.bands
        )


def word_ngrams(texts: pa.Array, ngram_size: int) -> Lists:
    """Return 64-bit hashes of each text's word n-grams. A non-empty text under ``ngram_size`` words is one n-gram."""
    vocabulary, words = split_words(texts)
    word_hashes = hash_words(vocabulary)[words.values]
    ngram_counts = np.maximum(words.sizes - ngram_size + 1, words.sizes > 0)
    starts = Lists.cut(np.arange(len(word_hashes)), words.offsets[:-1], ngram_counts)
    word_counts = np.repeat(words.sizes, ngram_counts)
    hashes = np.zeros(len(word_counts), np.uint64)
    for offset in range(ngram_size):
        hashes = extend_hashes(
            hashes,
            word_hashes.take(starts.values + offset, mode="clip")
            * (offset < word_counts),
        )
    return Lists(hashes, starts.offsets)


def jaccard_matrix(ngrams: Lists, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the n-gram sets indexed by ``left`` and ``right``."""
    order = np.argsort(ngrams.values, kind="stable")
    sorted_ngrams = ngrams.values[order]
    text_indices = ngrams.owners[order]
    is_group_start = np.concatenate([[True], sorted_ngrams[1:] != sorted_ngrams[:-1]])
    is_distinct = is_group_start | (np.diff(text_indices, prepend=-1) != 0)
    is_group_start = is_group_start[is_distinct]
    text_indices = text_indices[is_distinct]
    set_sizes = np.bincount(text_indices, minlength=len(ngrams))

    # Skip n-grams that occur in only one text, since they add nothing to the overlap between texts.
    is_shared = ~(is_group_start & np.append(is_group_start[1:], True))
    column_indices = np.cumsum(is_group_start[is_shared]) - 1
    text_indices = text_indices[is_shared]
    overlaps = np.zeros((len(left), len(right)))
    for batch_start in range(
        0, column_indices.max(initial=-1) + 1, _NGRAMS_PER_PRODUCT
    ):
        batch_slice = slice(
            *np.searchsorted(
                column_indices, [batch_start, batch_start + _NGRAMS_PER_PRODUCT]
            )
        )
        incidence_matrix = np.zeros((len(ngrams), _NGRAMS_PER_PRODUCT), np.float32)
        incidence_matrix[
            text_indices[batch_slice], column_indices[batch_slice] - batch_start
        ] = 1
        overlaps += incidence_matrix[left] @ incidence_matrix[right].T
    return overlaps / (set_sizes[left, None] + set_sizes[right] - overlaps)
