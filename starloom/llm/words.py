"""Dictionary-encoded tokenization, so each word is processed once per batch rather than once per occurrence."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bounds task memory: intermediate arrays use tens of bytes per byte of input text.
SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Lists:
    """A ragged array of numbers. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Lists":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def cut(cls, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> "Lists":
        """Return the slices of ``values`` with the given ``starts`` and ``sizes``."""
        shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return cls.of_sizes(values[np.arange(len(shifts)) + shifts], sizes)

    @classmethod
    def stack(cls, parts: list["Lists"]) -> "Lists":
        values, sizes = zip(*[(part.values, part.sizes) for part in parts], strict=True)
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def look_up(self, table: np.ndarray) -> "Lists":
        """Replace each value ``v`` with ``table[v]``."""
        return Lists(table[self.values], self.offsets)

    def expand(self, table: "Lists") -> "Lists":
        """Replace each value ``v`` with all elements of list ``v`` in ``table``."""
        gathered = Lists.cut(
            table.values, table.offsets[self.values], table.sizes[self.values]
        )
        return Lists(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch between texts into slices of about ``SLICE_BYTES``. An empty batch yields one empty slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """Split texts on whitespace and return the vocabulary and each text's vocabulary indices."""
    tokenized = pc.utf8_split_whitespace(texts.fill_null(""))
    words = tokenized.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    sizes = Lists(is_word.astype(np.int32), tokenized.offsets.to_numpy()).sums()
    return encoded.dictionary, Lists.of_sizes(
        encoded.indices.to_numpy().astype(np.intp), sizes
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each lowercased word."""
    encoded = (
        pc.utf8_lower(words).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one item to each sequence."""
    mixed = (hashes ^ items) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))
