"""Encode batches of text into token ids using a ``tokenizers`` file."""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starloom.llm.words import Lists

_REMEMBERED_WORDS = 750_000
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WHITESPACE_BYTE_SUFFIXES = [
    int.from_bytes(chr(codepoint).encode()[-2:])
    for codepoint in range(0x80, 0x3001)
    if chr(codepoint).isspace()
]


class WordCachingEncoder:
    """Caches token ids per distinct word. The output matches the tokenizer's exactly, with no special tokens added.

    A byte-level BPE tokenizer never merges across word boundaries, so a text's ids are the concatenation
    of its words' ids. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        added_token_chars = set("".join(token["content"] for token in added_tokens))
        self.by_words = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not added_token_chars & set(string.whitespace)
        )
        # Word boundary lookup by byte pair: a word ends before whitespace, or between a letter and punctuation.
        self.ends_word = np.zeros((256, 256), bool)
        self.ends_word[ord("!") :, list(b" \n")] = True
        punctuation_bytes = [
            ord(char) for char in string.punctuation if char not in added_token_chars
        ]
        self.ends_word[
            np.ix_(list(string.ascii_letters.encode()), punctuation_bytes)
        ] = True

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. Null text produces an empty list."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self.by_words:
            return self._encode_each(texts)
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        return Lists(
            cache_indices[dict_encoded.indices.to_numpy()], text_offsets
        ).expand(self.known_ids)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any that are missing."""
        if len(self.known_words) > _REMEMBERED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(words, self.known_words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = Lists.stack([self.known_ids, self._encode_each(new_words)])
        return cache_indices

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.large_string())
        self.known_ids = self._encode_each(self.known_words)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts, including leading whitespace, and the index of each text's first word."""
        data = _to_byte_lists(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        byte_pairs = data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        is_boundary[1:-1] = self.ends_word.take(byte_pairs)
        is_boundary[2:] &= ~np.isin(byte_pairs, _WHITESPACE_BYTE_SUFFIXES, kind="table")
        is_boundary[data.offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data.values)
        )
        return words, np.searchsorted(starts, data.offsets)

    def _encode_each(self, texts: pa.Array) -> Lists:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        return Lists.of_sizes(ids, np.fromiter(map(len, encodings), np.int64))


def _to_byte_lists(texts: pa.LargeStringArray) -> Lists:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Lists(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )
