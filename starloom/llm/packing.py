"""Pack tokenised documents densely into training sequences, splitting only those that exceed the capacity.

Documents are tokenised once. Pieces that fill a whole sequence skip bin packing and are never shuffled.
The remaining pieces are distributed into bounded groups with similar length distributions, and each
group is packed by bin completion.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from starloom.llm.bin_completion import complete_bins
from starloom.llm.corpus import repartition_if_small
from starloom.llm.tokenizing import WordCachingEncoder
from starloom.llm.words import Lists, text_slices
from starloom.session import stage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens, appending ``end_id`` to each document.

    ``tokenizer_file`` is read on the driver, and defaults to ``DEFAULT_TOKENIZER`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable. A task packs about ``group_size`` pieces at a
    time, and tries up to ``max_steps`` bin completions to improve on best fit. That limit only affects
    packing efficiency; every piece is always assigned to a sequence.
    """

    capacity: int = 1024
    end_id: int = 2
    tokenizer_file: str | None = None
    group_size: int = 16_000
    max_steps: int = 32_000

    def pack(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, piece, start, length, ids, sequence_id, offset)`` for each piece of ``docs(doc_id, text)``.

        ``ids`` holds the token ids as little-endian unsigned 32-bit integers. ``start`` is the piece's token
        offset in its document and ``offset`` is its token offset in the sequence. A document longer than
        ``capacity`` is split into full-length pieces, except that the first may be shorter.

        Every row is packed, including duplicates, regardless of its id. Null or empty text produces only
        the end token.
        """
        # Sorting by length and assigning groups round-robin gives every group a similar length distribution.
        pieces = self._pieces(docs).sortWithinPartitions("length", "doc_id")
        pieces = stage(pieces.withColumn("sequence_id", monotonically_increasing_id()))
        pieces = pieces.withColumn("offset", lit(0).cast("bigint"))
        full_pieces, partial_pieces = (
            pieces.filter(f"length {op} {self.capacity}") for op in "=<"
        )

        num_groups = max(math.ceil(partial_pieces.count() / self.group_size), 1)
        partition_id = shiftright("sequence_id", 33)
        grouped_pieces = partial_pieces.withColumn(
            "group", pmod(col("sequence_id") + F.hash(partition_id), lit(num_groups))
        )
        capacity = self.capacity
        max_steps = self.max_steps

        def pack_group(group: pa.Table) -> pa.Table:
            return _pack_group(group.drop_columns("group"), capacity, max_steps)

        return full_pieces.unionByName(
            grouped_pieces.groupBy("group").applyInArrow(pack_group, pieces.schema)
        )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        path = Path(
            self.tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer_json = path.read_text(encoding="utf-8")
        capacity = self.capacity
        end_id = self.end_id

        def encode_and_split(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = WordCachingEncoder(tokenizer_json)
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    yield _cut(
                        batch["doc_id"][row_slice],
                        encoder.encode(batch["text"][row_slice]),
                        capacity,
                        end_id,
                    )

        texts = repartition_if_small(docs).select(col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(
            encode_and_split,
            "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, offsets)``: each sequence's token ids and its pieces' start offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _cut(
    doc_ids: pa.Array, tokens: Lists, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = tokens.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)

    ids = Lists.of_sizes(np.insert(tokens.values, tokens.offsets[1:], end_id), length)
    buffers = [
        None,
        pa.py_buffer((4 * ids.offsets).astype(np.int32)),
        pa.py_buffer(ids.values),
    ]
    columns = [doc_ids.take(doc_idx), piece_idx.astype(np.int32), end - length, length]
    columns.append(pa.Array.from_buffers(pa.binary(), len(ids), buffers))
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Bin-pack pieces that each start with a unique sequence id. A packed sequence takes its first piece's id."""
    lengths = group["length"].to_numpy().tolist()
    original_ids = group["sequence_id"].to_numpy()
    rows_by_length = defaultdict(list)
    for row in np.argsort(original_ids).tolist():
        rows_by_length[lengths[row]].append(row)
    sequence_ids = original_ids.copy()
    offsets = np.zeros_like(original_ids)
    for sizes in complete_bins(lengths, capacity, max_steps):
        sequence_id = original_ids[rows_by_length[sizes[0]][-1]]
        offset = 0
        for size in sizes:
            row = rows_by_length[size].pop()
            sequence_ids[row], offsets[row], offset = sequence_id, offset, offset + size
    pieces = group.drop_columns(["sequence_id", "offset"])
    return pieces.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
