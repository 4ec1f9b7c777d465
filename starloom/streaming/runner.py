"""Helpers for running streaming queries and merging micro-batches into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starloom.session import scratch, stage
from starloom.sources.tables import Table


def batch_writer(
    stream: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(batch_df, batch_id)`` for each batch not yet committed to ``table``.

    Spark replays the last batch after a restart. For exactly-once semantics, ``process_batch`` must
    tag every load with ``batch_id`` and load ``table`` last.
    Any data it stages is deleted when the batch ends.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not table.holds(batch_id):
            with scratch(table.spark):
                process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", f"{table.state_path}/checkpoint"
    )


def merge_partitions(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Overwrite the affected partitions with ``merge_fn`` applied to the union of their rows and ``changes``."""
    changes = stage(changes)
    partitions = table.partitions_of(changes)
    table.overwrite_partitions(
        merge_fn(table.read(partitions).unionByName(changes)), partitions, batch_id
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
