"""Helpers for reading corpus tables and joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from starloom.session import fits_tasks

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input fits in a single task. Larger inputs are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if fits_tasks(df, 1)
        else df
    )


def document_key() -> Column:
    """Return the join key column ``key``, which distinguishes documents even if their ids are null or duplicated.

    It is never null, and neither a frequent text nor a frequent id makes it a hot key.
    """
    # Match the type of a stored key. Otherwise a join would add a cast and reshuffle texts that are already grouped.
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("key")
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``. Nesting the input columns in ``row`` avoids name collisions with intermediate columns."""
    return docs.select(document_key(), struct("*").alias("row"))
