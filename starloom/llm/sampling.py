"""Size-limited stratified sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, row_number, xxhash64

from starloom.llm.expressions import deterministic_rand
from starloom.session import stage

MAX_LABELS = 1_000


@dataclass(frozen=True)
class SampleSize:
    """Sample size limits, split evenly across labels. A text that crosses the character limit is not truncated."""

    documents: int
    characters: int


def sample_examples(docs: DataFrame, labels: DataFrame, size: SampleSize) -> DataFrame:
    """Return ``(label, text, draw, weight)`` for a sample of the ``docs`` labelled in ``labels(doc_id, label)``.

    The sample is deterministic, and ``draw`` is its pseudorandom sort key. ``weight`` is the number of
    labelled documents that an example represents. Null ids, labels and texts are excluded, as are ids
    that map to more than one distinct text.

    Ids are sampled before any text is read, so the corpus is scanned once and never shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    populations = stage(labels.groupBy("label").agg(count("*").alias("population")))
    label_count = max(populations.count(), 1)
    if label_count > MAX_LABELS:
        raise ValueError(
            f"A classifier takes at most {MAX_LABELS} labels, but there are {label_count}."
        )
    quota = max(size.documents // label_count, 1)

    label_window = Window.partitionBy("label")
    ordered_window = label_window.orderBy("draw")
    # Oversample, then trim to the quota, so that the window ranks a bounded number of ids even for frequent labels.
    candidate_ids = (
        labels.join(broadcast(populations), "label")
        .withColumn("draw", deterministic_rand("doc_id"))
        .filter(col("draw") * col("population") < 2 * quota + 20)
        .distinct()
    )
    sampled_ids = candidate_ids.withColumn(
        "place", row_number().over(ordered_window)
    ).filter(col("place") <= quota)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "label", "draw", "population")
        .agg(
            F.min("text").alias("text"),
            (F.min(xxhash64("text")) == F.max(xxhash64("text"))).alias("one_text"),
        )
        .filter("one_text AND text IS NOT NULL")
    )
    preceding_chars = F.sum(length("text")).over(ordered_window) - length("text")
    sample = examples.withColumn("earlier", preceding_chars).filter(
        col("earlier") < size.characters / label_count
    )
    return sample.select(
        "label",
        "text",
        "draw",
        (col("population") / count("*").over(label_window)).alias("weight"),
    )
