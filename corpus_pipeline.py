"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.

Each stage takes ``(spark, docs, source_dir)`` and processes the full output of the previous stage. All but
the last return the five columns of ``documents`` and drop any others. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length

from starloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.jobs import TRAINING_MIX, fit_content_domains
from starloom.llm.language import UNDETERMINED, fit_language_model, identify_languages
from starloom.llm.mixing import sample_mix
from starloom.llm.packing import SequencePacker
from starloom.llm.secret_scan import SecretScanner
from starloom.session import new_scratch_path, get_session, scratch


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language, and fill null ``lang`` with the prediction.

    The language model is fitted on the documents' own labels. If there are no labels, all rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    identified_df = identify_languages(docs, model).filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the document with the smallest id in each group of exact or near duplicates."""
    return JaccardJoin().deduplicate(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Redact all secrets except widely copied examples, and recompute ``n_chars``. No rows are dropped."""
    return (
        SecretScanner()
        .redact(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Downsample or upsample documents to match ``TRAINING_MIX``, dropping those with null or blank text.

    The domain model is fitted on the labelled documents in ``source_dir``.
    """
    return sample_mix(
        docs.select(*DOCUMENT_COLUMNS),
        fit_content_domains(spark, source_dir),
        TRAINING_MIX,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return the token chunks of every row, each with a checksum and its position in a packed sequence."""
    return SequencePacker().pack(docs).withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared directory and read back, and its scratch data is deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in PIPELINE_STAGES:
        stage_path = new_scratch_path(spark, stage_name)
        with scratch(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.source).write.parquet(options.output)
