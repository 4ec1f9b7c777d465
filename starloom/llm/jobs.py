"""Jobs that run each operator with production settings on the full corpus tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from starloom.llm.corpus import read_table
from starloom.llm.fingerprints import fingerprint
from starloom.llm.jaccard_join import JaccardJoin
from starloom.llm.language import fit_language_model, identify_languages
from starloom.llm.licenses import scan_licenses
from starloom.llm.mixing import (
    DomainModel,
    MixConfig,
    fit_domain_model,
    fit_sampling_rates,
)
from starloom.llm.packing import SequencePacker
from starloom.llm.secret_scan import RULES, SecretScanner
from starloom.llm.style_tree import extract_main_text
from starloom.llm.top_k import TopKSearch, quantise
from starloom.llm.toxicity import fit_classifier_chain, score_toxicity

LOW_QUALITY = "low_quality"
# English gets three times the tokens of each other language, and low-quality text a quarter.
TRAINING_MIX = MixConfig(weights={"en": 3.0, LOW_QUALITY: 0.25})


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def fit_content_domains(spark: SparkSession, source_dir: str) -> DomainModel:
    """Fit a classifier on the labelled documents, with one domain per language and one for low-quality text."""
    languages = (
        read_table(spark, source_dir, "documents").select("doc_id", "lang").distinct()
    )
    labels = (
        read_table(spark, source_dir, "labels")
        .select("doc_id", "quality")
        .distinct()
        .join(languages, "doc_id")
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return fit_domain_model(
        read_table(spark, source_dir, "documents"), labels.withColumn("domain", domain)
    )


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give the corpus the domain weights in ``TRAINING_MIX``."""
    return fit_sampling_rates(
        read_table(spark, source_dir, "documents"),
        fit_content_domains(spark, source_dir),
        TRAINING_MIX,
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a Jaccard threshold of 0.8 on word 5-grams."""
    return JaccardJoin().classes(read_table(spark, source_dir, "documents"))


def document_trees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a Merkle tree for each document, for comparison with later versions of the corpus."""
    return fingerprint(read_table(spark, source_dir, "documents"))


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's best-matching licence and passage (null if none), and all licences detected in it."""
    best_match = get("licenses", 0)
    return scan_licenses(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *[best_match[name].alias(name) for name in ("license", "dice", "passage")],
        col("licenses.license").alias("all_licenses"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by inner product, with vectors quantised to 1/1024."""
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return TopKSearch(k=10).neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain over two labels: low quality, then toxic."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").withColumn(
        LOW_QUALITY, 1 - col("quality")
    )
    scored = score_toxicity(
        docs, fit_classifier_chain(docs, labels, [LOW_QUALITY, "toxic"])
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", f"{LOW_QUALITY}_probability"
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token checksum."""
    chunks = SequencePacker().pack(read_table(spark, source_dir, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, counts by kind and verdict, and a hash of high-confidence spans."""

    def count_findings(field: str, *values: str) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")
            for value in values
        ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    high_confidence_kinds = [rule.kind for rule in RULES if rule.sure]
    scanned = SecretScanner().findings(read_table(spark, source_dir, "documents"))
    return scanned.select(
        "doc_id",
        *count_findings("kind", *high_confidence_kinds),
        sha2(format_spans(filter_findings("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *count_findings("verdict", "live", "shared", "example"),
    )


JOBS = (
    language_id,
    mixing_rates,
    near_duplicate_classes,
    document_trees,
    license_report,
    nearest_embeddings,
    toxicity_scores,
    packed_pieces,
    page_texts,
    secret_report,
)
