"""Helpers for building test documents. All languages, texts and credentials are synthetic."""

import random
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.catalog import get_sql_definition
from tests import datasets

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ta ri mo ke sun la po",
    "bb": "sch ung ver ei tz ach ö",
    "cc": "ou é eau qui lè oi an",
    "dd": "ко ми ра ст вы же нь",
    "ee": "ta ri mo gu wy zi fe",
    "ff": "山 川 日 本 語 空 海",
    "gg": "th ing er wh ly ed sh",
}
# Column names that the operators use internally.
CLASHING_NAMES = "key row label domain rate copies score lang_pred licenses toxic bucket owner site piece".split()


@cache
def _vocabulary(language: str) -> list[str]:
    rng = random.Random(language)
    return [
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(500)
    ]


def prose(seed, num_words: int = 60, language: str = "aa") -> str:
    return " ".join(random.Random(seed).choices(_vocabulary(language), k=num_words))


def make_dataframe(spark, rows, schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table)


def documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows with optional trailing ``lang`` and ``source``."""
    padded_rows = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    return make_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", "aa", "web"),
    (3, " \n\t\u00a0", None, None),
    (4, "12 + 34 = 46", "bb", "web"),
    (5, prose(5), None, None),
    (6, prose(6), "aa", "web"),
    (6, prose(6), "aa", "web"),
    (7, prose(7), "aa", "web"),
    (7, prose(70, language="bb"), "bb", "web"),
    (None, prose(8), "aa", "web"),
    (None, None, None, None),
    (9, "\n".join(prose(line, 30) for line in range(1_000, 13_000)), "aa", "web"),
    (-(2**63), "🙂\x00 tari", "aa", ""),
]


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, blanks, duplicate rows and IDs, a text over 2 MB, and clashing extra columns."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def run_definition(job, source_dir: str) -> list[tuple]:
    """Run a job's SQL in DuckDB over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet({datasets.list_parquet_files(source_dir, name)})"
            )
        return connection.execute(get_sql_definition(job)).fetchall()
