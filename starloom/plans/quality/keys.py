"""Primary key, foreign key and skew checks for the user and client join keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    struct,
)

from starloom.functions.nulls import not_null
from starloom.operators.constraints import (
    foreign_key_violations,
    primary_key_violations,
)
from starloom.operators.stacking import stack
from starloom.sources.feeds import Feeds

CANDIDATE_KEYS = {
    "users": ("id", "client_id"),
    "facebook_ads": ("id",),
    "instagram_ads": ("id",),
}
# Maps each child table to (foreign key column, referenced column in users).
FOREIGN_KEYS = {
    "user_events": ("user_id", "id"),
    "user_transactions": ("user_id", "id"),
    "facebook_ads": ("id", "client_id"),
    "instagram_ads": ("id", "client_id"),
}


def find_skewed_keys(df: DataFrame, key: str, inverse_support: int = 100) -> DataFrame:
    """Return the values of ``key`` that account for at least ``1 / inverse_support`` of rows with a non-null key.

    A frequent-items sketch finds the candidates and a second scan counts only those, so neither pass
    shuffles more than a few hundred values per task. The sketch retains at most ``2 * inverse_support``
    values, which bounds the broadcast size.
    """
    keys = df.filter(not_null(key)).select(col(key).alias("key_value"))
    sketch = keys.freqItems(["key_value"], support=1 / (2 * inverse_support))
    candidates = sketch.select(explode("key_value_freqItems").alias("candidate"))
    counts = (
        keys.join(broadcast(candidates), col("key_value") == col("candidate"), "left")
        .groupBy(col("candidate").alias("key_value"))
        .agg(count("*").alias("estimated_rows"))
    )
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"),
        F.sum("estimated_rows").alias("keyed_rows"),
    )
    candidate_counts = summary.select(inline("counts"), "keyed_rows").filter(
        not_null("key_value")
    )
    return candidate_counts.filter(
        col("estimated_rows") * inverse_support >= col("keyed_rows")
    )


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the null and duplicate values in each candidate primary key column."""
    feeds = Feeds(spark, source_dir)
    violations = {}
    for name, columns in CANDIDATE_KEYS.items():
        df = feeds.read(name)
        violations[name] = stack(
            {column: primary_key_violations(df, column) for column in columns},
            "column_name",
        )
    return stack(violations, "table_name")


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the user and client ids in events, transactions and clicks that have no match in users."""
    feeds = Feeds(spark, source_dir)
    users = feeds.read("users")
    orphans = {
        name: foreign_key_violations(feeds.read(name), key, users, parent_key)
        for name, (key, parent_key) in FOREIGN_KEYS.items()
    }
    return stack(orphans, "table_name")


def heavy_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the user and client ids that account for at least 1% of a source and would cause join skew."""
    feeds = Feeds(spark, source_dir)
    return stack(
        {
            name: find_skewed_keys(feeds.read(name), key)
            for name, (key, _) in FOREIGN_KEYS.items()
        },
        "table_name",
    )
