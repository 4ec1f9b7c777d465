"""Key and type constraints, validated with queries because Parquet does not enforce them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, shiftright, when
from pyspark.sql.types import StructType

from starloom.functions.nulls import not_null
from starloom.functions.numbers import assignment_cast


class ConstraintViolation(ValueError):
    """Raised when a load violates a primary or foreign key constraint."""


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value``, ``violation`` and ``row_count`` for each null or duplicate value of ``key``."""
    counts = df.groupBy(col(key).alias("key_value")).agg(count("*").alias("row_count"))
    violation = when(col("key_value").isNull(), "null").when(
        col("row_count") > 1, "repeated"
    )
    return counts.select("key_value", violation.alias("violation"), "row_count").filter(
        not_null("violation")
    )


def foreign_key_violations(
    child_df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``key_value`` and ``row_count`` for each non-null ``key`` missing from the parent table."""
    counts = (
        child_df.filter(not_null(key))
        .groupBy(col(key).alias("key_value"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parent_df.select(col(parent_key).alias("key_value")).distinct()
    return counts.join(parent_keys, "key_value", "left_anti")


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise :class:`ConstraintViolation` if the integer column ``key`` contains nulls or duplicates.

    Keys are packed into 64-bit bitmaps, so sequential keys shuffle only one row per 64 keys. A bitmap
    with fewer set bits than input rows indicates a duplicate.
    """
    bitmaps = df.groupBy(shiftright(key, 6)).agg(
        count("*").alias("rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, int(`{key}` & 63))))").alias("bits"),
    )
    if bitmaps.filter("bits IS NULL OR bits < rows").count():
        example = primary_key_violations(df, key).first()
        raise ConstraintViolation(
            f"Primary key {key} is {example.violation}: {example.key_value}."
        )


def require_foreign_key(
    child_df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> None:
    """Raise :class:`ConstraintViolation` if a non-null ``key`` is missing from the parent table."""
    (example,) = (
        foreign_key_violations(child_df, key, parent_df, parent_key)
        .agg(F.min("key_value"))
        .first()
    )
    if example is not None:
        raise ConstraintViolation(f"Foreign key {key} has no parent: {example}.")


def coerce_by_position(
    df: DataFrame, schema: StructType, columns: Sequence[str]
) -> ValidationResult:
    """Cast rows to a table's ``columns`` by position, like ``INSERT INTO table (columns) SELECT ...``.

    The n-th column of ``df`` maps to the n-th name, and the table's other columns are null. Rows that
    fail a cast are rejected with their original values and a ``reason`` naming the first failing column.
    """
    renamed = df.toDF(*columns)
    casts = {
        name: assignment_cast(col(name), schema[name].dataType) for name in columns
    }
    cast_errors = [
        when(
            col(name).isNotNull() & value.isNull(),
            f"{name} does not fit {schema[name].dataType.simpleString()}",
        )
        for name, value in casts.items()
    ]
    validated = renamed.withColumn("reason", coalesce(*cast_errors))
    values = [
        casts.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
        for field in schema
    ]
    return ValidationResult(
        validated.filter("reason IS NULL").select(*values),
        validated.filter("reason IS NOT NULL"),
    )
