"""Shape input validation, area ranking and area totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    grouping_id,
    inline_outer,
    lit,
    struct,
    when,
)

from starloom.functions.geometry import SHAPES, area_by_shape, sum_areas
from starloom.functions.nulls import not_null
from starloom.functions.numbers import is_integer, parse_integer
from starloom.operators.ordering import with_sequential_id
from starloom.session import checkpoint, new_scratch_path, repartition_if_small
from starloom.sources.feeds import Feeds
from starloom.sources.tables import TableSpec

LENGTH_COLUMNS = ("a", "b", "h")
REJECTED_SHAPES = TableSpec(
    "rejected_shapes", "shape_id bigint, field string, raw_value string, reason string"
)


def compute_areas(shapes: DataFrame) -> DataFrame:
    """Return the ``area`` of each valid shape: one of a known kind whose required lengths are 64-bit integers."""
    area = area_by_shape(
        col("kind"), **{length: col(length) for length in LENGTH_COLUMNS}
    )
    parsed = repartition_if_small(shapes).withColumns(
        {length: parse_integer(col(length)) for length in LENGTH_COLUMNS}
    )
    # The explode blocks predicate pushdown, which would otherwise evaluate the parsing expressions twice.
    return parsed.select(
        "shape_id", "kind", explode_outer(array(area)).alias("area")
    ).filter(not_null("area"))


def find_invalid_shapes(shapes: DataFrame) -> DataFrame:
    """Return each invalid shape with its first validation error.

    The kind is checked first, followed by its required lengths. Other lengths are ignored.
    """
    kind = col("kind")
    kind_reason = when(kind.isNull(), "missing").otherwise("unknown_kind")
    error = when(
        kind.isNull() | ~kind.isin(*SHAPES), _validation_error("kind", kind_reason)
    )
    for length in LENGTH_COLUMNS:
        raw_value = col(length)
        is_required = kind.isin(
            [name for name, shape in SHAPES.items() if length in shape.lengths]
        )
        reason = (
            when(raw_value.isNull(), "missing")
            .when(is_integer(raw_value), "out_of_range")
            .otherwise("not_integer")
        )
        error = error.when(
            is_required & parse_integer(raw_value).isNull(),
            _validation_error(length, reason),
        )
    return shapes.select("shape_id", inline_outer(array(error))).filter(
        not_null("reason")
    )


def rank_areas(areas: DataFrame) -> DataFrame:
    """Add each shape's ``position`` by ascending area and the ``total_area`` of all shapes."""
    ranked = with_sequential_id(areas, "position", ["area", "shape_id"])
    total = ranked.agg(sum_areas(col("area"))).scalar()
    return ranked.select(*areas.columns, "position", total.alias("total_area"))


def total_areas(areas: DataFrame) -> DataFrame:
    """Return the shape count and total area per kind, plus a grand total row (null kind) even for empty input."""
    # A rollup of empty input returns no rows, so add an all-null placeholder row to guarantee a grand total.
    padded = areas.select("kind", "area").union(
        areas.sparkSession.sql("SELECT string(NULL), double(NULL)")
    )
    totals = padded.rollup("kind").agg(
        count("area").alias("shape_count"),
        sum_areas(col("area")).alias("total_area"),
        grouping_id().alias("all"),
    )
    return totals.filter("kind IS NOT NULL OR all = 1").drop("all")


def shape_area_report(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Compute, rank and sum the areas of valid shapes, and quarantine invalid shapes."""
    shapes = Feeds(spark, source_dir).read("shapes")
    REJECTED_SHAPES.at(spark, target or new_scratch_path(spark, "shapes")).overwrite(
        find_invalid_shapes(shapes)
    )
    # Checkpoint because a sort reads its input twice, once to sample the partition boundaries.
    return rank_areas(checkpoint(compute_areas(shapes)))


def shape_area_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the areas per shape kind and overall, without the cost of sorting them."""
    return total_areas(compute_areas(Feeds(spark, source_dir).read("shapes")))


def shape_input_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the shapes that fail validation, with the invalid field and the reason."""
    return find_invalid_shapes(Feeds(spark, source_dir).read("shapes"))


def _validation_error(field: str, reason: Column) -> Column:
    return struct(
        lit(field).alias("field"), col(field).alias("raw_value"), reason.alias("reason")
    )
