"""Parsing of HTML tables in stored web pages into rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
    when,
)

from starloom.functions.nulls import not_null
from starloom.operators.constraints import ValidationResult
from starloom.operators.html_tables import extract_tables
from starloom.session import new_scratch_path, repartition_if_small, stage
from starloom.sources.feeds import Feeds
from starloom.sources.tables import TableSpec

# The CSS class that identifies the cat population table.
TABLE_CLASS = "cats"
# Maps extra headers to their column names in the wide table.
WIDE_COLUMNS = {"Year": "year", "Note": "note"}
REJECTED_ROWS = TableSpec(
    "rejected_rows",
    "page_id bigint, url string, row_index int, country string, populations string, reason string",
)


def extract_page_tables(
    pages: DataFrame, css_class: str = TABLE_CLASS, wide_rows: bool = False
) -> DataFrame:
    """Return the pages with ``html`` replaced by ``has_html``, ``headers`` and ``rows``.

    A row with more cells than headers is null, unless ``wide_rows`` is set.
    """
    return extract_tables(
        repartition_if_small(pages).withColumn("has_html", col("html").isNotNull()),
        css_class,
        wide_rows,
    )


def explode_table_rows(tables: DataFrame) -> DataFrame:
    """Return a row with ``row_index`` and ``cells`` for each data row from :func:`extract_page_tables`."""
    return tables.select("*", posexplode("rows").alias("row_index", "cells")).drop(
        "rows"
    )


def map_cells_to_headers(tables: DataFrame) -> DataFrame:
    """Return each cell with its header. Short rows are padded with nulls; rows with too many cells are dropped."""
    valid_rows = explode_table_rows(tables).filter(not_null("cells"))
    with_headers = valid_rows.select(
        "page_id",
        "row_index",
        "cells",
        posexplode("headers").alias("position", "header"),
    )
    return with_headers.withColumn("value", get("cells", "position")).drop("cells")


def classify_population_rows(
    pages: DataFrame, css_class: str = TABLE_CLASS, all_cells: bool = False
) -> DataFrame:
    """Return each table row's first two cells as ``country`` and ``populations``, along with its page's columns.

    ``reason`` is null for a valid row. A page without a usable table yields a single row with a rejection reason.
    If ``all_cells`` is set, the ``headers`` and ``cells`` arrays are also included.
    """
    page_error = (
        when(~col("has_html"), "no_html")
        .when(col("headers").isNull(), "no_table")
        .when(size("headers") < 2, "too_few_headers")
    )
    usable_rows = posexplode_outer(when(page_error.isNull(), col("rows"))).alias(
        "row_index", "cells"
    )
    tables = extract_page_tables(pages, css_class).filter(
        page_error.isNotNull() | (size("rows") > 0)
    )
    return tables.select("*", usable_rows).select(
        *pages.drop("html").columns,
        "row_index",
        get("cells", 0).alias("country"),
        get("cells", 1).alias("populations"),
        coalesce(page_error, when(col("cells").isNull(), "too_many_cells")).alias(
            "reason"
        ),
        *["headers", "cells"] * all_cells,
    )


def pivot_cells(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot ``headers`` and ``cells``, from the third element on, into one column per header in ``columns``.

    Each column takes the cell under the first exactly matching header. All remaining headers and their
    cells go, in order, to ``other_headers`` and ``other_values``. Cells missing from short rows are null.
    """
    extra_headers = F.slice("headers", 3, size("headers"))
    # Positions are 1-based within the extra headers; 0 means the header was not found.
    positions = {
        name: array_position(extra_headers, header).cast("int")
        for header, name in columns.items()
    }
    excluded_positions = array(lit(0), *positions.values())
    other_positions = array_except(
        sequence(lit(0), size(extra_headers)), excluded_positions
    )
    return df.select(
        *df.drop("headers", "cells").columns,
        *[
            when(position > 0, get("cells", position + 1)).alias(name)
            for name, position in positions.items()
        ],
        transform(other_positions, lambda position: get("headers", position + 1)).alias(
            "other_headers"
        ),
        transform(other_positions, lambda position: get("cells", position + 1)).alias(
            "other_values"
        ),
    )


def scrape_population_rows(
    pages: DataFrame, css_class: str = TABLE_CLASS, all_cells: bool = False
) -> ValidationResult:
    """Scrape the pages once, and split the result into valid rows and rejected pages and rows."""
    classified = stage(classify_population_rows(pages, css_class, all_cells))
    return ValidationResult(
        classified.filter("reason IS NULL").drop("reason"),
        classified.filter("reason IS NOT NULL"),
    )


def html_find_table(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """Report whether each page contains the table, and with which headers, to detect layout changes."""
    tables = extract_page_tables(
        Feeds(spark, source_dir).pages.select("page_id", "url", "html"), css_class
    )
    has_table = col("headers").isNotNull()
    return tables.select(
        "page_id",
        "url",
        has_table.alias("found"),
        "headers",
        array_size("rows").alias("data_rows"),
    )


def html_table_headers(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """List the headers of each page's table by position, to see which column names are in use."""
    tables = extract_page_tables(
        Feeds(spark, source_dir).pages.select("page_id", "html"), css_class
    )
    return tables.select("page_id", posexplode("headers").alias("position", "header"))


def html_table_rows(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """List the cell values of every data row in each page's table."""
    tables = extract_page_tables(
        Feeds(spark, source_dir).pages.select("page_id", "html"),
        css_class,
        wide_rows=True,
    )
    return explode_table_rows(tables).select("page_id", "row_index", "cells")


def grid_to_table(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """List every scraped cell with its header, so that tables with different columns can be queried together."""
    return map_cells_to_headers(
        extract_page_tables(
            Feeds(spark, source_dir).pages.select("page_id", "html"), css_class
        )
    )


def population_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    css_class: str = TABLE_CLASS,
) -> DataFrame:
    """Scrape the countries and their raw population strings from all pages, quarantining invalid pages and rows."""
    accepted, rejected = scrape_population_rows(
        Feeds(spark, source_dir).pages.drop("fetched_at"), css_class
    )
    REJECTED_ROWS.at(spark, target or new_scratch_path(spark, "scrape")).append(
        rejected
    )
    return accepted.drop("url")


def population_wide_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    css_class: str = TABLE_CLASS,
    columns: Mapping[str, str] = WIDE_COLUMNS,
) -> DataFrame:
    """Scrape the population tables with all their columns, quarantining invalid pages and rows."""
    accepted, rejected = scrape_population_rows(
        Feeds(spark, source_dir).pages.drop("fetched_at"), css_class, all_cells=True
    )
    REJECTED_ROWS.at(spark, target or new_scratch_path(spark, "scrape")).append(
        rejected
    )
    return pivot_cells(accepted.drop("url"), columns)


def scrape_rejects(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """List the pages and rows that the scrape would reject, with reasons, without loading anything."""
    classified = classify_population_rows(
        Feeds(spark, source_dir).pages.drop("fetched_at"), css_class
    )
    return classified.filter(not_null("reason")).select(
        "page_id", "url", "row_index", "reason"
    )
