"""Comparisons of scraped population figures across pages and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when

from starloom.functions.nulls import not_null
from starloom.functions.numbers import parse_count
from starloom.operators.ordering import aggregate_preceding_rows
from starloom.operators.percentiles import exact_percentile
from starloom.plans.ingestion.scraping import TABLE_CLASS, scrape_population_rows
from starloom.session import stage
from starloom.sources.feeds import Feeds


def compare_current_pages(scraped_rows: DataFrame) -> DataFrame:
    """Return each country's min, lower median and max population, using the latest scraped page of each URL."""
    latest_pages = scraped_rows.groupBy("url").agg(
        F.max(struct("fetched_at", "page_id"))["page_id"].alias("page_id")
    )
    mentions = scraped_rows.filter(col("country") != "").join(
        latest_pages, "page_id", "left_semi"
    )
    populations = stage(
        mentions.select("country", parse_count(col("populations")).alias("figure"))
    )
    country_stats = populations.groupBy("country").agg(
        count("*").alias("mentions"),
        count("figure").alias("numeric_mentions"),
        F.min("figure").alias("min_population"),
        F.max("figure").alias("max_population"),
    )
    medians = exact_percentile(
        populations, ["country"], "figure", 50, "median_population"
    )
    return country_stats.join(medians, "country", "left").select(
        "country",
        "mentions",
        "numeric_mentions",
        "min_population",
        "median_population",
        "max_population",
    )


def compare_successive_pages(scraped_rows: DataFrame) -> DataFrame:
    """Return the countries added, removed or changed between consecutive scraped pages of each URL.

    If a page lists a country more than once, its first row is used.
    """
    pages = scraped_rows.select(
        "url", "page_id", struct("fetched_at", "page_id").alias("fetch")
    ).distinct()
    page_pairs = aggregate_preceding_rows(
        pages, ["url"], ["fetch"], before=(F.max, "fetch")
    ).filter(not_null("before"))
    exploded_pairs = page_pairs.select(
        "url",
        "page_id",
        col("before.page_id").alias("previous_page_id"),
        explode(array("page_id", "before.page_id")).alias("side"),
    )
    country_rows = scraped_rows.filter(col("country") != "").select(
        col("page_id").alias("side"),
        "country",
        struct("row_index", "populations").alias("entry"),
    )
    compared = (
        exploded_pairs.join(country_rows, "side")
        .groupBy("url", "page_id", "previous_page_id", "country")
        .agg(
            F.min(when(col("side") == col("previous_page_id"), col("entry"))).alias(
                "old"
            ),
            F.min(when(col("side") == col("page_id"), col("entry"))).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old.populations.eqNullSafe(new.populations), "changed")
    )
    change_cols = {
        "change_type": change_type,
        "old_populations": old.populations,
        "new_populations": new.populations,
    }
    return (
        compared.withColumns(change_cols)
        .drop("old", "new")
        .filter(not_null("change_type"))
    )


def population_by_country(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """Parse the scraped populations as numbers and summarize them per country across the latest pages."""
    return compare_current_pages(
        scrape_population_rows(Feeds(spark, source_dir).pages, css_class).accepted
    )


def population_changes(
    spark: SparkSession, source_dir: str, css_class: str = TABLE_CLASS
) -> DataFrame:
    """Report what changed in a page's table from one fetch to the next."""
    return compare_successive_pages(
        scrape_population_rows(Feeds(spark, source_dir).pages, css_class).accepted
    )
