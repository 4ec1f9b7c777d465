"""Streaming job that scrapes and geocodes pages as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.plans.ingestion.countries import COUNTRY, append_countries
from starloom.plans.ingestion.geocoding import latest_answers
from starloom.plans.ingestion.scraping import (
    REJECTED_ROWS,
    TABLE_CLASS,
    scrape_population_rows,
)
from starloom.session import new_scratch_path, scratch, stage
from starloom.sources.feeds import Feeds, StreamingFeeds
from starloom.sources.tables import TableSpec
from starloom.streaming.runner import batch_writer, run_available_now

COUNTRY_ROWS = TableSpec(
    "country_rows", f"page_id bigint, row_index int, {COUNTRY.columns}"
)


def countries_writer(
    pages: DataFrame, responses: DataFrame, target: str, css_class: str = TABLE_CLASS
) -> DataStreamWriter:
    """Append each batch's geocoded and rejected rows. Responses are read once, when the writer is created."""
    table, rejects = (
        spec.at(pages.sparkSession, target) for spec in (COUNTRY_ROWS, REJECTED_ROWS)
    )
    geocodes = stage(latest_answers(responses))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_countries(
            scrape_population_rows(batch_df, css_class),
            geocodes,
            table,
            rejects,
            batch_id,
        )

    return batch_writer(pages.select("page_id", "url", "html"), table, process_batch)


def stream_country_ingest(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    css_class: str = TABLE_CLASS,
) -> DataFrame:
    """Scrape and geocode incoming pages, writing each row exactly once."""
    target = target or new_scratch_path(spark, "stream")
    pages = StreamingFeeds(spark, source_dir).pages
    responses = Feeds(spark, source_dir).responses
    with scratch(spark):
        run_available_now(countries_writer(pages, responses, target, css_class))
    return COUNTRY_ROWS.at(spark, target).read()
