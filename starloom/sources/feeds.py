"""Readers for the raw source tables, with explicit schemas."""

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, coalesce, col, concat, expr, when
from pyspark.sql.types import StructType

from starloom.operators.stacking import stack
from starloom.session import run_concurrently

_AD_FEED_SCHEMA = "id bigint, ads_id string, device_type string, device_id string, timestamp timestamp_ntz, received_at timestamp_ntz"
SCHEMAS = {
    "users": "id bigint, client_id bigint, first_name string, last_name string, email string, gender string, "
    "dob date, register_date date",
    "user_events": "user_id bigint, event_type string, timestamp timestamp_ntz, event_data string, "
    "received_at timestamp_ntz",
    "user_transactions": "user_id bigint, transaction_date date",
    "facebook_ads": _AD_FEED_SCHEMA,
    "instagram_ads": _AD_FEED_SCHEMA,
    "page_urls": "url string",
    "html_pages": "page_id bigint, url string, html string, fetched_at timestamp_ntz",
    "geocode_responses": "response_id bigint, query string, body string",
    "shapes": "shape_id bigint, kind string, a string, b string, h string",
}
# Sentinels that never occur in source data. Streaming reads use them as defaults for columns missing from a file.
_NULL_SENTINELS = {
    "bigint": "-9223372036854775601L",
    "string": "'absent 5f0c2b7e-91d4-4a63-b8ce-27d1a9e4f350'",
    "date": "DATE '9999-11-23'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-11-23 07:13:19.000029'",
}


class SchemaMismatch(ValueError):
    """Raised when a declared source column is missing or has the wrong type."""


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of the source ``name``, or raise if any is missing or has the wrong type."""
    expected_schema = StructType.fromDDL(SCHEMAS[name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}.")
    return df.select(*expected_schema.names)


def combine_ad_feeds(facebook: DataFrame, instagram: DataFrame) -> DataFrame:
    """Union both feeds into one clicks table, adding ``platform`` and renaming ``id`` to ``client_id``."""
    return stack(
        {"facebook": facebook, "instagram": instagram}, "platform"
    ).withColumnRenamed("id", "client_id")


class Feeds:
    """Batch reader for the raw tables in a directory, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, validating its schema first because Spark would fill a missing column with nulls."""
        enforce_schema(self.spark.read.parquet(self.path(name)), name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def users(self) -> DataFrame:
        """User accounts, with ``id`` renamed to ``user_id`` to match the other tables."""
        return self.read("users").withColumnRenamed("id", "user_id")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("user_events")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("user_transactions")

    @cached_property
    def clicks(self) -> DataFrame:
        """Clicks from both ad feeds, unioned by :func:`combine_ad_feeds`."""
        feeds = run_concurrently(
            self.spark,
            lambda: self.read("facebook_ads"),
            lambda: self.read("instagram_ads"),
        )
        return combine_ad_feeds(*feeds)

    @cached_property
    def user_tables(self) -> list[DataFrame]:
        """All user-related tables: users, events, transactions and clicks."""
        names = ("users", "events", "transactions", "clicks")
        return run_concurrently(
            self.spark, *[partial(getattr, self, name) for name in names]
        )

    @cached_property
    def pages(self) -> DataFrame:
        return self.read("html_pages")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("geocode_responses")


class DataFrameFeeds(Feeds):
    """Feeds backed by a mapping of table names to DataFrames."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        super().__init__(next(iter(tables.values())).sparkSession, "")
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        return enforce_schema(self.tables[name], name)


class StreamingFeeds(Feeds):
    """Feeds read as Structured Streaming file sources."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, folder)
        self.options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )

    def read(self, name: str) -> DataFrame:
        """Stream a table. A file with a missing column fails its batch, so the query stops without consuming it.

        Spark fills a missing column with the default declared in the schema. A sentinel default
        distinguishes a missing column from an all-null one in each file.
        """
        schema = StructType.fromDDL(SCHEMAS[name])
        errors = []
        for field in schema:
            field.metadata = {
                "EXISTS_DEFAULT": (
                    sentinel := _NULL_SENTINELS[field.dataType.simpleString()]
                )
            }
            errors.append(
                when(
                    col(field.name) == expr(sentinel),
                    f"{name}: {field.name} is missing in ",
                )
            )
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        df = (
            self.spark.readStream.schema(schema)
            .options(**self.options)
            .parquet(pattern)
        )
        error_message = concat(coalesce(*errors), col("_metadata.file_path"))
        validated = df.filter(
            assert_true(error_message.isNull(), error_message).isNull()
        )
        # Replace the metadata so the sentinel defaults do not leak into output table schemas.
        return validated.select(
            *[
                col(column).alias(column, metadata={"checked": True})
                for column in schema.names
            ]
        )
