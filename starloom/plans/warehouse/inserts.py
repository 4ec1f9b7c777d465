"""Database-style inserts for Parquet tables: sequential surrogate keys and type coercion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.json_text import members, number_text, parse_document
from starloom.operators.constraints import coerce_by_position
from starloom.operators.ordering import with_sequential_id
from starloom.plans.vocabulary import CONVERSION
from starloom.session import new_scratch_path, stage
from starloom.sources.feeds import Feeds
from starloom.sources.tables import BatchId, Table, TableSpec

CLICKS = TableSpec(
    "clicks",
    "click_id bigint, platform string, client_id bigint, ads_id string, device_type string, device_id string, "
    "timestamp timestamp_ntz, received_at timestamp_ntz",
    primary_key="click_id",
)
ARRIVAL_ORDER = (
    "received_at",
    "timestamp",
    "client_id",
    "ads_id",
    "device_type",
    "device_id",
)

CONVERSIONS = TableSpec(
    "conversions", "user_id bigint, event_date date, amount decimal(10,2), quantity int"
)
REJECTED_CONVERSIONS = TableSpec(
    "rejected_conversions",
    "user_id bigint, event_date date, amount string, quantity string, reason string",
)


def next_key(table: Table) -> int:
    """Return the table's maximum primary key plus one, or 1 if the table is empty or does not exist."""
    max_key = (
        table.read().agg(F.max(table.spec.primary_key)).first()[0]
        if table.exists()
        else None
    )
    return (max_key or 0) + 1


def append_with_surrogate_key(
    table: Table, df: DataFrame, order_by: Sequence[str] = (), batch_id: BatchId = None
) -> Table:
    """Append ``df``, assigning the next sequential primary keys in ``order_by`` order."""
    if table.holds(batch_id):
        return table
    return table.append(
        with_sequential_id(df, table.spec.primary_key, order_by, next_key(table)),
        batch_id,
    )


def extract_conversion_values(events: DataFrame) -> DataFrame:
    """Return each conversion's user and timestamp, with its payload's ``amount`` and ``qty`` as numeric strings."""
    conversions = events.filter(col("event_type") == CONVERSION)
    documents = conversions.select(
        "user_id", "timestamp", parse_document(col("event_data")).alias("document")
    )
    orders = documents.withColumn("order", members(col("document"), "amount", "qty"))
    value_columns = [
        number_text(col("order")[name]).alias(name) for name in ("amount", "qty")
    ]
    return orders.select("user_id", "timestamp", *value_columns)


def surrogate_key_append(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Append Facebook and then Instagram clicks, each in arrival order, with one gap-free surrogate key sequence."""
    table = CLICKS.at(spark, target or new_scratch_path(spark, "clicks"))
    clicks = Feeds(spark, source_dir).clicks
    for platform in ("facebook", "instagram"):
        append_with_surrogate_key(
            table, clicks.filter(col("platform") == platform), ARRIVAL_ORDER
        )
    return table.read()


def typed_insert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Insert conversions with amount and quantity rounded to their column types, quarantining rows that overflow."""
    target = target or new_scratch_path(spark, "conversions")
    table = CONVERSIONS.at(spark, target)
    table.require_absent()
    conversion_values = stage(
        extract_conversion_values(Feeds(spark, source_dir).events)
    )
    accepted, rejected = coerce_by_position(
        conversion_values, table.schema, ["user_id", "event_date", "amount", "quantity"]
    )
    REJECTED_CONVERSIONS.at(spark, target).overwrite(rejected)
    return table.create(accepted).read()
