"""Warehouse maintenance: incremental batch loads and user erasure.

Both require the source copies that ``build_with_sources`` writes alongside the warehouse tables.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.functions.nulls import not_null
from starloom.functions.times import start_of_day
from starloom.operators.joins import filter_by_keys
from starloom.operators.stacking import stack
from starloom.plans.warehouse.build import build_with_sources
from starloom.plans.warehouse.dimensions import ad_dimension, screen_payloads
from starloom.plans.warehouse.refresh import SECOND_BATCH_START
from starloom.plans.warehouse.revisions import (
    AppendRevision,
    TableChange,
    ErasureRevision,
    Revision,
)
from starloom.plans.warehouse.schema import (
    DAILY_PAYLOADS,
    DIM_ADS,
    DIM_USER,
    REJECTED_PAYLOADS,
    SOURCE_COPIES,
    STAR_SCHEMA,
    grand_total,
    stored_tables,
)
from starloom.session import new_scratch_path, scratch, stage
from starloom.sources.feeds import Feeds, DataFrameFeeds
from starloom.sources.tables import StagedLoad, Table

logger = logging.getLogger(__name__)

# Arrival time column for sources that do not use ``received_at``.
_ARRIVAL_COLUMNS = {"users": "register_date", "user_transactions": "transaction_date"}


def refresh_warehouse(batch: Feeds, target: str, load_number: int) -> DataFrame:
    """Apply a batch of new raw rows to the whole warehouse, and return kept, removed and added row counts per table.

    Each batch needs a unique positive ``load_number``. Rerunning with the same number resumes an
    interrupted refresh, and is a no-op after a completed one.
    """
    tables = _revisable_tables(batch.spark, target)
    with scratch(batch.spark):
        new_rows = {DIM_ADS.name: ad_dimension(batch.clicks)}
        new_rows[REJECTED_PAYLOADS.name] = screen_payloads(batch.events).rejected
        new_rows |= {name: batch.read(name) for name in SOURCE_COPIES}
        pending_tables = [
            name for name in new_rows if not tables[name].holds(load_number)
        ]
        appends = {
            name: tables[name].prepare(new_rows[name], replaced=[])
            for name in pending_tables
        }
        # After an interrupted run, the dimension may be ahead of the source copies, so its stored rows must be diffed.
        is_new_batch = all(
            name in pending_tables and tables[name].in_step_with(tables[DIM_USER.name])
            for name in SOURCE_COPIES
        )
        changes = (AppendRevision if is_new_batch else Revision)(
            tables, _preview_sources(tables, appends), batch
        ).prepare()
        changes |= {
            name: TableChange(load, removed=0, added=new_rows[name].count())
            for name, load in appends.items()
        }
        for name, change in changes.items():
            tables[name].publish(change.load, load_number)

    def build_report(name: str) -> DataFrame:
        _, removed, added = changes.get(name, (None, 0, 0))
        counts = {
            "kept_rows": F.count("*") - added,
            "removed_rows": lit(removed),
            "added_rows": lit(added),
        }
        return (
            tables[name]
            .read()
            .agg(
                *[count.cast("bigint").alias(label) for label, count in counts.items()]
            )
        )

    derived_tables = [
        name for name in tables if name not in (REJECTED_PAYLOADS.name, *SOURCE_COPIES)
    ]
    return stack({name: build_report(name) for name in derived_tables}, "table_name")


def erase_users(user_ids: DataFrame, target: str) -> DataFrame:
    """Erase the users in the ``user_id`` column from every published table, and return the counts before and after.

    Deletes their accounts, events, rejected events and transactions, plus their clients' clicks unless
    a remaining user shares the client. All facts are updated to match. Rerunning a request resumes an
    interrupted erasure, and is a no-op after a completed one.

    The job cleans up its own intermediate data. Superseded files still contain the erased rows. They are
    logged and listed by :func:`find_orphaned_folders`, and must be deleted to complete the erasure.
    """
    spark = user_ids.sparkSession
    tables = _revisable_tables(spark, target)
    counts_before = {
        name: table.read().count()
        for name, table in tables.items()
        if name != REJECTED_PAYLOADS.name
    }
    with scratch(spark):
        erased_ids = stage(
            user_ids.select(col("user_id").cast("bigint")).dropna().distinct()
        )
        users = Feeds(spark, target).users
        retained_clients = (
            users.join(erased_ids, "user_id", "left_anti")
            .select("client_id")
            .distinct()
        )
        affected_clients = (
            users.join(erased_ids, "user_id", "left_semi")
            .select("client_id")
            .distinct()
        )
        orphaned_clients = stage(
            affected_clients.filter(not_null("client_id")).join(
                retained_clients, "client_id", "left_anti"
            )
        ).toDF("id")
        # Publish accounts last, because a retry needs them to look up the client ids.
        delete_keys = dict.fromkeys(("facebook_ads", "instagram_ads"), orphaned_clients)
        delete_keys |= dict.fromkeys(
            (REJECTED_PAYLOADS.name, "user_events", "user_transactions"), erased_ids
        )
        delete_keys["users"] = erased_ids.toDF("id")

        loads = {
            name: tables[name].prepare_replacement(keys)
            for name, keys in delete_keys.items()
        }
        remaining = _preview_sources(tables, loads)
        deleted = DataFrameFeeds(
            {
                name: stage(filter_by_keys(tables[name].read(), delete_keys[name]))
                for name in SOURCE_COPIES
            }
        )
        corrections = {
            name: change.load
            for name, change in ErasureRevision(tables, remaining, deleted, erased_ids)
            .prepare()
            .items()
        }
        if not deleted.clicks.isEmpty():
            # Rebuild the ad dimension, because it has no client id to delete rows by.
            corrections[DIM_ADS.name] = tables[DIM_ADS.name].prepare(
                ad_dimension(remaining.clicks), replaced=None
            )
        for name, load in (corrections | loads).items():
            tables[name].publish(load)
    logger.warning(
        "Delete these folders to complete the erasure: %s",
        " ".join(find_orphaned_folders(spark, target)),
    )

    def build_report(name: str) -> DataFrame:
        df = tables[name].read()
        rows_before = lit(counts_before[name]).cast("bigint").alias("rows_before")
        return df.agg(
            rows_before,
            F.count("*").alias("rows_after"),
            grand_total(df).alias("total_after"),
        )

    return stack({name: build_report(name) for name in counts_before}, "table_name")


def find_orphaned_folders(spark: SparkSession, target: str) -> list[str]:
    """Return the data folders under ``target`` that no published table references."""
    specs = (*STAR_SCHEMA, DAILY_PAYLOADS, REJECTED_PAYLOADS, *SOURCE_COPIES.values())
    unused = [
        folder for spec in specs for folder in spec.at(spark, target).unused_folders()
    ]
    payload_table = DAILY_PAYLOADS.at(spark, target)
    has_stale_payload_table = (
        payload_table.exists()
        and DAILY_PAYLOADS.name not in stored_tables(spark, target)
    )
    return unused + [payload_table.path] * has_stale_payload_table


def warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = SECOND_BATCH_START,
    payloads: str = "array",
) -> DataFrame:
    """Build the warehouse from the raw rows before ``cutoff`` or with a null date, then refresh it with the rest."""
    feeds = Feeds(spark, source_dir)
    target = target or new_scratch_path(spark, "warehouse")
    initial_batch, incremental_batch = {}, {}
    for name in SOURCE_COPIES:
        df = feeds.read(name)
        arrival_time = col(_ARRIVAL_COLUMNS.get(name, "received_at"))
        initial_batch[name] = df.filter(
            arrival_time.isNull() | (arrival_time < start_of_day(cutoff))
        )
        incremental_batch[name] = df.filter(arrival_time >= start_of_day(cutoff))
    build_with_sources(initial_batch, target, "resume", payloads)
    return refresh_warehouse(DataFrameFeeds(incremental_batch), target, load_number=1)


def _revisable_tables(spark: SparkSession, target: str) -> dict[str, Table]:
    tables = stored_tables(spark, target)
    missing = [
        spec.name
        for spec in (*STAR_SCHEMA, *SOURCE_COPIES.values())
        if spec.name not in tables
    ]
    if missing:
        raise ValueError(
            f"{target} holds no warehouse with source copies: {', '.join(missing)} missing."
        )
    return tables


def _preview_sources(
    tables: Mapping[str, Table], loads: Mapping[str, StagedLoad]
) -> Feeds:
    previews = {name: tables[name].preview(load) for name, load in loads.items()}
    return DataFrameFeeds(
        {name: tables[name].read() for name in SOURCE_COPIES} | previews
    )
