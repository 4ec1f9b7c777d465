"""Incremental warehouse updates after raw rows are inserted or deleted, without a full rebuild.

The changed rows determine the affected users, ads, weeks and days. Only those keys are recomputed
from the stored source copies, and only files containing a row that actually changed are rewritten.
A row keeps its surrogate id as long as its natural key exists. All tables are staged and validated
before any is published, and recomputing a key is idempotent, so an interrupted revision can be retried.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from starloom.functions.nulls import not_null
from starloom.functions.times import day_of
from starloom.operators.constraints import require_foreign_key, require_primary_key
from starloom.operators.joins import filter_by_keys, prefilter_by_keys, skew_join
from starloom.operators.ordering import (
    aggregate_preceding_rows,
    repeat_with_sequential_id,
    with_sequential_id,
)
from starloom.operators.stacking import stack
from starloom.plans.warehouse import schema
from starloom.plans.warehouse.ad_facts import (
    WEEKLY_KEY,
    ad_fact,
    client_weights,
    event_counts,
    weekly_ad_fact,
    weekly_clicks,
)
from starloom.plans.warehouse.daily_fact import (
    DAILY_KEY,
    daily_counts,
    daily_payloads,
    sized_counts,
    with_arrays,
)
from starloom.plans.warehouse.dimensions import (
    compact_user_dimension,
    screen_payloads,
    user_ad_sources,
)
from starloom.plans.warehouse.inserts import next_key
from starloom.plans.warehouse.user_fact import user_fact
from starloom.session import run_concurrently, stage
from starloom.sources.feeds import Feeds, DataFrameFeeds
from starloom.sources.tables import StagedLoad, Table


class TableChange(NamedTuple):
    """A staged load with its removed and added row counts. An updated row counts as both."""

    load: StagedLoad
    removed: int
    added: int


class Revision:
    """Changes to ``tables`` for the inserted or deleted raw rows in ``changed``, which ``sources`` already reflects."""

    def __init__(self, tables: Mapping[str, Table], sources: Feeds, changed: Feeds):
        self.tables = tables
        self.sources = sources
        self.changed = changed

    def prepare(self) -> dict[str, TableChange]:
        """Stage changes to the user dimension and all facts, or raise on a key constraint violation."""
        require_primary_key(self.sources.users, "user_id")
        user_ids = stage(
            _distinct_keys(
                "user_id",
                *self.changed.user_tables[:3],
                self._owners(self.changed.clicks)
            )
        )
        dim_user, fact_user, ad_facts = run_concurrently(
            user_ids.sparkSession,
            partial(self._user_dimension, user_ids),
            partial(self._user_fact, user_ids),
            self._ad_facts,
        )
        changes = {schema.DIM_USER.name: dim_user, schema.FACT_USER.name: fact_user}
        previews = [
            self.tables[name].preview(change.load) for name, change in changes.items()
        ]
        return changes | ad_facts | self._daily_fact(user_ids, *previews)

    def _owners(self, clients: DataFrame) -> DataFrame:
        return filter_by_keys(
            self.sources.users.select("user_id", "client_id"),
            stage(_distinct_keys("client_id", clients)),
        )

    def _user_dimension(self, user_ids: DataFrame) -> TableChange:
        table, (removed_ids, added_rows) = self.tables[
            schema.DIM_USER.name
        ], self._dimension_difference(user_ids)
        load = table.prepare_replacement(
            removed_ids,
            repeat_with_sequential_id(added_rows, "copies", "id", next_key(table)),
        )
        removed_count = removed_ids.count()
        return TableChange(
            load,
            removed_count,
            added=table.preview(load).count() - table.read().count() + removed_count,
        )

    def _dimension_difference(self, user_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ids to delete from the dimension, and the rows to insert with their ``copies`` count.

        The dimension has no natural key, so the diff compares counts of identical rows before and after.
        """
        table, (accounts, events, *other_sources) = self.tables[
            schema.DIM_USER.name
        ], _filter_sources_by_users(self.sources, user_ids)
        row_struct = struct(*table.schema.names[1:]).alias("row")
        old_rows = stage(
            filter_by_keys(table.read(), user_ids).select("id", row_struct)
        )
        new_rows = compact_user_dimension(
            user_ad_sources(accounts, *other_sources), screen_payloads(events).accepted
        )
        signed_counts = new_rows.select(row_struct, "copies").union(
            old_rows.select("row", lit(-1))
        )
        deltas = stage(
            signed_counts.groupBy("row")
            .agg(F.sum("copies").alias("gain"))
            .filter("gain != 0")
        )

        delete_candidates = skew_join(
            old_rows, deltas.filter("gain < 0"), "row"
        ).withColumn("one", lit(1))
        ranked = aggregate_preceding_rows(
            stage(delete_candidates), ["row"], [desc("id")], newer=(F.sum, "one")
        )
        removed_ids = stage(ranked.filter("coalesce(newer, 0) < -gain").select("id"))
        return removed_ids, deltas.filter("gain > 0").select(
            "row.*", col("gain").alias("copies")
        )

    def _user_fact(self, user_ids: DataFrame) -> TableChange:
        """Recompute user totals, following the dependency on the user whose id equals the client id in both directions."""
        table = self.tables[schema.FACT_USER.name]
        affected_ids = stage(
            _distinct_keys(
                "user_id", user_ids, self._owners(user_ids.toDF("client_id"))
            )
        )
        dependency_ids = (
            skew_join(self.sources.users, affected_ids, "user_id", "left_semi")
            .select("client_id")
            .toDF("user_id")
        )
        recomputed = user_fact(
            *_filter_sources_by_users(
                self.sources,
                stage(_distinct_keys("user_id", affected_ids, dependency_ids)),
            )
        )
        change = _replace_rows_in_scope(
            table, affected_ids, recomputed.join(affected_ids, "user_id", "left_semi")
        )
        require_foreign_key(
            table.preview(change.load), "user_id", self.sources.users, "user_id"
        )
        return change

    def _ad_facts(self) -> dict[str, TableChange]:
        """Recompute ad facts for changed clicks, and for existing clicks whose weight depends on changed users or events."""
        sources, changed = self.sources, self.changed
        active_users = prefilter_by_keys(
            sources.users, stage(_distinct_keys("user_id", changed.events))
        )
        client_ids = stage(_distinct_keys("client_id", changed.users, active_users))
        affected_clicks = changed.clicks.unionByName(
            prefilter_by_keys(sources.clicks, client_ids)
        )
        weekly_keys = stage(
            weekly_clicks(affected_clicks).select(*WEEKLY_KEY).distinct()
        )
        ad_keys = stage(weekly_keys.select("ads_id").distinct())

        weights = client_weights(sources.users, event_counts(sources.events))
        by_ad = ad_fact(filter_by_keys(sources.clicks, ad_keys), weights)
        by_week = weekly_ad_fact(
            filter_by_keys(weekly_clicks(sources.clicks), weekly_keys), weights
        )
        recomputed = {
            schema.FACT_ADS.name: (ad_keys, by_ad),
            schema.FACT_WEEKLY_ADS.name: (weekly_keys, by_week),
        }
        return {
            name: _replace_rows_in_scope(self.tables[name], *keys_and_rows)
            for name, keys_and_rows in recomputed.items()
        }

    def _daily_fact(
        self, user_ids: DataFrame, dim_user: DataFrame, fact_user: DataFrame
    ) -> dict[str, TableChange]:
        fact, payload_table = (
            self.tables.get(spec.name)
            for spec in (schema.FACT_DAILY_EVENTS, schema.DAILY_PAYLOADS)
        )
        event_date = day_of(col("timestamp")).alias("event_date")
        events = self.changed.events.unionByName(
            prefilter_by_keys(self.sources.events, user_ids)
        )
        daily_keys = stage(events.select(event_date, "event_type").distinct())
        payloads = stage(
            daily_payloads(
                filter_by_keys(dim_user.select("*", event_date), daily_keys), fact_user
            )
        )
        if payload_table is None:
            return {fact.spec.name: _replace_payload_arrays(fact, daily_keys, payloads)}
        return {
            payload_table.spec.name: _replace_rows_in_scope(
                payload_table, daily_keys, payloads, [*DAILY_KEY, "event_data"]
            ),
            fact.spec.name: _replace_rows_in_scope(
                fact, daily_keys, daily_counts(payloads).drop("id")
            ),
        }


class AppendRevision(Revision):
    """A revision after a batch has come of which neither the source copies nor the user dimension hold anything.

    A user's rows in the dimension are the product of their ad sources and their events. What a product
    gains follows from its factors, so stored rows are compared only for the users who can lose some.
    """

    def _dimension_difference(self, user_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        previous_feeds = DataFrameFeeds(
            {name: self.tables[name].read() for name in schema.SOURCE_COPIES}
        )
        source_counts = self._ad_source_counts(previous_feeds, user_ids)
        # A user's first event or click replaces their null placeholder rows.
        newly_active = _distinct_keys("user_id", self.changed.events).subtract(
            _distinct_keys("user_id", previous_feeds.events)
        )
        previously_inactive = source_counts.filter("before > 0").join(
            newly_active, "user_id", "left_semi"
        )
        users_to_diff = stage(
            _distinct_keys(
                "user_id", source_counts.filter("gain < 0"), previously_inactive
            )
        )
        append_only_counts = stage(
            filter_by_keys(source_counts, users_to_diff, "left_anti")
        )

        def compute_additions() -> DataFrame:
            new_sources = (
                append_only_counts.filter("gain > 0")
                .drop("before")
                .withColumnRenamed("gain", "copies")
            )
            old_sources = (
                append_only_counts.filter("before > 0")
                .drop("gain")
                .withColumnRenamed("before", "copies")
            )
            events = prefilter_by_keys(
                self.sources.events, stage(_distinct_keys("user_id", new_sources))
            )
            new_events = screen_payloads(self.changed.events).accepted
            return compact_user_dimension(
                new_sources, screen_payloads(events).accepted
            ).unionByName(
                skew_join(
                    old_sources,
                    new_events,
                    "user_id",
                    right_repeats=True,
                    costly_result=True,
                )
            )

        compute_diff = partial(super()._dimension_difference, users_to_diff)
        (removed_ids, replacements), additions = run_concurrently(
            user_ids.sparkSession, compute_diff, compute_additions
        )
        return removed_ids, replacements.unionByName(additions)

    def _ad_source_counts(
        self, previous_feeds: Feeds, user_ids: DataFrame
    ) -> DataFrame:
        """Return the users' ad sources with their pre-batch count (``before``) and the batch's delta (``gain``)."""

        def get_ad_sources(feeds: Feeds) -> DataFrame:
            accounts, _, *other_sources = _filter_sources_by_users(feeds, user_ids)
            return user_ad_sources(accounts, *other_sources)

        old, new = run_concurrently(
            user_ids.sparkSession,
            partial(get_ad_sources, previous_feeds),
            partial(get_ad_sources, self.sources),
        )
        copies = col("copies")
        signed_counts = old.withColumns(
            {"before": copies, "gain": -copies}
        ).unionByName(new.withColumns({"before": lit(0), "gain": copies}))
        sums = [F.sum(name).alias(name) for name in ("before", "gain")]
        return stage(signed_counts.groupBy(*new.drop("copies").columns).agg(*sums))


class ErasureRevision(Revision):
    """A revision for the deletion of entire accounts and of the rows that belong to no remaining account."""

    def __init__(
        self,
        tables: Mapping[str, Table],
        sources: Feeds,
        changed: Feeds,
        user_ids: DataFrame,
    ):
        super().__init__(tables, sources, changed)
        self.user_ids = user_ids

    def _user_dimension(self, user_ids: DataFrame) -> TableChange:
        """Stage the deletion of all the erased users' rows. No other rows are deleted, so no diff is needed."""
        table = self.tables[schema.DIM_USER.name]
        load = table.prepare_replacement(self.user_ids)
        return TableChange(
            load, removed=table.read().count() - table.preview(load).count(), added=0
        )


def _filter_sources_by_users(sources: Feeds, user_ids: DataFrame) -> list[DataFrame]:
    """Return the given users' accounts, and supersets of their events, transactions and clicks."""
    accounts = stage(filter_by_keys(sources.users, user_ids))
    prefiltered = [
        prefilter_by_keys(df, user_ids) for df in (sources.events, sources.transactions)
    ]
    return [
        accounts,
        *prefiltered,
        prefilter_by_keys(sources.clicks, stage(_distinct_keys("client_id", accounts))),
    ]


def _distinct_keys(column: str, *dfs: DataFrame) -> DataFrame:
    keys = stack(
        {str(index): df.select(column) for index, df in enumerate(dfs)}, "origin"
    )
    return keys.select(column).filter(not_null(column)).distinct()


def _replace_payload_arrays(
    table: Table, daily_keys: DataFrame, payloads: DataFrame
) -> TableChange:
    """Stage a replacement of the daily fact's rows for ``daily_keys``, with arrays built from ``payloads``.

    Counts and ids are resolved first, so each array is built in the task that writes it. Arrays are
    compared only where the count is unchanged.
    """
    key = struct(*DAILY_KEY).alias("key")
    old_counts = stage(filter_by_keys(table.read().drop("event_data"), daily_keys))
    new_counts = sized_counts(payloads).select(*old_counts.columns)
    same_count_keys = stage(
        new_counts.drop("id").intersect(old_counts.drop("id")).select(*DAILY_KEY)
    )
    stored = filter_by_keys(table.read(), same_count_keys).select(
        key, col("event_data").alias("stored")
    )
    recomputed = with_arrays(
        new_counts, filter_by_keys(payloads, same_count_keys)
    ).select(key, "event_data")
    # Force a sort-merge join: the arrays compress so well that Spark would underestimate and broadcast them.
    unchanged_keys = stage(
        recomputed.join(stored.hint("merge"), "key")
        .filter("stored = event_data")
        .select("key.*")
    )

    removed, upserts = (
        stage(filter_by_keys(df, unchanged_keys, "left_anti"))
        for df in (old_counts, new_counts.drop("id"))
    )
    with_existing_ids = (
        upserts.select("*", key)
        .join(removed.select(key, "id"), "key", "left")
        .drop("key")
    )
    inserted = with_sequential_id(
        with_existing_ids.filter("id IS NULL").drop("id"),
        "id",
        DAILY_KEY,
        next_key(table),
    )
    replacements = with_arrays(
        with_existing_ids.filter(not_null("id")).unionByName(inserted), payloads
    )
    return TableChange(
        table.prepare_replacement(removed.select("id"), replacements),
        removed.count(),
        upserts.count(),
    )


def _replace_rows_in_scope(
    table: Table,
    scope: DataFrame,
    recomputed: DataFrame,
    key_columns: Sequence[str] = (),
) -> TableChange:
    """Stage ``recomputed`` to replace the rows in ``scope``, matching on ``key_columns`` (default: the scope's columns)."""
    key_columns = key_columns or scope.columns
    id_columns = [name for name in table.schema.names if name not in recomputed.columns]
    key_struct = struct(*key_columns).alias("key")
    row_struct = struct(*recomputed.columns)
    old_rows = filter_by_keys(table.read(), scope).select(
        key_struct, row_struct.alias("old"), *id_columns
    )
    new_rows = recomputed.select(key_struct, row_struct.alias("new"))
    diff = old_rows.join(new_rows, "key", "full").filter("NOT old <=> new")
    diff = stage(diff.withColumn("old", col("old").isNotNull()), table.write_options)

    removed_keys = diff.filter("old").select("key.*")
    upserts = diff.filter(not_null("new")).select("new.*", *id_columns)
    added_count = upserts.count()
    for name in id_columns:
        inserted = with_sequential_id(
            upserts.filter(col(name).isNull()).drop(name),
            name,
            key_columns,
            next_key(table),
        )
        upserts = upserts.filter(not_null(name)).unionByName(inserted)
    return TableChange(
        table.prepare_replacement(stage(removed_keys), upserts),
        removed_keys.count(),
        added_count,
    )
