"""Test warehouse loads: worked examples, validation failures, crash recovery and idempotency."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofmonth
from starloom.plans.quality.reconciliation import predict_fanout
from starloom.plans.warehouse import inserts, refresh
from starloom.sources.feeds import Feeds
from starloom.sources.tables import TableExists
from tests import by_hand, datasets
from tests.compare import assert_matches_definition, assert_same_rows, collect_rows
from tests.stops import SimulatedCrash, stop_before_publishing


def january_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    """Write a synthetic four-user dataset small enough to compute every expected table by hand."""
    events = [
        (1, "login", january_timestamp(3, 9), '{"k": 1}'),
        (1, "conversion", january_timestamp(4, 10), '{"k": 2}'),
        (2, "login", january_timestamp(3, 11), '{"k": 3}'),
        (2, "NULL", january_timestamp(10, 12), "{broken"),
        (99, "login", january_timestamp(3, 13), '{"k": 9}'),
    ]
    facebook = [
        (2, "F1", "Desktop", "d1", january_timestamp(7, 23)),
        (20, "F1", "Desktop", "d2", january_timestamp(7, 23)),
        (77, "F1", "iOS", "d3", january_timestamp(8)),
    ]
    instagram = [
        (2, "I1", "IOS", "d4", january_timestamp(8, 8)),
        (40, "I1", "Android", "d5", january_timestamp(11, 8)),
    ]
    return datasets.write(
        tmp_path_factory.mktemp("example"),
        users=[
            (1, 2, "Ana", "Lee", "a@x.test", "F", date(2000, 12, 31), date(2024, 1, 1)),
            (2, 20, "Bo", None, "b@x.test", "M", date(1990, 1, 1), date(2024, 1, 2)),
            (3, None, "Cy", "Ng", None, None, None, date(2024, 1, 3)),
            (4, 40, "Di", "Oz", "d@x.test", "F", date(1980, 6, 15), None),
        ],
        user_transactions=[
            (user, date(2024, 1, day))
            for user, day in [(1, 5), (1, 5), (1, 20), (2, 6), (4, 9)]
        ],
        user_events=[(*row, january_timestamp(31)) for row in events],
        facebook_ads=[(*row, january_timestamp(31)) for row in facebook],
        instagram_ads=[(*row, january_timestamp(31)) for row in instagram],
    )


def test_predict_fanout_is_exact_beyond_64_bits(spark):
    columns = [
        "user_id",
        "event_rows",
        "transaction_rows",
        "facebook_rows",
        "instagram_rows",
    ]
    summary_df = spark.createDataFrame(
        [(1, *[10**7 + 1] * 4), (2, 0, 0, 0, 0)], columns
    )
    expected = [(Decimal((10**7 + 1) ** 4), 1.0), (Decimal(1), 0.0)]
    assert_same_rows(
        predict_fanout(summary_df).select("dim_rows", "dim_share"), expected
    )


def test_refresh_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, example_dir, tmp_path
):
    feeds = Feeds(spark, example_dir)
    late_events_df = feeds.events.filter("user_id = 1 AND event_type = 'login'")
    initial_table = refresh.refresh_daily_events(feeds.events, feeds.users, tmp_path, 1)
    unaffected_files = initial_table.read([date(2024, 1, 4)]).inputFiles()
    with stop_before_publishing(refresh.DAILY_EVENTS), pytest.raises(SimulatedCrash):
        refresh.refresh_daily_events(late_events_df, feeds.users, tmp_path, 2)
    for _ in range(2):
        table = refresh.refresh_daily_events(late_events_df, feeds.users, tmp_path, 2)

    assert table.read([date(2024, 1, 4)]).inputFiles() == unaffected_files
    assert_same_rows(
        table.read().withColumn("event_date", dayofmonth("event_date")),
        [(3, "login", 3, 2, 2), (4, "conversion", 1, 1, 1), (10, "NULL", 1, 1, 1)],
    )


def test_merge_preserves_keys_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    feeds = Feeds(spark, awkward_dir)
    early_filter = "received_at < TIMESTAMP_NTZ '2025-03-01'"
    initial_table = refresh.merge_weekly_ads(
        feeds.clicks.filter(early_filter),
        feeds.events.filter(early_filter),
        feeds.users,
        tmp_path,
        1,
    )
    initial_rows = collect_rows(initial_table.read())
    with stop_before_publishing(refresh.MERGED_WEEKLY_ADS), pytest.raises(
        SimulatedCrash
    ):
        refresh.fact_weekly_ads_merge(spark, awkward_dir, tmp_path)
    assert_same_rows(refresh.MERGED_WEEKLY_ADS.at(spark, tmp_path).read(), initial_rows)

    merged_df = refresh.fact_weekly_ads_merge(spark, awkward_dir, tmp_path)
    assert_matches_definition(merged_df, refresh.fact_weekly_ads_merge, awkward_dir)
    assert_same_rows(
        [row[:4] for row in collect_rows(merged_df) if row[-1] != "inserted"],
        [row[:4] for row in initial_rows],
    )
    assert_same_rows(
        refresh.fact_weekly_ads_merge(spark, awkward_dir, tmp_path),
        collect_rows(merged_df),
    )


def test_late_batch_updates_only_weeks_of_affected_clients(
    spark, example_dir, tmp_path
):
    feeds = Feeds(spark, example_dir)
    initial_table = refresh.merge_weekly_ads(
        feeds.clicks, feeds.events, feeds.users, tmp_path, 1
    )
    unaffected_files = initial_table.read([date(2024, 1, 8)]).inputFiles()
    late_events_df = feeds.events.filter("user_id = 2")
    merged_table = refresh.merge_weekly_ads(
        feeds.clicks.limit(0), late_events_df, feeds.users, tmp_path, 2
    )
    assert merged_table.read([date(2024, 1, 8)]).inputFiles() == unaffected_files
    totals_df = merged_table.read().select("ad_id", "total_clicks", "last_load")
    assert_same_rows(totals_df, [(1, 6, 2), (2, 1, 1), (3, 1, 1), (4, 2, 1)])


def test_typed_insert_matches_decimal_rounding_and_rejects_overflows(
    spark, source_dir, tmp_path
):
    expected_rows, overflow_count = [], 0
    for event in datasets.read(source_dir, "user_events"):
        if event["event_type"] == "conversion":
            amount = by_hand.rounded_json_field(
                event["event_data"], "amount", Decimal("0.01")
            )
            quantity = by_hand.rounded_json_field(
                event["event_data"], "qty", Decimal(1)
            )
            if abs(amount or 0) >= 10**8 or not -(2**31) <= (quantity or 0) < 2**31:
                overflow_count += 1
            else:
                day = event["timestamp"] and event["timestamp"].date()
                expected_rows.append(
                    (
                        event["user_id"],
                        day,
                        amount,
                        None if quantity is None else int(quantity),
                    )
                )

    assert_same_rows(inserts.typed_insert(spark, source_dir, tmp_path), expected_rows)
    assert (
        inserts.REJECTED_CONVERSIONS.at(spark, tmp_path).read().count()
        == overflow_count
        > 0
    )
    with pytest.raises(TableExists):
        inserts.typed_insert(spark, source_dir, tmp_path)
