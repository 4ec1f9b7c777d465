"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from starloom.functions.json_text import is_json
from starloom.operators.joins import skew_join
from starloom.plans.marketing.attribution import get_client_conversions
from starloom.plans.marketing.volumes import top_ads_per_week
from starloom.plans.users.activity import user_engagement
from starloom.sources.feeds import Feeds


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_predicates_are_pushed_down(spark, sample_dir, plan_of):
    feeds = Feeds(spark, sample_dir)
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*",
            plan_of(get_client_conversions(feeds.events, feeds.users)),
        )
    )
    assert (
        "EqualTo(event_type,conversion)" in pushed_filters
        and "IsNotNull(timestamp)" in pushed_filters
    )


def test_unused_columns_are_pruned(spark, sample_dir, plan_of):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of(user_engagement(spark, sample_dir)))
    )
    assert "user_id" in read_schemas and not re.search(
        "event_data|email|device_id|received_at", read_schemas
    )


def test_json_validation_avoids_python_udfs(spark, sample_dir, plan_of):
    events_df = Feeds(spark, sample_dir).events
    assert not re.search(
        "Python|Arrow", plan_of(events_df.filter(is_json(events_df.event_data)))
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(top_ads_per_week(spark, sample_dir))


def test_skew_join_broadcasts_only_when_right_side_is_small(spark, plan_of):
    left_df = spark.range(1_000)
    assert "BroadcastHashJoin" in plan_of(
        skew_join(left_df, spark.range(1_000), "id", "left")
    )
    assert "Broadcast" not in plan_of(
        skew_join(left_df, spark.range(10**9), "id", "left")
    )
