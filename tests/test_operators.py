"""Test the skew-resistant operators against the equivalent plain joins and window functions."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    make_dt_interval,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starloom.operators import joins
from starloom.operators.components import connected_components
from starloom.operators.constraints import (
    coerce_by_position,
    foreign_key_violations,
    primary_key_violations,
)
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.joins import HotKeys, skew_join
from starloom.operators.ordering import (
    aggregate_preceding_rows,
    repeat_with_sequential_id,
    with_sequential_id,
)
from starloom.operators.overlap import _generate_candidate_pairs, find_overlapping_sets
from starloom.operators.percentiles import exact_percentile
from starloom.operators.temporal import merge_intervals
from starloom.session import stage
from tests import by_hand
from tests.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("cluster_plans")


def largest_partition_share(df) -> float:
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


def keyed(spark, num_rows: int, hot_key: str, value_col: str):
    """Build a skewed DataFrame where 50% of rows have ``hot_key`` and another 10% have a null key."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 10 != 1 THEN id % 97 END"
    return spark.range(num_rows, numPartitions=8).selectExpr(
        f"{key_expr} AS key", f"id % 1000 AS {value_col}"
    )


@pytest.mark.parametrize(
    ("how", "right_repeats"),
    [
        ("inner", False),
        ("left", False),
        ("left_semi", False),
        ("left_anti", False),
        ("inner", True),
        ("left", True),
    ],
)
def test_skew_join_matches_plain_join(spark, how, right_repeats):
    left_df = keyed(spark, 600, "3", "x")
    right_df = keyed(spark, 20, "5", "y").union(keyed(spark, 20, "3", "y"))
    joined_df = skew_join(left_df, right_df, "key", how, right_repeats)
    assert joined_df.columns == left_df.join(right_df, "key", how).columns
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))


@pytest.mark.parametrize("hot", ["3", "NULL"])
def test_skew_join_distributes_left_hot_key(spark, hot):
    left_df = keyed(spark, 40_000, hot, "x")
    right_df = spark.range(100).selectExpr("id AS key", "-id AS y")
    assert largest_partition_share(left_df.join(right_df, "key", "left")) > 0.5
    assert largest_partition_share(skew_join(left_df, right_df, "key", "left")) < 0.4


def test_skew_join_distributes_right_hot_key(spark):
    left_df = spark.range(100).selectExpr("id AS key")
    right_df = keyed(spark, 40_000, "3", "y")
    assert (
        largest_partition_share(
            skew_join(left_df, right_df, "key", "left", right_repeats=True)
        )
        < 0.4
    )


@pytest.mark.parametrize("kind", ["bigint", "string", "decimal(10, 0)"])
def test_detects_hot_keys_when_cardinality_exceeds_sketch_size(spark, kind):
    key_expr = f"CAST(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 12 = 1 THEN -2 ELSE id END AS {kind}) AS key"
    grids_df = HotKeys(
        spark.range(300_000, numPartitions=8).selectExpr(key_expr), "key"
    ).grids()
    assert {
        int(key): salts for key, salts, _ in collect_rows(grids_df)
    } == pytest.approx({-1: 43, -2: 11}, abs=1)


def test_hot_keys_are_cached_and_wrong_estimates_do_not_change_results(spark):
    left_df = keyed(spark, 600, "3", "x")
    right_df = spark.range(50).selectExpr("id AS key", "-id AS y")
    wrong_hot_keys = HotKeys(keyed(spark, 600, "5", "x"), "key")
    assert wrong_hot_keys.grids() is wrong_hot_keys.grids()
    joined_df = skew_join(left_df, right_df, "key", "left", hot_keys=wrong_hot_keys)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", "left")))


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_sequential_ids_follow_sort_order_across_partitions(spark):
    numbered_df = with_sequential_id(
        keyed(spark, 5_000, "3", "x").select("key"), "n", ["key"], start=10
    )
    rows = sorted(collect_rows(numbered_df))
    assert [n for n, _ in rows] == list(range(10, 5_010))
    assert [key for _, key in rows] == sorted(
        (key for _, key in rows), key=lambda key: (key is None, key)
    )
    assert largest_partition_share(numbered_df) < 0.4


def test_sequential_ids_skip_empty_partitions_and_are_stable_under_filters(spark):
    numbered_df = with_sequential_id(
        spark.range(800, numPartitions=8).filter("id % 300 < 50"), "n"
    )
    all_rows = collect_rows(numbered_df)
    assert sorted(n for n, _ in all_rows) == list(range(1, 151))
    assert_same_rows(
        numbered_df.filter("id % 2 = 1"), [row for row in all_rows if row[1] % 2]
    )


def test_sequential_ids_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    numbered_df = with_sequential_id(
        spark.range(500).repartition(3).sortWithinPartitions(rand()), "n"
    )
    assert_same_rows(
        numbered_df.mapInArrow(fail_first_attempt, numbered_df.schema),
        collect_rows(numbered_df),
    )


def test_repeated_rows_get_sequential_ids_without_partition_skew(spark):
    input_df = spark.createDataFrame(
        [("a", 100_001), ("b", 1), (None, 2)], "x string, copies bigint"
    )
    repeated_df = repeat_with_sequential_id(input_df, "copies", "n")
    rows = collect_rows(repeated_df)
    assert sorted(n for n, _ in rows) == list(range(1, 100_005))
    assert Counter(x for _, x in rows) == {"a": 100_001, "b": 1, None: 2}
    assert largest_partition_share(repeated_df) < 0.4


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, keys):
    df = keyed(spark, 1_000, "3", "x").withColumn(
        "v", when(col("x") % 7 != 0, col("x") * 37 % 101)
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc("x"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = aggregate_preceding_rows(
        df, keys, [desc("x")], total=(F.sum, "v"), least=(F.min, "v")
    )
    assert_same_rows(
        result_df,
        collect_rows(df.select("*", F.sum("v").over(window), F.min("v").over(window))),
    )


def test_merge_intervals_merges_at_max_gap_and_handles_nested_intervals(spark):
    def make_intervals_df(rows, *columns):
        origin = lit("2025-01-01").cast("timestamp_ntz")
        bounds = {
            name: origin + make_dt_interval(secs=col(name))
            for name in ("started_at", "ended_at")
        }
        return spark.createDataFrame(rows, columns).withColumns(bounds)

    intervals = [
        (1, 0, 0, 1),
        (1, 60, 500, 1),
        (1, 200, 210, 1),
        (1, 560, 560, 1),
        (1, 621, 621, 1),
        (2, 0, 0, 1),
    ]
    merged_df = merge_intervals(
        make_intervals_df(intervals, "key", "started_at", "ended_at", "n"),
        ["key"],
        timedelta(seconds=60),
        ["n"],
    )
    expected = [(1, 1, 0, 560, 4), (1, 2, 621, 621, 1), (2, 1, 0, 0, 1)]
    assert_same_rows(
        merged_df, collect_rows(make_intervals_df(expected, *merged_df.columns))
    )


@pytest.mark.parametrize(
    ("percent", "sortable"),
    [(0, 999), (50, 999), (99, 999), (100, 999), (50, 1), (99, 20)],
)
def test_exact_percentile(spark, percent, sortable):
    rng = random.Random(percent)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randint(0, 63))
            for _ in range(700)
        ]
        + [-(2**63)],
        "narrow": [10**17 + rng.randint(0, 50) for _ in range(200)],
        "clustered": [
            10**17 + 10 ** rng.choice([1, 6, 11, 14]) + rng.randint(0, 9)
            for _ in range(200)
        ],
        "single": [0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("nulls", None)]
    df = spark.createDataFrame(rows, "name string, v bigint")
    result_df = exact_percentile(df, ["name"], "v", percent, "p", sortable)
    assert dict(collect_rows(result_df)) == {
        name: min(
            v
            for v in values
            if 100 * sum(other <= v for other in values) >= percent * len(values)
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize("finishing_edges", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_self_loops(spark, finishing_edges):
    nodes = random.Random(3).sample(range(-5_000, 5_000), 330)
    chain = nodes[:200]
    star = nodes[200:327]
    pair = nodes[327:329]
    loop = nodes[329:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(node, star[9]) for node in star],
        pair,
        pair[::-1],
        loop * 2,
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "x bigint, y bigint"), finishing_edges
    )
    assert_same_rows(
        result_df,
        [
            (node, min(group), len(group))
            for group in (chain, star, pair, loop)
            for node in group
        ],
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_overlapping_sets_with_high_frequency_members(spark, block_size):
    rng = random.Random(5)
    sets = {
        n: {-1, rng.choice([-1, -2, -3]), *rng.choices(range(40), k=rng.randint(0, 4))}
        for n in range(50)
    }
    memberships_df = spark.createDataFrame(
        [(n, member) for n in sets for member in sets[n]], "s int, m int"
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a in sets
        for b in sets
        if a < b
    ]
    assert_same_rows(
        find_overlapping_sets(memberships_df, "s", "m", block_size),
        [pair for pair in pairs if pair[2] > 1],
    )


def test_high_frequency_members_yield_all_pairs_without_partition_skew(spark):
    memberships_df = spark.range(4_000).selectExpr(
        "id div 2 AS set", "id % 2 AS member"
    )
    pairs_df = find_overlapping_sets(memberships_df, "set", "member").filter(
        "set_a < set_b AND shared = 2"
    )
    assert pairs_df.count() == 2_000 * 1_999 // 2
    candidates_df = _generate_candidate_pairs(
        memberships_df.filter("member = 0").withColumn("degree", lit(2_000)),
        block_size=100,
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            candidates_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2_000 * 1_999 // 2 and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("limit", [0, 1, 2])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    left, right = (
        {"".join(rng.choices("ab🙂", k=rng.randint(0, max_len))) for _ in range(150)}
        for max_len in (9, 6)
    )
    distances = [
        (a, b, by_hand.bounded_edit_distance(limit, a, b)) for a in left for b in right
    ]
    dfs = [
        spark.createDataFrame([(text,) for text in side], "text string")
        for side in (left, right)
    ]
    assert_same_rows(
        edit_distance_join(*dfs, limit),
        [pair for pair in distances if pair[2] <= limit],
    )


def test_detects_primary_and_foreign_key_violations(spark):
    keys_df = spark.createDataFrame([(1,), (1,), (2,), (99,), (None,)], "id bigint")
    parent_df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "parent bigint")
    assert_same_rows(
        primary_key_violations(keys_df, "id"), [(1, "repeated", 2), (None, "null", 1)]
    )
    assert_same_rows(
        foreign_key_violations(keys_df, "id", parent_df, "parent"), [(99, 1)]
    )


def test_coerce_by_position_fills_omitted_columns_with_null(spark):
    df = spark.createDataFrame(
        [("2.5", "x"), ("300", "y"), (None, None)], "label string, size string"
    )
    schema = StructType.fromDDL("label string, other date, size tinyint")
    accepted_df, rejected_df = coerce_by_position(df, schema, ["size", "label"])
    assert_same_rows(accepted_df, [("x", None, 3), (None, None, None)])
    assert_same_rows(rejected_df, [("300", "y", "size does not fit tinyint")])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_on_computed_key_without_nulls_or_skew(spark, how):
    hashed_df = stage(spark.range(500)).withColumn("key", xxhash64("id"))
    joined_df = skew_join(
        hashed_df,
        stage(hashed_df.withColumnRenamed("id", "partner")),
        "key",
        how,
        right_repeats=True,
    )
    assert_same_rows(
        joined_df.select("id", "partner").distinct(), [(i, i) for i in range(500)]
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_avoids_shuffling_unmatched_rows(spark, shuffled_bytes, how):
    df = spark.range(50_000).selectExpr("id", "sha2(string(id), 512) AS text")
    assert (
        shuffled_bytes(lambda: stage(joins.filter_by_keys(df, spark.range(100), how)))
        < 50_000 * 128 / 20
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_filter_by_keys_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    values = [None, -3, -3, *range(300)]
    keys = [None, -3, -3, *range(0, 300, 4)]
    df = spark.createDataFrame(
        [("x", value) for value in values], "text string, id bigint"
    )
    keys_df = spark.createDataFrame([(value,) for value in keys], "id int")
    assert_same_rows(
        joins.filter_by_keys(df, keys_df),
        [("x", value) for value in values if value in keys],
    )
    assert_same_rows(
        joins.filter_by_keys(df, keys_df, "left_anti"),
        [("x", value) for value in values if value not in keys],
    )
    assert {
        value for _, value in collect_rows(joins.prefilter_by_keys(df, keys_df))
    } >= set(keys)
