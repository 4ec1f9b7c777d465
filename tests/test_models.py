"""Test ML models for accuracy on held-out data and for data leakage from the cutoff date onward."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from starloom.plans.models import DEFAULT_CUTOFF
from starloom.plans.models.event_volume import (
    daily_event_forecast,
    flag_anomalous_days,
    forecast_volumes,
)
from starloom.plans.models.propensity import (
    FEATURES,
    conversion_propensity,
    fit_propensity_model,
    build_feature_snapshot,
)
from starloom.plans.models.recommendations import (
    _explode_rank_ranges,
    ad_recommendations,
    fit_topic_model,
)
from starloom.plans.models.segments import COUNT_COLUMNS, segment_users, user_segments
from starloom.session import stage
from starloom.sources.feeds import Feeds
from tests import datasets
from tests.compare import assert_same_rows, collect_rows

DAILY_COUNTS_SCHEMA = "event_type string, event_date date, total_events bigint"


def get_row_date(row: dict) -> date | None:
    return (
        row["timestamp"] and row["timestamp"].date()
        if "timestamp" in row
        else row["transaction_date"]
    )


def is_before_cutoff(row: dict) -> bool:
    return get_row_date(row) is not None and get_row_date(row) < DEFAULT_CUTOFF


def clicked_ads(source_dir: str, past: bool) -> dict[int, set[str]]:
    ads_by_client = defaultdict(set)
    for click in datasets.read(source_dir, "facebook_ads") + datasets.read(
        source_dir, "instagram_ads"
    ):
        if (
            None not in (click["id"], click["ads_id"], click["timestamp"])
            and is_before_cutoff(click) == past
        ):
            ads_by_client[click["id"]].add(click["ads_id"])
    return ads_by_client


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (conversion_propensity, "converted"),
        (daily_event_forecast, "actual_events"),
        (ad_recommendations, ""),
    ],
)
def test_predictions_ignore_holdout_and_undated_rows(
    spark, sample_dir, tmp_path, job, outcome
):
    dated_feeds = ("user_events", "user_transactions", "facebook_ads", "instagram_ads")
    history = {
        name: [
            tuple(row.values())
            for row in datasets.read(sample_dir, name)
            if is_before_cutoff(row)
        ]
        for name in dated_feeds
    }
    users = [tuple(row.values()) for row in datasets.read(sample_dir, "users")]
    history_dir = datasets.write(tmp_path, users=users, **history)
    assert_same_rows(
        job(spark, sample_dir).drop(outcome),
        collect_rows(job(spark, history_dir).drop(outcome)),
    )


def test_labels_and_actuals_match_raw_events(spark, source_dir):
    holdout_days = [DEFAULT_CUTOFF + timedelta(offset) for offset in range(28)]
    holdout = [
        event
        for event in datasets.read(source_dir, "user_events")
        if get_row_date(event) in holdout_days
    ]
    converters = {
        event["user_id"] for event in holdout if event["event_type"] == "conversion"
    }
    volumes = Counter((event["event_type"], get_row_date(event)) for event in holdout)
    scores, forecasts = (
        collect_rows(job(spark, source_dir))
        for job in (conversion_propensity, daily_event_forecast)
    )
    assert {(user in converters, converted) for user, _, converted in scores} == {
        (True, True),
        (False, False),
    }
    assert forecasts and all(
        actual == volumes[event_type, day] for event_type, day, _, actual in forecasts
    )


def test_features_include_old_history(spark, tmp_path):
    old_ts = datetime(2023, 3, 1)
    source_dir = datasets.write(
        tmp_path,
        users=[(1, 5, None, None, None, None, None, date(2020, 1, 1))],
        user_events=[
            (1, event_type, old_ts, None, old_ts)
            for event_type in ("login", "conversion")
        ],
        user_transactions=[(1, old_ts.date())],
        facebook_ads=[(5, "A", None, None, old_ts, old_ts)],
    )
    features = build_feature_snapshot(
        *Feeds(spark, source_dir).user_tables, DEFAULT_CUTOFF
    ).first()
    assert [name for name in FEATURES if not features[name]] == [
        "recent_events",
        "recent_clicks",
    ]


def test_propensity_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scores = conversion_propensity(spark, sample_dir).toPandas()
    positives, negatives = (
        scores.probability[scores.converted == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.70
    assert 0.5 <= scores.probability.mean() / scores.converted.mean() <= 2


def test_propensity_scores_all_users_registered_before_cutoff(spark, awkward_dir):
    scores = collect_rows(conversion_propensity(spark, awkward_dir))
    users = datasets.read(awkward_dir, "users")
    assert sorted(user_id for user_id, *_ in scores) == sorted(
        user["id"]
        for user in users
        if user["register_date"] and user["register_date"] < DEFAULT_CUTOFF
    )
    assert all(0 <= probability <= 1 for _, probability, _ in scores)


@pytest.mark.parametrize(
    "examples",
    [[], [(1.0, False)], [(0.0, True), (0.0, False)], [(0.0, False), (9.0, True)]],
)
def test_degenerate_training_sets_yield_valid_probabilities(spark, examples):
    schema = ", ".join([*(f"{name} double" for name in FEATURES), "converted boolean"])
    train_df = spark.createDataFrame(
        [(*[x] * len(FEATURES), label) for x, label in examples], schema
    )
    test_df = spark.createDataFrame([(*[3.0] * len(FEATURES), False)], schema)
    assert 0 <= test_df.select(fit_propensity_model(train_df)).first()[0] <= 1


def test_segments_have_low_inertia_and_match_nearest_centroid(spark, sample_dir):
    users = user_segments(spark, sample_dir).toPandas()
    points = np.log1p(users[list(COUNT_COLUMNS)].to_numpy())
    segments = users.segment.to_numpy()
    assert sorted(set(segments)) == list(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(points)), segments].sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 5, 6, 9])
def test_segment_count_equals_distinct_points_up_to_five(spark, distinct):
    totals = [(0, 0, 0)] * 5_000 + [(10**6 + n, 0, 0) for n in range(1, distinct)]
    segmented_df = segment_users(
        spark.createDataFrame(totals, COUNT_COLUMNS)
    ).distinct()
    assert segmented_df.count() == distinct
    assert {row.segment for row in segmented_df.collect()} == set(
        range(min(distinct, 5))
    )


def test_recommends_up_to_five_unclicked_ads_ranked_by_score(spark, source_dir):
    history = clicked_ads(source_dir, past=True)
    recommendations = defaultdict(list)
    all_ads = set().union(*history.values())
    for client, *entry in sorted(collect_rows(ad_recommendations(spark, source_dir))):
        recommendations[client].append(entry)
    assert recommendations.keys() <= history.keys()
    for client, seen in history.items():
        ranks, ads, scores = (
            [entry[i] for entry in recommendations[client]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(all_ads - seen)) + 1))
        assert len(set(ads)) == len(ads) and set(ads) <= all_ads - seen
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    history = clicked_ads(sample_dir, past=True)
    holdout = clicked_ads(sample_dir, past=False)
    reach = Counter(ad for ads in history.values() for ad in ads)
    popular = sorted(reach, key=lambda ad: (-reach[ad], ad))
    baseline = sum(
        bool(holdout[c] & set([ad for ad in popular if ad not in seen][:5]))
        for c, seen in history.items()
    )
    hits = {
        client
        for client, _, ad, _ in collect_rows(ad_recommendations(spark, sample_dir))
        if ad in holdout[client]
    }
    assert len(hits) >= 1.3 * baseline


def test_large_click_histories_get_unclicked_ads_without_partition_skew(
    spark, tmp_path
):
    clicks = [
        (client, ad)
        for client, ads in {1: range(2_997), 2: range(2, 3_000)}.items()
        for ad in ads
    ]
    ts = datetime(2025, 1, 1)
    source_dir = datasets.write(
        tmp_path, facebook_ads=[(c, str(ad), None, None, ts, ts) for c, ad in clicks]
    )
    result_df = ad_recommendations(spark, source_dir).select("client_id", "ads_id")
    assert_same_rows(
        result_df, [(1, "2997"), (1, "2998"), (1, "2999"), (2, "0"), (2, "1")]
    )

    ranks_df = _explode_rank_ranges(
        spark.sql("SELECT 1 AS client_id, 7 AS first, 9000 AS places")
    )
    rows = collect_rows(ranks_df.select("place", spark_partition_id()))
    assert sorted(rank for rank, _ in rows) == list(range(7, 9_007))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 4_500


@pytest.mark.usefixtures("cluster_plans")
def test_fit_topic_model_does_not_shuffle_a_vector_per_click(spark, shuffled_bytes):
    clicks_df = spark.range(40_000).selectExpr(
        "id DIV 4 AS client_id", "string(pmod(hash(id), 200)) AS ads_id"
    )
    history_df = stage(clicks_df.distinct())
    assert (
        shuffled_bytes(lambda: fit_topic_model(history_df, tolerance=1e9))
        < 40_000 * 125
    )


def test_forecast_learns_weekly_seasonality_from_old_history(spark):
    def get_volume(day: date) -> int:
        return 9_000 if day.weekday() == 6 and day < date(2024, 9, 1) else 3_000

    counts = [
        ("view", day, get_volume(day))
        for day in (DEFAULT_CUTOFF - timedelta(lag) for lag in range(1, 600))
    ]
    rows = collect_rows(
        forecast_volumes(
            spark.createDataFrame(counts, DAILY_COUNTS_SCHEMA), DEFAULT_CUTOFF
        )
    )
    by_weekday = {day.weekday(): forecast for _, day, forecast, _ in rows}
    assert by_weekday[6] > 2 * by_weekday[0]


def test_forecast_beats_recent_mean_baseline(spark, data_dir):
    source_dir = f"{data_dir}/sf0.1"
    events = [
        event
        for event in datasets.read(source_dir, "user_events")
        if is_before_cutoff(event)
    ]
    recent_counts = Counter(
        event["event_type"]
        for event in events
        if get_row_date(event) >= DEFAULT_CUTOFF - timedelta(28)
    )
    rows = collect_rows(daily_event_forecast(spark, source_dir))
    assert len(rows) == 28 * len({event["event_type"] for event in events} - {None})
    total_abs_error = sum(abs(forecast - actual) for *_, forecast, actual in rows)
    assert total_abs_error <= 0.9 * sum(
        abs(recent_counts[event_type] / 28 - actual) for event_type, *_, actual in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark):
    def get_volume(day: date) -> int:
        return 3_000 if day.weekday() >= 5 else 1_000

    days = [DEFAULT_CUTOFF - timedelta(lag) for lag in range(1, 200)]
    counts = [
        ("view", day, get_volume(day) * (50 if day == days[3] else 1)) for day in days
    ] + [("gone", days[-1], 9)]
    rows = collect_rows(
        forecast_volumes(
            spark.createDataFrame(counts, DAILY_COUNTS_SCHEMA), DEFAULT_CUTOFF
        )
    )
    assert len(rows) == 56
    assert all(
        forecast == pytest.approx(get_volume(day) * (event_type == "view"))
        for event_type, day, forecast, _ in rows
    )


def test_forecast_from_a_single_day(spark):
    counts_df = spark.createDataFrame(
        [("view", DEFAULT_CUTOFF - timedelta(1), 4)], DAILY_COUNTS_SCHEMA
    )
    assert [
        row.forecast for row in forecast_volumes(counts_df, DEFAULT_CUTOFF).collect()
    ] == pytest.approx([4] * 28)


@pytest.mark.parametrize(
    ("baseline", "today", "anomaly"),
    [((9, 11), 13, "none"), ((9, 11), 14, "high"), ((5, 5), 4, "low")],
)
def test_anomaly_threshold_is_exclusive(spark, baseline, today, anomaly):
    counts = [
        ("view", date(2025, 1, 1 + n), count)
        for n, count in enumerate([*baseline * 14, today])
    ]
    (row,) = flag_anomalous_days(
        spark.createDataFrame(counts, DAILY_COUNTS_SCHEMA)
    ).collect()
    assert row.anomaly == anomaly
