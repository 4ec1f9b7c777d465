"""Test that streaming jobs produce the same table regardless of input order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.ingestion.scraping import REJECTED_ROWS
from starloom.sources.feeds import StreamingFeeds
from starloom.streaming import clicks, conversions, events, pages
from starloom.streaming.runner import run_available_now
from tests import by_hand, datasets
from tests.compare import assert_matches_definition, assert_same_rows
from tests.stops import stop_before_publishing

AD_FEEDS = ("facebook_ads", "instagram_ads")
STREAMS = [
    (clicks.stream_dim_ads, None, AD_FEEDS),
    (clicks.stream_weekly_ads, clicks.WEEKLY_AD_TOTALS, AD_FEEDS),
    (clicks.stream_click_bursts, clicks.CLICK_RUNS, AD_FEEDS),
    (events.stream_daily_events, events.DAILY_EVENT_COUNTS, ("user_events",)),
    (events.stream_user_activity, events.USER_ACTIVITY, ("user_events",)),
    (events.stream_event_dedup, events.UNIQUE_EVENTS, ("user_events",)),
    (
        conversions.stream_click_conversions,
        conversions.CLICK_CONVERSIONS,
        (*AD_FEEDS, "user_events"),
    ),
]


def delete_last_commit(target_dir: Path) -> None:
    """Delete the latest checkpoint commit so Spark replays the batch, simulating a crash just after its write."""
    last_commit = max(
        target_dir.glob("_state/*/checkpoint/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    last_commit.unlink()


def run_with_interruptions(spark, job, spec, streamed, base_dir: Path):
    """Stream the input in three randomized chunks, simulating a crash after one batch write and before another."""
    tables = datasets.awkward()
    target_dir = base_dir / "target"
    source_dir = datasets.write(
        base_dir / "raw", **{n: rows for n, rows in tables.items() if n not in streamed}
    )
    for chunk in range(3):
        for name in streamed:
            datasets.add_file(
                source_dir,
                name,
                random.Random(0).sample(tables[name], len(tables[name]))[chunk::3],
            )
        if chunk == 1:
            delete_last_commit(target_dir)
        if chunk == 2 and spec:
            with stop_before_publishing(spec), pytest.raises(
                StreamingQueryException, match="stopped by the test"
            ):
                job(spark, source_dir, target_dir)
        result_df = job(spark, source_dir, target_dir)
    return result_df


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(
    ("job", "spec", "streamed"), STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_interrupted_stream_matches_sql_definition(
    spark, awkward_dir, tmp_path, new_scratch, job, spec, streamed
):
    assert_matches_definition(
        run_with_interruptions(spark, job, spec, streamed, tmp_path), job, awkward_dir
    )
    assert new_scratch() == []


def test_interrupted_page_stream_writes_valid_and_rejected_rows_exactly_once(
    spark, awkward_dir, tmp_path
):
    result_df = run_with_interruptions(
        spark, pages.stream_country_ingest, pages.COUNTRY_ROWS, ["html_pages"], tmp_path
    )
    geocodes = by_hand.latest_geocodes(awkward_dir)
    geocoded_rows = [
        row
        for row in by_hand.parse_source_pages(awkward_dir)
        if row["country"] in geocodes
    ]
    assert_same_rows(
        result_df,
        [
            (r["page_id"], r["row_index"], r["country"], *geocodes[r["country"]])
            for r in geocoded_rows
        ],
    )
    rejected_df = REJECTED_ROWS.at(spark, tmp_path / "target").read()
    assert rejected_df.count() == rejected_df.distinct().count() > 0


def test_multiple_micro_batches_in_one_run(spark, awkward_dir, tmp_path):
    run_available_now(
        clicks.click_runs_writer(
            StreamingFeeds(spark, awkward_dir, files_per_batch=1).clicks, tmp_path
        )
    )
    assert clicks.CLICK_RUNS.at(spark, tmp_path).holds(2)
    bursts_df = clicks.stream_click_bursts(spark, awkward_dir, tmp_path)
    assert not bursts_df.isEmpty()
    assert_matches_definition(bursts_df, clicks.stream_click_bursts, awkward_dir)


def test_activity_table_has_one_row_per_user_after_every_batch(spark, tmp_path):
    source_dir = datasets.write(tmp_path / "raw")
    for chunk in range(3):
        datasets.add_file(
            source_dir, "user_events", datasets.awkward()["user_events"][chunk::3]
        )
        events.stream_user_activity(spark, source_dir, tmp_path)
        stored_df = spark.read.parquet(f"{tmp_path}/user_activity").drop("bucket")
        assert_matches_definition(stored_df, events.stream_user_activity, source_dir)


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        (events.stream_daily_events, "user_events", "event_data"),
        (events.stream_user_activity, "user_events", "timestamp"),
        (clicks.stream_dim_ads, "instagram_ads", "id"),
    ],
)
def test_stream_fails_on_missing_column_and_recovers_once_fixed(
    spark, tmp_path, job, name, column
):
    source_dir = datasets.write(tmp_path / "raw", **datasets.awkward())
    file = datasets.list_parquet_files(source_dir, name)[1]
    original_table = pq.read_table(file)
    pq.write_table(original_table.drop_columns(column), file)
    with pytest.raises(
        StreamingQueryException,
        match=f"{name}: {column} is missing in .*{Path(file).name}",
    ):
        job(spark, source_dir, tmp_path)
    pq.write_table(original_table, file)
    assert_matches_definition(job(spark, source_dir, tmp_path), job, source_dir)


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (clicks.stream_click_bursts, clicks.CLICK_RUNS),
        (events.stream_event_dedup, events.UNIQUE_EVENTS),
    ],
)
def test_late_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, job, spec
):
    def add_source_files(timestamps: list[datetime]) -> None:
        datasets.add_file(
            source_dir,
            "facebook_ads",
            [(7, "A", "TV", "d", ts, ts) for ts in timestamps],
        )
        datasets.add_file(
            source_dir, "user_events", [(7, "login", ts, "{}", ts) for ts in timestamps]
        )

    source_dir = datasets.write(tmp_path / "raw")
    noon = datetime(2025, 1, 1, 12)
    add_source_files(
        [
            noon + timedelta(day, seconds)
            for day in range(30)
            for seconds in (0, 10, 100, 110)
        ]
    )
    job(spark, source_dir, tmp_path)
    files = tmp_path.glob(f"{spec.name}/*/*.parquet")
    unaffected_files = {
        file: file.read_bytes()
        for file in files
        if file.parent.name != "day=2025-01-03"
    }
    for file in unaffected_files:
        # Temporarily corrupt the file so the batch fails if it reads it.
        file.write_bytes(b"unreadable")
    add_source_files([noon + timedelta(2, seconds) for seconds in (10, 55)])
    job(spark, source_dir, tmp_path)

    assert len(unaffected_files) == 29 and all(
        file.exists() for file in unaffected_files
    )
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    result_df = job(spark, source_dir, tmp_path)
    assert not result_df.isEmpty()
    assert_matches_definition(result_df, job, source_dir)
