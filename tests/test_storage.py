"""Test table storage, raw feed validation and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starloom.operators.constraints import ConstraintViolation
from starloom.session import (
    checkpoint,
    new_scratch_path,
    scratch,
    shared_folder,
    run_concurrently,
    stage,
)
from starloom.sources.feeds import Feeds, SchemaMismatch
from starloom.sources.tables import TableExists, TableSpec
from starloom.sources.versions import ConcurrentWrite, VersionLog
from tests.compare import assert_same_rows
from tests.stops import SimulatedCrash

KEYED = TableSpec("keyed", "id bigint", primary_key="id")
DAILY = TableSpec("daily", "day date, n bigint", partition_by="day")
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


def stored_ids(spark, target_dir) -> list[int]:
    """Return the table's sorted IDs, checking that the table API, the catalog and a direct Parquet read agree."""
    table = KEYED.at(spark, target_dir)
    dfs = (
        table.read(),
        spark.table(table.name),
        spark.read.parquet(f"{target_dir}/keyed"),
    )
    (ids,) = {tuple(sorted(row.id for row in df.collect())) for df in dfs}
    return list(ids)


def test_create_fails_on_existing_table_even_if_empty(spark, tmp_path):
    KEYED.at(spark, tmp_path).create(spark.range(0))
    with pytest.raises(TableExists):
        KEYED.at(spark, tmp_path).create(spark.range(2))


def test_append_is_idempotent_per_batch_id_even_after_compaction(spark, tmp_path):
    for batch_id in (0, 0, 1, 0, 3, 2, 3):
        KEYED.at(spark, tmp_path).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert stored_ids(spark, tmp_path) == [0, 1, 2, 3]
    table = KEYED.at(spark, tmp_path).compact().append(spark.range(9, 10), batch=1)
    assert stored_ids(spark, tmp_path) == [0, 1, 2, 3]
    assert spark.read.parquet(*table.unused_folders()).count() == 4


@pytest.mark.parametrize("key", ["1", "NULL"])
def test_primary_key_violation_rejects_entire_append(spark, tmp_path, key):
    table = KEYED.at(spark, tmp_path).create(spark.range(2))
    with pytest.raises(ConstraintViolation):
        table.append(spark.sql(f"SELECT explode(array(5, {key})) AS id"))
    assert stored_ids(spark, tmp_path) == [0, 1]


def test_failed_overwrite_leaves_table_unchanged(spark, tmp_path):
    table = KEYED.at(spark, tmp_path).create(spark.range(2))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert stored_ids(spark, tmp_path) == [0, 1]


def test_self_overwrite_succeeds_and_retains_old_files(spark, tmp_path):
    table = KEYED.at(spark, tmp_path).create(spark.range(2))
    assert stored_ids(spark, tmp_path) == [0, 1]
    table.overwrite(table.read().selectExpr("id + 10 AS id"))
    assert stored_ids(spark, tmp_path) == [10, 11]
    (unused_dir,) = table.unused_folders()
    assert_same_rows(spark.read.parquet(unused_dir), [(0,), (1,)])


@pytest.mark.parametrize("renames", range(4))
def test_publish_is_atomic_on_crash_between_renames(
    spark, tmp_path, monkeypatch, renames
):
    table = KEYED.at(spark, tmp_path).create(spark.range(2))
    rename = VersionLog._move
    allowed = iter(range(renames))

    def rename_or_crash(*args):
        if next(allowed, None) is None:
            raise SimulatedCrash("stopped by the test")
        return rename(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(VersionLog, "_move", rename_or_crash)
        table.overwrite(spark.range(5, 6), batch=7)
    assert stored_ids(spark, tmp_path) == ([5] if renames else [0, 1])
    assert KEYED.at(spark, tmp_path).holds(7) == (renames > 0)


def test_uses_latest_version_after_old_log_entry_expires(spark, tmp_path):
    for batch_id in range(3):
        KEYED.at(spark, tmp_path).append(spark.range(batch_id, batch_id + 1), batch_id)
    min(tmp_path.glob("_state/keyed/versions/*.json")).unlink()
    KEYED.at(spark, tmp_path).append(spark.range(9, 10), batch=2).append(
        spark.range(3, 4), batch=3
    )
    assert stored_ids(spark, tmp_path) == [0, 1, 2, 3]


def test_replacing_rows_rewrites_only_affected_files(spark, tmp_path):
    table = KEYED.at(spark, tmp_path).create(spark.range(6, numPartitions=3))
    original_files = set(table.read().inputFiles())
    table.publish(table.prepare_replacement(spark.range(2, 3), spark.range(9, 10)))
    assert stored_ids(spark, tmp_path) == [0, 1, 3, 4, 5, 9]
    assert len(original_files & set(table.read().inputFiles())) == 2


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = KEYED.at(spark, tmp_path)
    second_writer = KEYED.at(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWrite):
        second_writer.append(spark.range(5, 6))
    assert stored_ids(spark, tmp_path) == [0]


def test_overwrites_only_specified_partitions(spark, tmp_path):
    table = DAILY.at(spark, tmp_path)
    table.create(
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAILY.columns)
    )
    unaffected_files = table.read([MONDAY]).inputFiles()
    table.overwrite_partitions(
        spark.createDataFrame([(None, 4)], DAILY.columns), [None, TUESDAY]
    )
    assert_same_rows(DAILY.at(spark, tmp_path).read(), [(MONDAY, 1), (None, 4)])
    assert table.read([MONDAY]).inputFiles() == unaffected_files
    table.append(spark.createDataFrame([(MONDAY, 5)], DAILY.columns))
    assert_same_rows(
        spark.table(table.name).select("day", "n"),
        [(MONDAY, 1), (MONDAY, 5), (None, 4)],
    )
    assert_same_rows(
        spark.read.parquet(*table.unused_folders()).select("day", "n"),
        [(TUESDAY, 2), (None, 3)],
    )


@pytest.mark.parametrize(
    "columns",
    [["id AS user_id"], ["id AS user_id", "'2025-01-01' AS transaction_date"]],
)
def test_missing_or_mistyped_source_column_raises_schema_mismatch(
    spark, tmp_path, columns
):
    feeds = Feeds(spark, tmp_path)
    spark.range(1).selectExpr(*columns).write.parquet(feeds.path("user_transactions"))
    with pytest.raises(SchemaMismatch, match="transaction_date should be date"):
        feeds.read("user_transactions")


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_context_cleans_up_only_its_own_files(spark, new_scratch):
    outer_df = stage(spark.range(3))
    files_before = new_scratch()
    with scratch(spark):
        run_concurrently(
            spark, lambda: stage(spark.range(3)), lambda: checkpoint(spark.range(3))
        )
        assert len(new_scratch()) > len(files_before)
    assert new_scratch() == files_before and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
