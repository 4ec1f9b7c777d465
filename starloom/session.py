"""Spark session utilities and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LIGHT_TASK_BYTES = 32 * 1024 * 1024

# Directories created by stage() and checkpoint() within the innermost scratch() block.
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_session(app_name: str = "starloom") -> SparkSession:
    """Return the active session, or create one from the ``spark-submit`` configuration."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and set the checkpoint directory if it is unset.

    On a cluster, ``spark.checkpoint.dir`` must be configured. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staged data and checkpoints created inside the block.

    Use it around work that writes its result to a table; DataFrames backed by staged data are invalid afterwards.
    """
    folders: list[str] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in map(spark._jvm.org.apache.hadoop.fs.Path, folders):
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, making their partitioning and order stable."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    _scratch_folders.get([]).append(
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return checkpointed


def stage(rows: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, using the given write ``options``.

    Unlike a checkpoint, the result has size statistics, which determine whether it is broadcast,
    and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    _scratch_folders.get([]).append(path)
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of ``spark.sql.shuffle.partitions`` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def fits_tasks(rows: DataFrame, num_tasks: int) -> bool:
    """Return whether the estimated size of ``rows`` is under ``LIGHT_TASK_BYTES`` per task."""
    return _estimated_bytes(rows) < num_tasks * LIGHT_TASK_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input, which may be a single row group, across all cores before expensive work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if fits_tasks(rows, parallelism) else rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Results are returned in input order. If a step fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
