"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        # Compilation dominates runtime on small tables, so limit JIT optimization and reuse generated code.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Daylight saving time exposes arithmetic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Update metrics after every task so that tests read current values.
        .config("spark.ui.liveUpdate.period", "0")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_plans(spark):
    """Disable automatic broadcast joins and partition coalescing so small inputs get large-scale query plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists files added to the checkpoint directory since the test started."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.rglob("*"))
    return lambda: [
        path
        for path in checkpoint_dir.rglob("*")
        if path not in existing_paths and path.is_file()
    ]


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("awkward"), **datasets.awkward())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request):
    """Provide the sample tables with default query plans, and the edge-case tables with large-scale plans."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_plans")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs a job and reports its shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(job) -> int:
        bytes_before = get_total_shuffle_bytes()
        job()
        return get_total_shuffle_bytes() - bytes_before

    return measure
