import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import build_session
from ledgerflow.sources.store import Store

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny Spark jobs, which do not benefit from large buffers or the optimising JIT compiler.
TEST_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.stage.maxConsecutiveAttempts": "100",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A session that retries failed tasks and stages, as a cluster would."""
    session = build_session("local[*, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """A session with partition coalescing and auto-broadcast joins disabled, so small tables behave like large ones.

    Its time zone has a DST gap at midnight in September 2025, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
