import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastemesh import settings
from tastemesh.session import build_session, configure
from tests import hubs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Small jobs finish before the JVM's optimizing compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Tests that count rows need the metrics of all their stages.
        "spark.ui.retainedJobs": "4000",
        "spark.ui.retainedStages": "8000",
        # Fail any test that runs an accidental cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    session = build_session("tastemesh tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def touchy_spark(spark) -> SparkSession:
    """Return a session with low thresholds, so that small test inputs exercise the hot-key code paths."""
    session = configure(spark.newSession())
    overrides = {
        settings.LONG_HISTORY_THRESHOLD: 12,
        settings.HOT_KEY_THRESHOLD: 20,
        settings.LARGE_CATEGORY_THRESHOLD: 5,
        settings.CATEGORY_COUNT_THRESHOLD: 3,
        settings.MAX_INLINE_PAIRS: 0,
        settings.TILE_ROWS: 6,
        settings.SMALL_REFRESH_THRESHOLD: 0,
        settings.BLOCK_LINKS: 700,
        settings.TILE_RATINGS: 2000,
        settings.FREQUENT_REQUEST_THRESHOLD: 1,
        settings.POPULAR_LIST_BUFFER_SIZE: 1,
    }
    for setting, value in overrides.items():
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def hubs_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hubs")
    hubs.write_tables(data_dir)
    return str(data_dir)
