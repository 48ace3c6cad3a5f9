"""Shared fixtures for Spark sessions and test datasets."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feira.session import build_session
from feira.sources import scratch
from tests.odd_shop import make_edge_case_tables
from tests.shops import deliver

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        scratch.CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("feira-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    scratch.release()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled, so small tables use large-table join plans.

    Its time zone has daylight saving transitions, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return deliver(
        tmp_path_factory.mktemp("odd"), parts=3, **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes rows by table to the test's input directory. Calls append files."""
    return partial(deliver, tmp_path / "delivery")


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")
