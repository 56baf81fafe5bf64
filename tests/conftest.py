"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chatstrata.session import build_session
from chatstrata.sinks.store import Store
from tests.awkward_data import generate_edge_case_tables
from tests.support import SCALE_OUT_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Simulate a remote file system: only Spark's readers can open viewfs://remote/files/<test directory>.
            "spark.hadoop.fs.viewfs.mounttable.remote.link./files": tmp_path_factory.getbasetemp().as_uri(),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scaled_out(spark: SparkSession) -> SparkSession:
    """Return a session configured to exercise large-scale code paths on small inputs."""
    session = spark.newSession()
    for key, value in SCALE_OUT_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))
