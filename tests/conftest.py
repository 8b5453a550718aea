import os
from pathlib import Path

import pytest

from riskframe.operators.joins import BROADCAST_BYTES_SETTING
from riskframe.operators.skew import HOT_KEY_ROWS_SETTING
from riskframe.runtime import build_session
from riskframe.sources.store import TableStore
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: many partitions, hot keys, no broadcast joins."""
    settings = {
        HOT_KEY_ROWS_SETTING: "10",
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield
