import os
from pathlib import Path

import pytest

from scorecast.session import build_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("scorecast-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a small data directory with nulls, duplicates, hot keys and edge-case text."""
    return sample_data.write_folder(
        tmp_path_factory.mktemp("odd"), sample_data.odd_tables()
    )


@pytest.fixture
def spread_small_inputs(monkeypatch):
    """Lower the minimum task size so that even small test tables are partitioned across several tasks."""
    monkeypatch.setattr("scorecast.frames.MIN_TASK_BYTES", 10_000)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast at cluster scale."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_broadcast(spark):
    """Lower the broadcast threshold so that a table of a few thousand rows exceeds it."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "128k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
