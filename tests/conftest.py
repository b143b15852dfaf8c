from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.tables import session_settings, write_tables
from wardlens.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from wardlens.session import get_session
from wardlens.sources.blocks import IDS_PER_BLOCK_SETTING
from wardlens.sources.workspace import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session(cores=8, settings=settings)
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths: shuffle joins, many blocks and salted keys."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        BROADCAST_ROWS_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "20",
        IDS_PER_BLOCK_SETTING: "250",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the dataset directories. The edge-case dataset uses the large-input code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
