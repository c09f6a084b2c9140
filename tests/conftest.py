import os
from pathlib import Path

import pytest

from fleetgen.operators.joins import BROADCAST_LIMIT_SETTING
from fleetgen.session import build_session
from fleetgen.sources.workspace import Workspace
from tests import fleets
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.comparison")

# Disable broadcast joins and partition coalescing so small tables get large-scale query plans.
LARGE_SCALE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the SparkSession shared by all tests. Failed tasks are retried, as on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from the market's to expose accidental date-to-timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_SETTINGS)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def worked_fleet(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **fleets.make_simple_fleet())


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **fleets.make_edge_case_fleet()
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **fleets.make_empty_fleet())
