import os
from pathlib import Path

import pytest

from eventmart.session import settings_applied, start_session
from eventmart.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import LARGE_DATA_SETTINGS, LandingFolders, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with two attempts per task and a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = start_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing(tmp_path) -> LandingFolders:
    return LandingFolders(tmp_path / "landing zone", tmp_path / "processed")


@pytest.fixture
def as_if_huge(spark):
    with settings_applied(spark, LARGE_DATA_SETTINGS):
        yield
