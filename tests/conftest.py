import os
from pathlib import Path

import pytest

from orderflow.session import build_session
from orderflow.sources.raw import RawTables
from orderflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder) -> RawTables:
    return RawTables.read(spark, awkward_folder)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the test's warehouse to simulate a job restart."""
    return lambda: Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def warehouse(reopen) -> Warehouse:
    return reopen()
