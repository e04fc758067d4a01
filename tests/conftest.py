import os
import uuid

import pytest

from roadledger.session import build_session
from tests import awkward
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test data is tiny, so favour fast JIT compilation over peak performance.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source():
    """Return a directory of realistic source tables, large enough to fit models on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    """Return a directory of small tables with many nulls, duplicates, ties and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """Return a directory of empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), labels=[])


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes the given rows to a new directory of source tables."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("source"), **rows)
