import os
from pathlib import Path

import pytest

from termwise.session import build_session
from termwise.sources.files import Location
from tests.building import Stopped, write_source
from tests.messy import generate_messy_tables

# Short runs on small tables benefit more from fast JIT compilation than from peak throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "termwise tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a source directory where every table is empty, including the calendar and rules."""
    return write_source(
        tmp_path_factory.mktemp("empty"), termcodes=[], advisor_rules=[]
    )


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes a new source directory from rows keyed by table name."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Fail the next commit whose path contains a given substring, after its files are written."""

    def inject_failure(path_substring):
        original_touch = Location.touch
        pending_failures = [path_substring]

        def touch_or_fail(location):
            if pending_failures and path_substring in str(location):
                raise Stopped(pending_failures.pop())
            original_touch(location)

        monkeypatch.setattr(Location, "touch", touch_or_fail)

    return inject_failure
