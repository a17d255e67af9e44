import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
from cabtally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import trip, write_export, write_tables
from tests.exports import EDGE_CASES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "cabtally-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Results must be the same in a non-UTC JVM time zone. Short tests gain nothing from
            # the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-Duser.timezone=Asia/Tokyo -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the medium-sized sample dataset."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the largest sample dataset, for error bounds that small groups cannot test."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small tables with many ties, nulls, extreme values and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configured(spark):
    """A context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def like_a_cluster(configured):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        yield


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every broadcast size check to fail."""
    monkeypatch.setattr("cabtally.operators.keys.BROADCAST_MAX_ROWS", 0)


@pytest.fixture
def table():
    """A unique database table name."""
    return f"t_{uuid.uuid4().hex[:12]}"


@pytest.fixture
def edge_cases(tmp_path):
    """Path to a CSV export whose expected result is ``EDGE_CASE_RESULT``."""
    return write_export(tmp_path / "inbox" / "edge cases.csv", EDGE_CASES)


@pytest.fixture
def one_trip(tmp_path):
    """Path to a CSV export whose expected result is ``ONE_TRIP_RESULT``."""
    return write_export(tmp_path / "inbox" / "one.csv", [trip("a")])
