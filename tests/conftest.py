import os
from pathlib import Path

import pytest

from feedmill.session import build_session
from tests.support.awkward import build_edge_case_tables
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample():
    """Return the sample tables."""
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, sample, tmp_path_factory):
    """Return the sample tables with edge-case rows appended."""
    rows = {
        name: sample[name] + edge_cases
        for name, edge_cases in build_edge_case_tables().items()
    }
    return Tables.write(tmp_path_factory.mktemp("tables"), **rows)
