"""Fixtures for the shared Spark session and the sample data directories."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest

from tests.awkward_tables import EdgeCaseTables
from tests.support import configured, create_input_df
from trendstream.operators.skew import MAX_GROUP_ROWS_CONF
from trendstream.schemas import TABLE_SCHEMAS
from trendstream.session import build_session

# PySpark converts timestamps to naive datetimes in the process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone. This one has a half-hour UTC offset
        # and a DST transition in the middle of the sample data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("trendstream-tests", "local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Lower the skew threshold so small groups count as hot keys, and disable AQE coalescing."""
    conf = {
        MAX_GROUP_ROWS_CONF: "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables as multi-file Parquet datasets and return their directory."""
    out_dir = tmp_path_factory.mktemp("awkward")
    tables = EdgeCaseTables(seed=1)
    for name in TABLE_SCHEMAS:
        create_input_df(spark, name, getattr(tables, name)()).write.parquet(
            f"{out_dir}/{name}.parquet"
        )
    return str(out_dir)


@pytest.fixture(params=["sf0.01", "odd"])
def sample_dir(request, data_root) -> str:
    """Parametrize over the standard sample dataset and a variant with more nulls and duplicates."""
    return _tables(request, data_root)


@pytest.fixture(params=["sf0.01", "odd", "awkward"])
def data_dir(request, data_root) -> str:
    """Parametrize over both sample datasets and the edge-case dataset."""
    return _tables(request, data_root)


@pytest.fixture
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def _tables(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Return the requested dataset's directory, forcing skew handling for all but ``sf0.01``."""
    if request.param != "sf0.01":
        request.getfixturevalue("many_slices")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("the odd tables are not installed")
    return str(data_root / request.param)
