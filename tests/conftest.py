"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from route_adherence.session import RECOMMENDED_CONF
from tests import awkward, worked_example
from tests.support import AT_SCALE_CONF, configured, restoring, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        # A DST transition within the test data exposes accidental time zone conversion of naive timestamps.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so tune for startup time rather than peak throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Duser.timezone=UTC "
            f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}"
        ),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return session


@pytest.fixture(autouse=True)
def undo_what_commands_set(spark):
    with restoring(spark, [*RECOMMENDED_CONF, "spark.route_adherence.table.visits"]):
        yield


@pytest.fixture
def at_scale(spark):
    """Force large-table code paths on small tables by disabling broadcasts and triggering hot-key handling."""
    with configured(spark, AT_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request, spark):
    with configured(spark, AT_SCALE_CONF if request.param == "at_scale" else {}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), run_dates=awkward.RUN_DATES)


@pytest.fixture(params=["sample", "awkward_at_scale"])
def any_dir(request, spark, sample_dir, awkward_dir):
    """Run a test on the sample tables with default settings, then on the edge-case tables with large-table settings."""
    is_sample = request.param == "sample"
    with configured(spark, {} if is_sample else AT_SCALE_CONF):
        yield sample_dir if is_sample else awkward_dir
