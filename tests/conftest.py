"""Shared pytest fixtures for the Spark session and test archives."""

import os

import pytest

from furrow.plans.warehouse import Warehouse
from furrow.scaling.groups import GROUP_ROWS_SETTING
from furrow.session import build_session, session_settings
from tests.awkward import write_edge_case_archive


@pytest.fixture(scope="session")
def spark():
    """Provide a session whose time zone has a DST gap within the test data, to expose any dependence on that zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so planning, compilation and file creation dominate the runtime.
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_archive(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample archive {name}.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def archive():
    return sample_archive("sf0.01")


@pytest.fixture(scope="session")
def small_archive():
    return sample_archive("sf0.001")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["whole groups", "split groups"])
def either_route(request, spark):
    """Run a test with default settings, and again with groups of more than three rows treated as too large for a task."""
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "3"} if request.param == "split groups" else {}
    ):
        yield


@pytest.fixture
def raw(tmp_path):
    """Create an empty landing folder whose name breaks any code that treats paths as glob patterns or URLs."""
    folder = tmp_path / "raw [100%]"
    folder.mkdir()
    return folder


@pytest.fixture
def warehouse(tmp_path):
    return Warehouse(str(tmp_path / "warehouse"))
