"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from pathlib import Path

import pytest

from tests.support import odd_tables
from tests.support.planted import SyntheticDataset
from versegate.session import build_session
from versegate.sources import workspace

pytest.register_assert_rewrite("tests.support.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories for three scale factors, edge cases, and tables with no songs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    odd_tables.write(edge_case_dir)
    odd_tables.write(empty_dir, with_songs=False)
    sf_dirs = {
        "tiny": root / "sf0.001",
        "small": root / "sf0.01",
        "large": root / "sf0.1",
    }
    return {
        name: str(path)
        for name, path in (sf_dirs | {"odd": edge_case_dir, "empty": empty_dir}).items()
    }


@pytest.fixture(scope="session")
def planted(spark, tmp_path_factory) -> SyntheticDataset:
    return SyntheticDataset.write(spark, tmp_path_factory.mktemp("planted"))


@pytest.fixture
def shared_folder(spark, tmp_path_factory, monkeypatch) -> Path:
    """Isolate the shared folder per test so a job's leftover files can be inspected."""
    workspace.shared_folder(spark)
    folder = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(folder))
    return folder


@pytest.fixture
def job_log(caplog):
    """Capture the library's logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="versegate")
    return caplog
