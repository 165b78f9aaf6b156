"""Shared fixtures: one local Spark session, table folders, DuckDB runs of the expected results."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import duck_connect


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf1(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from corvid.session import build_session
    session = build_session(master="local[4]", app_name="corvid-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """Factory: a DuckDB connection with every table of a folder as a view."""
    cache = {}

    def get(folder: str):
        if folder not in cache:
            cache[folder] = duck_connect(folder)
        return cache[folder]
    return get


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="corvid-run-")
