"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB runner for reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablesmith.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository root, wherever pytest was started.
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [repo, os.environ.get("PYTHONPATH", "")] if p)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session("tablesmith-tests", cores=4, shuffle_partitions=8, checkpoint_dir=scratch + "/checkpoints")
    session.conf.set("tablesmith.output.dir", scratch + "/output")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
