"""Shared fixtures: one local Spark session and the smallest test tables."""

from __future__ import annotations

import tempfile

import pytest

from inputs import table_dirs
from starlathe.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starlathe-tests-")
    session = build_session("local[4]", app="starlathe-tests", shuffle_partitions=4, checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return table_dirs()["sf0.001"]
