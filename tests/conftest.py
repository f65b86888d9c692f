"""Shared fixtures: one local session for the run and the test data folder."""

from __future__ import annotations

import os

import pytest

from streakscore.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("shared")
    session = build_session("local[4]", "streakscore-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(checkpoints)})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()
