"""Shared fixtures: a local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from genoframe.session import build_session
    ckpt = tempfile.mkdtemp(prefix="genoframe-test-ckpt-")
    session = build_session("local[4]", "genoframe-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])
