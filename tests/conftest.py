"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> Path:
    """Folder holding the sample folders ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from leadtime.session import build_session

    scratch = tempfile.mkdtemp(prefix="leadtime-tests-")
    session = build_session("local[4]", "leadtime-tests", 4, extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="leadtime-run-")
