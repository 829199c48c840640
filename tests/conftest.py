"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from almoner.session import build_session
from compare import data_root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="almoner-tests-")
    session = build_session(
        "local[4]",
        app_name="almoner-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": work,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(work, ignore_errors=True)


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
