"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def table_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    import mapframes

    session = (
        SparkSession.builder.master("local[4]")
        .appName("mapframes-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mapframes-test-ckpt-"))
    mapframes.ship(session)
    yield session


@pytest.fixture(scope="session")
def small():
    return table_dir("0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mapframes-test-")
