"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the test tables (sf0.001, sf0.01, sf0.1, odd) comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starsight-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("starsight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Each test session works in its own subfolder of the configured shared
    # folder (or of a scratch folder when none is configured), so tables and
    # stream checkpoints of earlier runs are never resumed by accident.
    shared = session.conf.get("spark.checkpoint.dir", None) or os.path.join(scratch, "checkpoints")
    run_dir = os.path.join(shared, f"tests-{uuid.uuid4().hex[:12]}")
    session.conf.set("starsight.shared.dir", run_dir)
    session.sparkContext.setCheckpointDir(os.path.join(run_dir, "rdd"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="starsight-run-")
