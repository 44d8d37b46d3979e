"""Shared fixtures: one local Spark session, the test data folder, scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.mini import write_mini_tables


@pytest.fixture(scope="session")
def scratch_root():
    return tempfile.mkdtemp(prefix="cartwise-tests-")


@pytest.fixture(scope="session")
def spark(scratch_root):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cartwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch_root}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch_root}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def tmp_dir():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="session")
def mini(spark, scratch_root):
    """The small hand-checked tables, written as Parquet; returns their folder."""
    folder = os.path.join(scratch_root, "mini")
    write_mini_tables(spark, folder)
    return folder
