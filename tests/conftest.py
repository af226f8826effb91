"""Shared fixtures: a local Spark session and the lake folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from ridelake.session import DEFAULT_CONF, prepare

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("ridelake-tests")
    conf = {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    for key, value in conf.items():
        builder = builder.config(key, value)
    if not builder._options.get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ridelake-test-"))
    session = prepare(builder.getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="ridelake-case-")
