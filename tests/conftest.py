"""Shared fixtures: a local Spark session, the edge-case tables and the data folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from receivables.sources.tables import Tables, load_tables
from tests.edge import make_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("receivables-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(spark, data_dir) -> Tables:
    return load_tables(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="session")
def medium_tables(spark, data_dir) -> Tables:
    return load_tables(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="session")
def edge(spark) -> Tables:
    return make_tables(spark)


