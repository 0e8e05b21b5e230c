"""Shared fixtures: a local SparkSession and the input data directories."""

import os

import pytest

from sweepframe.session import build_session
from tests import awkward_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Four threads, and two attempts per task so that retries can be tested.
        "spark.master": "local[4, 2]",
        "spark.sql.shuffle.partitions": "2",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Edge-case dataset: a few hundred generated rows per table, with many ties, duplicates and non-finite values."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.generate_tables().items():
        write_table(folder, name, rows[::2], rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Dataset in which every table except `networks` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name, rows in awkward_tables.generate_tables().items():
        write_table(folder, name, rows if name == "networks" else [])
    return str(folder)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def session_setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
