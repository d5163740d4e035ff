from __future__ import annotations

import os
from pathlib import Path

import pytest

from smeltery.session import build_session
from smeltery.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.samples import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("smeltery tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def get_extract_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample extracts")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_extract():
    return get_extract_path("sf0.01")


@pytest.fixture(scope="session")
def large_extract():
    return get_extract_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})
