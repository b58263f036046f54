"""Shared fixtures for the Spark session, warehouses and input data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.rows import INPUTS, write_table
from tests.storage import open_warehouse, restarted, restarted_with_catalog
from tillbook.session import local_session
from tillbook.warehouse.catalog import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    session = local_session(4, conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return open_warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(params=[restarted, restarted_with_catalog])
def restart(request) -> Callable[[Warehouse], Warehouse]:
    return request.param


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a dataset large enough to measure the accuracy of estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for source, rows in generate_edge_case_tables(seed=1).items():
        write_table(source, rows, source.location(data_dir))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for source in INPUTS:
        write_table(source, [], source.location(data_dir))
    return str(data_dir)
