"""Test helpers for inspecting warehouse files and simulating crashes during writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.dated import DatePartitionedTable
from tillbook.warehouse.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Open the warehouse at ``root`` with schema names not yet registered in the catalog."""
    return Warehouse(spark, root, f"test_{uuid.uuid4().hex}")


def restarted(warehouse: Warehouse) -> Warehouse:
    """Simulate a process restart by reopening the warehouse from its files, without catalog state."""
    return open_warehouse(warehouse.spark, warehouse.root)


def restarted_with_catalog(warehouse: Warehouse) -> Warehouse:
    """Simulate a process restart by reopening the warehouse with its catalog state intact."""
    return Warehouse(warehouse.spark, warehouse.root, warehouse.data_schema)


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def files_by_partition(table: Table) -> dict[str, set[str]]:
    """Return the table's Parquet file names, keyed by partition value."""
    return {
        partition_dir.name.split("=")[1]: {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in local_path(table.location).glob("*=*")
    }


@contextmanager
def stop_after_publishing(table: DatePartitionedTable, days: int) -> Iterator[None]:
    """Crash the block's first write to the table after it publishes ``days`` partitions, latest first.

    If the write has at most ``days`` partitions, crash before they are registered in the catalog.
    """
    original_move_in = table._move_in
    move_counter = count()

    def move_in_or_crash(*args) -> None:
        if next(move_counter) == days:
            raise SimulatedCrash
        original_move_in(*args)

    patches = {
        "_move_in": move_in_or_crash,
        "_register": mock.Mock(side_effect=SimulatedCrash),
    }
    with mock.patch.multiple(table, **patches), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield
