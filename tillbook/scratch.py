"""Scratch storage in a directory shared by all executors.

Intermediate results that required a shuffle are written here so they survive executor loss.
Each application uses its own subdirectory, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Takes a DataFrame and a directory label, writes the data, and returns a scan of the files.
Store = Callable[[DataFrame, str], DataFrame]

_application_folders: dict[tuple[str, str], OwnedFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan of the written files.

    This truncates the lineage and gives the optimizer an actual size for choosing join strategies.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, name: str = "work") -> Iterator[Store]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    folder = OwnedFolder(spark, _get_application_folder(spark), name)
    try:
        yield lambda rows, label: _written(
            rows, f"{folder.path}/{label}-{uuid.uuid4().hex}"
        )
    finally:
        folder.remove()


@contextmanager
def working_copy(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits, so streams do not accumulate scratch files."""
    with workspace(rows.sparkSession, label) as store:
        yield store(rows, label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a plain scan until the context exits. Lost partitions are re-read from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        folder = OwnedFolder(spark, parent, "tillbook")
        folder.remove_at_exit()
        _application_folders[key] = folder
    return _application_folders[key].path


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
