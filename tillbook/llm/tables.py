"""Input tables for the corpus jobs. Each may have additional columns.

- ``documents``: ``doc_id``, ``text``.
- ``labels``: ``doc_id``, ``quality`` (1 for good, 0 for junk), for a subset of the documents.
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``.
- ``embeddings``: ``vec_id``, ``embedding`` (an array of floats or doubles).
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
