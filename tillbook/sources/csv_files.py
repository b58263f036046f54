"""Lossless CSV exports that use RFC 4180 quoting and distinguish nulls from empty strings."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.running import with_preceding_aggregates
from tillbook.sources.files import Location

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted line breaks make a CSV file unsplittable, so each file must be small enough for one task.
RECORDS_PER_FILE = 2_000_000

# Matches the directory entries left by a completed or interrupted export.
EXPORT_ENTRY_PATTERN = re.compile(r"\.?(part-\d+-.*\.csv|_SUCCESS|_temporary)(\.crc)?")


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column] = (),
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a DataFrame as CSV files with headers, overwriting any previous export.

    With ``order_by``, rows are globally sorted across files in file name order. To prevent data
    loss from a mistyped path, raises ``FileExistsError`` if the directory has non-export entries.
    """
    entries = Location(df.sparkSession, path).entry_names()
    unexpected_entries = sorted(
        name for name in entries if not EXPORT_ENTRY_PATTERN.fullmatch(name)
    )
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an export folder: it holds {unexpected_entries[0]}"
        )
    ordered = df.orderBy(*order_by) if order_by else df
    writer = ordered.write.options(**CSV_OPTIONS, maxRecordsPerFile=records_per_file)
    writer.mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on malformed records."""
    # The reader replaces unquoted empty fields with nullValue, then nulls every field equal to it.
    # A sentinel that never occurs in the data preserves quoted empty fields as empty strings.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.options(multiLine=True, mode="FAILFAST").csv(path)


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export and add a 1-based ``record_number`` across files in file name order."""
    records = read_csv(spark, path, schema)
    with_position = records.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    )
    indexed = with_preceding_aggregates(
        with_position, [], ["_file", "_position"], sums={"_earlier": F.lit(1)}
    )
    return indexed.select(
        (F.col("_earlier") + 1).alias("record_number"), *records.columns
    )
