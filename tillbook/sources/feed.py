"""Read and parse the intraday JSON Lines event feed, which may contain malformed records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.projection import select_with_pushdown_barrier
from tillbook.sources.declarations import (
    CORE_EVENT_FIELDS,
    FILES_PER_BATCH,
    ITEMS_FIELD,
)

FEED_EVENT_SCHEMA = f"STRUCT<{CORE_EVENT_FIELDS}, {ITEMS_FIELD}>"

# Spark parses integers only from plain digits, while decimals also accept strings. For whole
# numbers like 2.0 or 1.7e15, DOUBLE verifies they are numeric and DECIMAL gives the exact value.
DOUBLE_EVENT_SCHEMA = FEED_EVENT_SCHEMA.replace("BIGINT", "DOUBLE")
DECIMAL_EVENT_SCHEMA = FEED_EVENT_SCHEMA.replace("BIGINT", "DECIMAL(38, 18)")

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as unparsed lines: ``line_id``, ``file_name`` and ``json_text``."""
    lines = _select_lines_with_file_name(spark.read.text(path))
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")


def stream_line_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream JSON Lines files from ``folder`` as unparsed lines: ``file_name`` and ``json_text``."""
    return _select_lines_with_file_name(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``event``, or record the failure reason in ``defect``.

    The reasons are 'blank', 'not_json' (anything but exactly one JSON object) and 'wrong_type'
    (a field that does not match the event schema). Invalid lines get a null ``event``, never a
    partially parsed one.
    """
    is_single_value = F.json_array_length(_wrap_line("[", "]")) == 1
    event = F.when(
        is_single_value,
        F.coalesce(_parse_line_as(FEED_EVENT_SCHEMA), _parse_with_integer_coercion()),
    )
    defect = (
        F.when(F.col("event").isNotNull(), None)
        .when(F.coalesce(F.trim("json_text"), F.lit("")) == "", "blank")
        .when(
            is_single_value & _parse_line_as("MAP<STRING, STRING>").isNotNull(),
            "wrong_type",
        )
        .otherwise("not_json")
    )
    return select_with_pushdown_barrier(lines, "*", event.alias("event")).withColumn(
        "defect", defect
    )


def _select_lines_with_file_name(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select("_metadata.file_name", F.col("value").alias("json_text"))


def _wrap_line(prefix: str, suffix: str) -> Column:
    """Wrap ``json_text`` in ``prefix`` and ``suffix`` so trailing content can be detected.

    Spark's parsers ignore anything after the first JSON value. No trailing content is valid
    inside both an array and an object, so a line that parses in both wrappers has none.
    """
    return F.concat(F.lit(prefix), "json_text", F.lit(suffix))


def _parse_line_as(data_type: str) -> Column:
    """Parse the line as ``data_type``, returning null if any part fails to parse."""
    schema = f"event {data_type}, rejected STRING"
    parsed = F.from_json(_wrap_line('{"event":', "}"), schema, STRICT_JSON_OPTIONS)
    return _null_unless(parsed, lambda record: record["rejected"].isNull())["event"]


def _parse_with_integer_coercion() -> Column:
    def is_lossless_cast(event: Column) -> Column:
        return event.try_cast(FEED_EVENT_SCHEMA).cast(DECIMAL_EVENT_SCHEMA) == event

    coerced = _null_unless(
        _parse_line_as(DECIMAL_EVENT_SCHEMA), is_lossless_cast
    ).try_cast(FEED_EVENT_SCHEMA)
    return F.when(_parse_line_as(DOUBLE_EVENT_SCHEMA).isNotNull(), coerced)


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, otherwise null, evaluating it only once."""
    return F.get(F.filter(F.array(value), predicate), 0)
