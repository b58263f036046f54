"""Central definitions of input table locations and schemas.

Schemas are never inferred. Columns or nested fields missing from older files are read as null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Location

# Maximum files per micro-batch, so a restart reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 10_000

# Fields common to all raw event schemas.
CORE_EVENT_FIELDS = """
    event_date STRING,
    event_timestamp BIGINT,
    event_name STRING,
    event_params ARRAY<STRUCT<
        key: STRING,
        value: STRUCT<
            string_value: STRING, int_value: BIGINT, float_value: DOUBLE, double_value: DOUBLE>>>,
    event_value_in_usd DOUBLE,
    user_pseudo_id STRING,
    traffic_source STRUCT<name: STRING, medium: STRING, source: STRING>
"""
ITEMS_FIELD = """
    items ARRAY<STRUCT<
        item_id: STRING, item_name: STRING, item_category: STRING,
        price_in_usd: DOUBLE, quantity: BIGINT>>
"""


@dataclass(frozen=True)
class Source:
    """A Parquet input table, stored as a file or directory named ``<name>.parquet``."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its location under ``data_dir``."""
        return self.read_path(spark, self.location(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from an explicit path."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table under ``data_dir`` as a file stream."""
        return self.stream_path(spark, self.location(data_dir))

    def stream_path(
        self, spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream files from ``path``, reading at most ``files_per_batch`` per micro-batch."""
        location = Location(spark, path)
        if location.is_file():
            # The file stream source requires a directory or a glob, so use a glob for a single file.
            parent, _, name = location.absolute().rpartition("/")
            path = f"{parent}/{{{name}}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(path)


WEB_EVENTS = Source(
    "web_events",
    f"""
    {CORE_EVENT_FIELDS},
    user_id STRING,
    user_first_touch_timestamp BIGINT,
    device STRUCT<category: STRING, operating_system: STRING, browser: STRING>,
    geo STRUCT<country: STRING, city: STRING>,
    ecommerce STRUCT<transaction_id: STRING, tax_value_in_usd: DOUBLE>,
    {ITEMS_FIELD},
    shard_suffix STRING
    """,
)

PURCHASE_HISTORY = Source(
    "purchase_history",
    """
    event_date DATE,
    traffic_source_medium STRING,
    user_pseudo_id STRING,
    ga_session_id BIGINT,
    event_value_in_usd DOUBLE,
    event_timestamp BIGINT,
    total_items BIGINT
    """,
)

RESTATED_EVENTS = Source(
    "restated_events",
    f"restatement_id BIGINT, restated_at TIMESTAMP_NTZ, {CORE_EVENT_FIELDS}, {ITEMS_FIELD}",
)

FEED_LINES = Source("feed_lines", "line_id BIGINT, file_name STRING, json_text STRING")

ERASURE_REQUESTS = Source(
    "erasure_requests",
    "request_id BIGINT, user_pseudo_id STRING, requested_at TIMESTAMP_NTZ",
)
