"""Warehouse table specs: columns, descriptions and storage layout."""

from dataclasses import dataclass
from typing import NamedTuple

ASSERTIONS_LAYER = "assertions"


class Field(NamedTuple):
    """A column definition. ``required`` is checked by assertions and optionally enforced on load."""

    name: str
    data_type: str
    description: str
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition, partitioned by ``partition_by`` with files sorted by ``cluster_by``.

    A table with ``summed`` columns is a ledger, whose entries are aggregated on read.
    """

    name: str
    layer: str
    description: str
    fields: tuple[Field, ...]
    partition_by: str | None = None
    cluster_by: str | None = None
    summed: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        """The names of the columns that should never be null."""
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    @property
    def is_dated(self) -> bool:
        """Whether the table is partitioned by a date column."""
        return (self.partition_by, "date") in (
            (f.name, f.data_type) for f in self.fields
        )


EVENT_DATE = Field("event_date", "date", "Day of the event in the shop's time zone.")
TRAFFIC_MEDIUM = Field(
    "traffic_source_medium", "string", "Medium that first brought the user."
)
USER_ID = Field("user_pseudo_id", "string", "Id of the user's browser or device.")
SESSION_ID = Field(
    "ga_session_id", "bigint", "Session, unique only together with the user."
)
EVENT_VALUE = Field("event_value_in_usd", "double", "Amount in US dollars.")
EVENT_TIMESTAMP = Field("event_timestamp", "bigint", "Microseconds since 1970 UTC.")
TOTAL_ITEMS = Field(
    "total_items", "bigint", "Units bought, or item lines if none has a quantity."
)
REPORT_MONTH = Field("report_month", "date", "First day of the month.")
FIRST_TIMESTAMP = Field(
    "first_timestamp", "bigint", "Earliest instant, in microseconds."
)
LAST_TIMESTAMP = Field("last_timestamp", "bigint", "Latest instant, in microseconds.")
EVENT_COUNT = Field("events", "bigint", "Number of events.")
PURCHASE_COUNT = Field("purchases", "bigint", "Number of purchases.")
PURCHASES_VALUE = Field("value_usd", "double", "Value of the purchases in US dollars.")
ASSERTION_NAME = Field("assertion", "string", "Name of the assertion.")
FILE_NAME = Field("file_name", "string", "Feed file that delivered the lines.")
RESTATEMENT_ID = Field(
    "restatement_id", "bigint", "Version of the purchase; higher is later."
)
ROW_COUNT_DELTA = Field(
    "copies", "bigint", "Copies of the row that are added, or withdrawn if below 0."
)
FOUND_AT = Field("found_at", "timestamp", "When the load ran.")
UPDATE_ID = Field(
    "update_id", "string", "Update of the visitor profiles that wrote the row."
)

FACT_FIELDS = (
    EVENT_DATE,
    TRAFFIC_MEDIUM,
    USER_ID,
    SESSION_ID,
    EVENT_VALUE,
    EVENT_TIMESTAMP,
    TOTAL_ITEMS,
)
METRIC_FIELDS = (
    Field(
        "purchased_value_usd",
        "double",
        "Value of the purchases in US dollars, to the cent.",
    ),
    Field("total_purchased_items", "bigint", "Items bought."),
    Field("total_purchases", "bigint", "Number of purchases."),
    Field("avg_items_per_purchase", "double", "Items over purchases, to 2 decimals."),
)


def _required(field: Field) -> Field:
    return field._replace(required=True)


FACTS = TableSpec(
    name="purchase_facts",
    layer="facts",
    description="One row per purchase event, without those marked as deleted.",
    fields=(
        _required(EVENT_DATE),
        TRAFFIC_MEDIUM,
        _required(USER_ID),
        SESSION_ID,
        EVENT_VALUE,
        EVENT_TIMESTAMP,
        TOTAL_ITEMS,
    ),
    partition_by=EVENT_DATE.name,
    cluster_by=TRAFFIC_MEDIUM.name,
)

# Clustering by month is implemented as monthly partitions, so each can be overwritten independently.
REPORT = TableSpec(
    name="medium_report",
    layer="report",
    description="Purchase value and volume per month and traffic medium.",
    fields=(_required(REPORT_MONTH), _required(TRAFFIC_MEDIUM), *METRIC_FIELDS),
    partition_by=REPORT_MONTH.name,
    cluster_by=REPORT_MONTH.name,
)

DEVICE_COUNTRY_REPORT = TableSpec(
    name="device_country_report",
    layer="report",
    description="The monthly figures per medium, split by device category and country.",
    fields=(
        REPORT_MONTH,
        TRAFFIC_MEDIUM,
        Field("device_category", "string", "Kind of device used."),
        Field("country", "string", "Country of the visit."),
        *METRIC_FIELDS,
    ),
    cluster_by=REPORT_MONTH.name,
)

ITEM_FACTS = TableSpec(
    name="item_facts",
    layer="facts",
    description="One row per item line of a purchase.",
    fields=(
        EVENT_DATE,
        TRAFFIC_MEDIUM,
        USER_ID,
        EVENT_TIMESTAMP,
        Field("item_position", "int", "Place in the purchase's item list, from 1."),
        Field("item_id", "string", "Id of the item."),
        Field("item_category", "string", "Category of the item."),
        Field("quantity", "bigint", "Quantity as sent."),
        Field("units", "bigint", "The line's part of the purchase's item total."),
        Field("line_value_usd", "double", "Units times price in US dollars."),
    ),
    partition_by=EVENT_DATE.name,
    cluster_by=TRAFFIC_MEDIUM.name,
)

FACT_VERSIONS = TableSpec(
    name="fact_versions",
    layer="facts",
    description="Every version of each purchase, with the period in which it held.",
    fields=(
        *FACT_FIELDS,
        Field(
            "version",
            "int",
            "0 as first stored, then counting the restatements of its key.",
        ),
        Field(
            "valid_from",
            "timestamp_ntz",
            "When it was restated, in UTC; null for version 0.",
        ),
        Field(
            "valid_to",
            "timestamp_ntz",
            "When the next version took over; null if none has.",
        ),
        RESTATEMENT_ID,
    ),
    partition_by=EVENT_DATE.name,
    cluster_by="version",
)

SESSION_FACTS = TableSpec(
    name="session_facts",
    layer="facts",
    description="One row per user and session.",
    fields=(
        USER_ID,
        SESSION_ID,
        FIRST_TIMESTAMP,
        LAST_TIMESTAMP,
        EVENT_COUNT,
        Field("page_views", "bigint", "Number of page views."),
        PURCHASE_COUNT,
        PURCHASES_VALUE,
        Field("landing_page", "string", "Address of the first page viewed."),
    ),
)

VISITOR_PROFILES = TableSpec(
    name="visitor_profiles",
    layer="facts",
    description="One row per user, over all shards counted so far.",
    fields=(
        USER_ID,
        FIRST_TIMESTAMP,
        LAST_TIMESTAMP,
        Field("first_medium", "string", "Medium of the user's earliest event."),
        EVENT_COUNT,
        Field("sessions", "bigint", "Number of different sessions."),
        PURCHASE_COUNT,
        PURCHASES_VALUE,
        Field(
            "amount",
            "struct<exact: decimal(38, 18), rough: double>",
            "The value, unrounded.",
        ),
        Field("last_month", "date", "UTC month of the user's latest event."),
    ),
    partition_by="last_month",
    cluster_by=USER_ID.name,
)

PROFILED_SESSIONS = TableSpec(
    name="profiled_sessions",
    layer="state",
    description="The sessions that each update of the visitor profiles was the first to meet.",
    fields=(
        USER_ID,
        SESSION_ID,
        UPDATE_ID,
        Field("session_month", "date", "UTC month when first met."),
    ),
    partition_by="session_month",
    cluster_by=USER_ID.name,
)

PROFILED_SHARDS = TableSpec(
    name="profiled_shards",
    layer="state",
    description="The shards that each update of the visitor profiles has read.",
    fields=(Field("shard_suffix", "string", "Suffix of the daily shard."), UPDATE_ID),
)

DAILY_USER_SKETCHES = TableSpec(
    name="daily_user_sketches",
    layer="report",
    description="A mergeable summary of the users of each day and medium.",
    fields=(
        EVENT_DATE,
        TRAFFIC_MEDIUM,
        EVENT_COUNT,
        Field("users", "binary", "HyperLogLog sketch of the user ids."),
    ),
    cluster_by=EVENT_DATE.name,
)

HOURLY_PURCHASES = TableSpec(
    name="hourly_purchases",
    layer="report",
    description="Purchases per UTC hour and medium, kept current by a stream.",
    fields=(
        Field("hour_start", "timestamp", "Start of the hour."),
        TRAFFIC_MEDIUM,
        PURCHASE_COUNT,
        PURCHASES_VALUE,
        REPORT_MONTH,
    ),
    partition_by=REPORT_MONTH.name,
    cluster_by="hour_start",
)

UNIQUE_PURCHASES = TableSpec(
    name="unique_purchases",
    layer="facts",
    description="One purchase per key, however often the stream delivered it.",
    fields=(
        EVENT_DATE,
        USER_ID,
        SESSION_ID,
        EVENT_TIMESTAMP,
        TRAFFIC_MEDIUM,
        EVENT_VALUE,
    ),
    partition_by=EVENT_DATE.name,
)

LIVE_VISITS = TableSpec(
    name="live_visits",
    layer="facts",
    description="Ledger of visits separated by inactivity, including those that may still grow.",
    fields=(
        USER_ID,
        FIRST_TIMESTAMP,
        LAST_TIMESTAMP,
        EVENT_COUNT,
        PURCHASE_COUNT,
        Field("end_day", "date", "UTC day of the visit's latest event."),
        ROW_COUNT_DELTA,
    ),
    partition_by="end_day",
    cluster_by=FIRST_TIMESTAMP.name,
    summed=(ROW_COUNT_DELTA.name,),
)

UNSETTLED_CHECKOUTS = TableSpec(
    name="unsettled_checkouts",
    layer="facts",
    description="Ledger of the checkouts that no purchase has followed in time so far.",
    fields=(
        USER_ID,
        EVENT_TIMESTAMP,
        TRAFFIC_MEDIUM,
        EVENT_VALUE,
        Field("checkout_day", "date", "UTC day."),
        ROW_COUNT_DELTA,
    ),
    partition_by="checkout_day",
    summed=(ROW_COUNT_DELTA.name,),
)

PURCHASE_SPANS = TableSpec(
    name="purchase_spans",
    layer="state",
    description="A user's first and last purchase of an hour, as seen by one batch.",
    fields=(
        USER_ID,
        FIRST_TIMESTAMP,
        LAST_TIMESTAMP,
        Field("span_day", "date", "UTC day."),
        REPORT_MONTH,
    ),
    partition_by=REPORT_MONTH.name,
    cluster_by="span_day",
)

RESTATEMENT_LOG = TableSpec(
    name="restatement_log",
    layer="state",
    description="The latest version of each purchase in each batch of restatements.",
    fields=(*FACT_FIELDS, RESTATEMENT_ID, REPORT_MONTH),
    partition_by=REPORT_MONTH.name,
    cluster_by=EVENT_DATE.name,
)

ASSERTION_RESULTS = TableSpec(
    name="results",
    layer=ASSERTIONS_LAYER,
    description="The outcome of each assertion when its layer was last checked.",
    fields=(
        Field("layer", "string", "Layer that was checked."),
        ASSERTION_NAME,
        Field("rows_checked", "bigint", "Rows in the layer."),
        Field("rows_failed", "bigint", "Rows that break the assertion."),
        Field("passed", "boolean", "Whether no row breaks it."),
    ),
    partition_by="layer",
)

FAILED_FACTS = TableSpec(
    name="failed_facts",
    layer=ASSERTIONS_LAYER,
    description="Facts that break an assertion, once for each that they break.",
    fields=(ASSERTION_NAME, *FACT_FIELDS),
)

FAILED_REPORT_ROWS = TableSpec(
    name="failed_report_rows",
    layer=ASSERTIONS_LAYER,
    description="Report rows that break an assertion, once for each that they break.",
    fields=(ASSERTION_NAME, REPORT_MONTH, TRAFFIC_MEDIUM, *METRIC_FIELDS),
)

LOAD_ISSUES = TableSpec(
    name="load_issues",
    layer=ASSERTIONS_LAYER,
    description="Doubtful purchases that loads have met, counted per reason and day.",
    fields=(
        FOUND_AT,
        Field("reason", "string", "What is wrong with the purchases."),
        Field("day_text", "string", "Their event_date as the source wrote it."),
        PURCHASE_COUNT,
    ),
)

INCOMPLETE_FACTS = TableSpec(
    name="incomplete_facts",
    layer=ASSERTIONS_LAYER,
    description="Facts that loads have set aside because they lack a required column.",
    fields=(
        *FACT_FIELDS,
        Field(
            "missing_columns", "array<string>", "The required columns that are null."
        ),
        FOUND_AT,
        Field("found_day", "date", "Day on which the load ran."),
    ),
    partition_by="found_day",
    cluster_by=EVENT_DATE.name,
)

UNREADABLE_LINES = TableSpec(
    name="unreadable_lines",
    layer=ASSERTIONS_LAYER,
    description="Feed lines that could not be parsed, kept for repair.",
    fields=(
        FILE_NAME,
        Field("line_id", "bigint", "Id of the line."),
        Field("defect", "string", "Why the line is unreadable."),
        Field("json_text", "string", "The whole line."),
        Field("batch_id", "string", "Load that met the line."),
    ),
    partition_by="batch_id",
)

FEED_HEALTH = TableSpec(
    name="feed_health",
    layer=ASSERTIONS_LAYER,
    description="Ledger of the unreadable lines and doubtful purchases per feed file.",
    fields=(
        FILE_NAME,
        Field("lines", "bigint", "Number of lines."),
        Field("unreadable_lines", "bigint", "Lines that could not be parsed."),
        PURCHASE_COUNT,
        Field("bad_day", "bigint", "Purchases without a valid day."),
        Field("null_user", "bigint", "Purchases without a user."),
        Field("negative_value", "bigint", "Purchases with a value below 0."),
        Field("checked_day", "date", "Day on which the stream met the lines."),
    ),
    partition_by="checked_day",
    cluster_by=FILE_NAME.name,
    summed=(
        "lines",
        "unreadable_lines",
        "purchases",
        "bad_day",
        "null_user",
        "negative_value",
    ),
)

UNKEYED_RESTATEMENTS = TableSpec(
    name="unkeyed_restatements",
    layer=ASSERTIONS_LAYER,
    description="Streamed restatements that cannot be merged because their key has a null.",
    fields=(*FACT_FIELDS, RESTATEMENT_ID, REPORT_MONTH),
    partition_by=REPORT_MONTH.name,
)

# Date-partitioned tables that accumulate files with every batch and need periodic compaction.
APPENDED_TABLES = (
    FACTS,
    UNIQUE_PURCHASES,
    LIVE_VISITS,
    UNSETTLED_CHECKOUTS,
    PURCHASE_SPANS,
    RESTATEMENT_LOG,
    FEED_HEALTH,
    UNKEYED_RESTATEMENTS,
    INCOMPLETE_FACTS,
    PROFILED_SESSIONS,
)

# Tables that contain user IDs and must be covered by user data erasure. An interrupted erasure can
# empty a table that is not date-partitioned, so any such table listed here must be rebuildable.
USER_TABLES = (
    FACTS,
    FACT_VERSIONS,
    ITEM_FACTS,
    SESSION_FACTS,
    VISITOR_PROFILES,
    UNIQUE_PURCHASES,
    LIVE_VISITS,
    UNSETTLED_CHECKOUTS,
    PURCHASE_SPANS,
    RESTATEMENT_LOG,
    FAILED_FACTS,
    UNKEYED_RESTATEMENTS,
    INCOMPLETE_FACTS,
    PROFILED_SESSIONS,
)
