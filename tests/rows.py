"""Input row builders with defaults, so tests only specify the fields they need."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.declarations import (
    ERASURE_REQUESTS,
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
    Source,
)

INPUTS = (WEB_EVENTS, PURCHASE_HISTORY, RESTATED_EVENTS, FEED_LINES, ERASURE_REQUESTS)

VALUE_FIELDS = {str: "string_value", int: "int_value", float: "double_value"}


def param(key: str | None, value: str | int | float | None) -> dict:
    """Build an ``event_params`` entry, storing the value in the field that matches its type."""
    return {
        "key": key,
        "value": None if value is None else {VALUE_FIELDS[type(value)]: value},
    }


def event(
    day: str = "20241101",
    name: str | None = "purchase",
    user: str | None = "ann",
    medium: str | None = "organic",
    value: float | None = 10.0,
    instant: int = 1,
    session: int | None = 5,
    params: dict | None = None,
    quantities: Sequence[int | None] = (2,),
    **columns,
) -> dict:
    """Build a raw event in the shard for its event date. ``columns`` overrides any column."""
    entries = ({} if session is None else {"ga_session_id": session}) | (params or {})
    return {
        "event_date": day,
        "event_timestamp": instant,
        "event_name": name,
        "event_params": [param(*entry) for entry in entries.items()],
        "event_value_in_usd": value,
        "user_pseudo_id": user,
        "traffic_source": {"medium": medium},
        "items": [{"quantity": quantity} for quantity in quantities],
        "shard_suffix": day,
    } | columns


def touchpoint(session_medium: str, **fields) -> dict:
    """Build a ``session_start`` event with the given medium in its event parameters."""
    return event(
        name="session_start", value=None, params={"medium": session_medium}, **fields
    )


def restatement(version: int, day: str = "20241101", **fields) -> dict:
    """Build a restated event with ``version`` as its restatement ID."""
    return event(day, **fields) | {
        "restatement_id": version,
        "restated_at": datetime(2025, 1, 1),
    }


def fact(
    day: str | None = "20241101",
    user: str | None = "ann",
    medium: str | None = "organic",
    value: float | None = 10.0,
    instant: int | None = 1,
    session: int | None = 5,
    items: int | None = 2,
) -> tuple:
    """Build the fact table row that corresponds to an ``event`` with the same arguments."""
    return (
        day and date.fromisoformat(day),
        medium,
        user,
        session,
        value,
        instant,
        items,
    )


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dict or tuple rows using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from rows using the active SparkSession."""
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def events(*rows: dict) -> DataFrame:
    return make_df(WEB_EVENTS.schema, rows)


def restatements(*rows: dict) -> DataFrame:
    return make_df(RESTATED_EVENTS.schema, rows)


def facts(*rows: tuple) -> DataFrame:
    return make_df(PURCHASE_HISTORY.schema, rows)


def lines(*texts: str | None) -> DataFrame:
    return make_df(
        FEED_LINES.schema, [(n, "a.jsonl", text) for n, text in enumerate(texts)]
    )


def write_table(source: Source, rows: Iterable[dict | tuple], path: str | Path) -> str:
    """Write rows to a single Parquet file with the source's schema and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(source.schema, rows), path)
    return str(path)
