"""A write-ahead journal that lets a restarted job complete an interrupted table change."""

import json
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillbook.functions.days import Day
from tillbook.sources.files import Location


class StreamBatch(NamedTuple):
    """A micro-batch ID. Batches arrive in order, so the latest number is a high-water mark."""

    stream: str
    number: int


# Optional idempotency key for a change: a micro-batch ID or an arbitrary name.
Batch = StreamBatch | str | None


@dataclass(frozen=True)
class Change:
    """A write that clears the ``superseded`` partitions, then moves staged files into ``filled`` ones."""

    staging: str
    filled: frozenset[Day]
    superseded: frozenset[Day]


class Journal:
    """Tracks the latest change in an intent file, copied to two checkpoint files as steps complete.

    Writes need not be atomic. A partially written intent file means the change never started, and
    a partially written checkpoint only reruns its step. Committed batches are tracked permanently:
    named batches by a marker file, and micro-batches by a high-water mark per stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self._begun = self._folder.child("begun.json")
        self._cleared = self._folder.child("cleared.json")
        self._done = self._folder.child("done.json")

    def begin(self, change: Change, batch: Batch) -> None:
        """Record a change before the table is modified."""
        high_water_marks = _read_json_or_empty(self._done).get("streams", {})
        record = {
            "staging": change.staging,
            "filled": list(change.filled),
            "superseded": list(change.superseded),
            "name": batch if isinstance(batch, str) else None,
            "streams": high_water_marks
            | dict([batch] if isinstance(batch, StreamBatch) else []),
        }
        self._begun.write_text(json.dumps(record, default=date.isoformat))

    def confirm_cleared(self) -> None:
        """Record that the superseded partitions were cleared and must not be cleared again."""
        self._cleared.write_text(self._begun.read_text())

    def is_cleared(self) -> bool:
        """Return whether the latest change has cleared its superseded partitions."""
        return _read_json_or_empty(self._cleared) == _read_json_or_empty(self._begun)

    def finish(self) -> None:
        """Mark the latest change as committed."""
        record = _read_json_or_empty(self._begun)
        if record["name"] is not None:
            self._marker(record["name"]).write_text(record["name"])
        self._done.write_text(json.dumps(record))

    def unfinished(self) -> Change | None:
        """Return the change that was started but not committed, if any."""
        record = _read_json_or_empty(self._begun)
        if not record or record == _read_json_or_empty(self._done):
            return None
        day_sets = (
            frozenset(map(_parse_day, record[key])) for key in ("filled", "superseded")
        )
        return Change(record["staging"], *day_sets)

    def latest_id(self) -> str | None:
        """Return the unique ID (the staging path) of the latest change, committed or not."""
        return _read_json_or_empty(self._begun).get("staging")

    def has_finished(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        if isinstance(batch, StreamBatch):
            return batch.number <= _read_json_or_empty(self._done).get(
                "streams", {}
            ).get(batch.stream, -1)
        return batch is not None and self._marker(batch).exists()

    def _marker(self, batch_name: str) -> Location:
        return self._folder.child(f"batches/{sha256(batch_name.encode()).hexdigest()}")


def _read_json_or_empty(file: Location) -> dict:
    try:
        return json.loads(file.read_text())
    except json.JSONDecodeError:
        return {}


def _parse_day(text: str | None) -> Day:
    return None if text is None else date.fromisoformat(text)
