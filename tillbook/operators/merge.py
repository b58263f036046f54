"""Upserts of versioned rows for Parquet tables, which do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    find_hot_key_hashes,
    salted_join,
    split_by_key_bitmap,
)
from tillbook.scratch import Store


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus a ``versions`` count."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), version).alias("latest"),
        F.count("*").alias("versions"),
    )
    return latest.select(*keys, "latest.*", "versions")


class KeyedMerge:
    """Upsert ``incoming`` rows into ``target`` in two steps, allowing validation in between.

    Keys containing a null never match. One scan materializes the few target rows that may match,
    and only those are checked for hot keys and joined. All others pass through unchanged.
    """

    def __init__(
        self,
        target: DataFrame,
        incoming: DataFrame,
        keys: Sequence[str],
        version: str,
        store: Store,
    ):
        self._incoming = incoming
        self._keys = keys
        self._version = version
        candidates, self._unaffected = split_by_key_bitmap(target, incoming, keys)
        self._candidates = store(candidates, "candidates")
        self._hot = find_hot_key_hashes(
            self._candidates.select(*keys).union(incoming.select(*keys)), keys
        )

    def updates(self) -> DataFrame:
        """Return ``latest_per_key`` of the incoming rows whose key exists in the target."""
        latest = latest_per_key(self._incoming, self._keys, self._version)
        return latest.join(
            self._candidates.select(*self._keys).distinct(), [*self._keys], "semi"
        )

    def result(self, updates: DataFrame) -> DataFrame:
        """Return the target rows with ``updates`` applied, plus the unmatched incoming rows.

        As in SQL MERGE, rows are not deduplicated: every target row with a matching key is
        updated, and every incoming row with a new key is inserted.
        """
        keys = self._keys
        columns = self._unaffected.columns
        values = F.struct(*(name for name in columns if name not in keys))
        updated = (
            self._join(
                self._candidates, updates.select(*keys, values.alias("_update")), "left"
            )
            .select(*keys, F.coalesce("_update", values).alias("_values"))
            .select(*keys, "_values.*")
        )
        inserted = self._join(self._incoming, updates.select(*keys), "anti")
        return self._unaffected.union(updated.select(*columns)).union(
            inserted.select(*columns)
        )

    def _join(self, rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return salted_join(rows, lookup, self._keys, how, self._hot)
