"""Date-partitioned tables with crash-safe writes.

Spark commits partitions one at a time, so a crash could leave a load partially visible or a
partition missing. New rows are therefore written once, in their final layout, to a staging
directory. A journal then records the affected partitions, Spark truncates those being replaced,
and the staged files are moved into the table. Each step is resumable, so the next writer completes
an interrupted change. Until then, reads raise ``UnfinishedChangeError``.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.days import Day, day_in
from tillbook.operators.layout import PartitionSizes, grouped_for_writing
from tillbook.sources.files import Location, OwnedFolder, DiskUsage
from tillbook.sources.partitions import HIVE_DEFAULT_PARTITION, parse_partition_value
from tillbook.warehouse.journal import Batch, Change, Journal
from tillbook.warehouse.specs import TableSpec
from tillbook.warehouse.tables import Table, quote_sql_string

log = logging.getLogger(__name__)

STAGED = "staged"


class UnfinishedChangeError(Exception):
    """Raised when a table is accessed while a change is in progress or was left incomplete."""


class ConcurrentChangeError(Exception):
    """Raised when another job modified the table first. The staged change is not committed."""


class DatePartitionedTable(Table):
    """A table with one partition per day. In any set of days, None denotes the null partition.

    The input to a write may be derived from the table itself. A write is skipped if its ``batch``
    has already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        name: str,
        location: str,
        changes_dir: str,
    ):
        super().__init__(spark, spec, name, location)
        self._folder = Location(spark, location)
        self._change_folder = changes_dir
        self._journal = Journal(spark, changes_dir)
        self._known_change = self._journal.latest_id()

    def read(self) -> DataFrame:
        """Read all rows, with the columns in their declared order."""
        self._require_settled()
        return super().read()

    def read_days(self, days: Iterable[Day]) -> DataFrame:
        """Read the given days. Partition pruning avoids listing the files of other days."""
        return self.read().filter(day_in(self.spec.partition_by, days))

    def days(self) -> set[Day]:
        """Return the partition dates, using only catalog metadata."""
        self._require_settled()
        return self._catalog_days()

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct partition dates in ``df``. Low cardinality makes them safe to collect."""
        return {
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        }

    def latest_day(self) -> date | None:
        """Return the latest partition date, or None if no row has a date."""
        return max(self.days() - {None}, default=None)

    def usage(self) -> dict[Day, DiskUsage]:
        """Return each partition's file count and size in bytes, using only a file listing."""
        return {
            day: self._folder.child(self._folder_name(day)).usage()
            for day in self.days()
        }

    def has_batch(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been committed."""
        self._require_settled()
        return self._journal.has_finished(batch)

    def append(
        self, df: DataFrame, sizes: PartitionSizes | None = None, batch: Batch = None
    ) -> None:
        """Append ``df`` as new files, leaving existing files untouched."""
        with grouped_for_writing(df, self.spec.partition_by, sizes) as grouped_df:
            self._change(grouped_df, None, batch)

    def overwrite(self, df: DataFrame, sizes: PartitionSizes | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(self.days(), df, sizes)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.replace([], df)

    def replace(
        self,
        days: Iterable[Day],
        df: DataFrame,
        sizes: PartitionSizes | None = None,
        batch: Batch = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``days``."""
        with grouped_for_writing(df, self.spec.partition_by, sizes) as grouped_df:
            self._change(grouped_df, frozenset(days), batch)

    def replace_as_dealt(self, days: Iterable[Day], df: DataFrame) -> None:
        """Like ``replace``, but without repartitioning: each Spark partition writes one file per day."""
        self._change(df, frozenset(days), None)

    def recover(self) -> None:
        """Sync partition metadata with other jobs' changes and complete any interrupted change."""
        latest_id = self._journal.latest_id()
        change = self._journal.unfinished()
        is_stale = change is not None or latest_id != self._known_change
        if is_stale and self._folder.exists():
            self._sync_partitions()
        self._known_change = latest_id
        if change is not None:
            self._complete(change)
            log.warning(
                "finished a stopped change of %s; unused: %s",
                self.name,
                self.leftovers(),
            )

    def leftovers(self) -> list[str]:
        """List orphaned working directories of killed jobs that still contain unneeded data."""
        self._require_settled()
        changes_dir = Location(self.spark, self._change_folder)
        staging_dirs = (
            changes_dir.child(name)
            for name in changes_dir.entry_names()
            if name.startswith(STAGED)
        )
        return super().leftovers() + [
            staging_dir.path for staging_dir in staging_dirs if staging_dir.usage().size
        ]

    def _require_settled(self) -> None:
        if self._journal.unfinished() is not None:
            raise UnfinishedChangeError(
                f"{self.name} is being changed; if that job stopped, rerun it"
            )

    def _catalog_days(self) -> set[Day]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {_parse_partition_day(row.partition) for row in partitions}

    def _folder_name(self, day: Day) -> str:
        return f"{self.spec.partition_by}={day or HIVE_DEFAULT_PARTITION}"

    def _partition(self, day: Day) -> str:
        return f"PARTITION ({self.spec.partition_by} = {quote_sql_string(str(day)) if day else 'NULL'})"

    def _change(
        self, df: DataFrame, replaced_days: frozenset[Day] | None, batch: Batch
    ) -> None:
        """Stage and commit ``df``.

        Append if ``replaced_days`` is None. Otherwise, replace those partitions and any in ``df``.
        """
        if self.has_batch(batch):
            return
        staging_dir = OwnedFolder(self.spark, self._change_folder, STAGED)
        try:
            self._as_stored(df).write.partitionBy(self.spec.partition_by).parquet(
                staging_dir.path
            )
            staged_days = frozenset(
                _parse_partition_day(name)
                for name in staging_dir.entry_names()
                if "=" in name
            )
            superseded_days = (
                frozenset()
                if replaced_days is None
                else (replaced_days | staged_days) & self.days()
            )
            if self._journal.latest_id() != self._known_change:
                raise ConcurrentChangeError(
                    f"another job has changed {self.name}; run this one again"
                )
            change = Change(staging_dir.path, staged_days, superseded_days)
            self._journal.begin(change, batch)
            self._known_change = change.staging
            self._complete(change)
        finally:
            pending_change = self._journal.unfinished()
            if pending_change is None or pending_change.staging != staging_dir.path:
                staging_dir.remove()

    def _complete(self, change: Change) -> None:
        staging_dir = Location(self.spark, change.staging)
        if not staging_dir.exists():
            raise UnfinishedChangeError(
                f"{self.name} cannot be completed without {staging_dir.path}"
            )
        if change.superseded and not self._journal.is_cleared():
            self._clear(change)
            self._journal.confirm_cleared()
        self._folder.make_folder()
        for day in sorted(change.filled, key=str, reverse=True):
            self._move_in(staging_dir, day)
        self._register(change.filled)
        self._journal.finish()

    def _clear(self, change: Change) -> None:
        """Truncate and drop the superseded partitions.

        An overwrite statement can target either one partition or all of them, so it runs against
        a temporary table that contains only the superseded partitions.
        """
        partition_dirs = {
            self._partition(day): self._folder_name(day) for day in change.superseded
        }
        partition_clauses = " ".join(
            f"{partition} LOCATION {quote_sql_string(f'{self.location}/{name}')}"
            for partition, name in partition_dirs.items()
        )
        temp_table = Table(
            self.spark, self.spec, f"{self.name}_superseded", f"{change.staging}/none"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {temp_table.name}")
        temp_table.create()
        self.spark.sql(f"ALTER TABLE {temp_table.name} ADD {partition_clauses}")
        # Spark treats a table as already empty if its root directory does not exist.
        Location(self.spark, temp_table.location).make_folder()
        temp_table.overwrite(self.spark.createDataFrame([], self.spec.schema).limit(0))
        self.spark.sql(f"DROP TABLE {temp_table.name}")
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partition_dirs)}"
        )

    def _move_in(self, staging_dir: Location, day: Day) -> None:
        name = self._folder_name(day)
        staging_dir.child(name).move_files_to(self._folder.child(name))

    def _register(self, days: frozenset[Day]) -> None:
        if new_days := days - self._catalog_days():
            partitions = " ".join(map(self._partition, new_days))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(self.name)


def _parse_partition_day(dir_name: str) -> Day:
    value = parse_partition_value(dir_name)
    return date.fromisoformat(value) if value else None
