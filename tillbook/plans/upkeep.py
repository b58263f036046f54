"""Table maintenance: user erasure, small-file compaction and backfills."""

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.functions.days import Day
from tillbook.operators.joins import find_hot_key_hashes, salted_join, combine_summaries
from tillbook.operators.layout import repartition_for_write
from tillbook.plans.audit import LENIENT_OPTIONS, LoadOptions
from tillbook.plans.loads import backfill
from tillbook.plans.reporting import rebuild_report
from tillbook.quality.summaries import summarise_days
from tillbook.scratch import materialize, working_copy
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.dated import DatePartitionedTable
from tillbook.warehouse.ledgers import compute_net_balances
from tillbook.warehouse.tables import Table

TARGET_FILE_BYTES = 256 * 2**20


def erase_users(warehouse: Warehouse, requests: DataFrame) -> list[str]:
    """Delete the requesting users' rows from every table with user IDs, and rebuild the report.

    IDs must match exactly. Only partitions containing matching rows are rewritten. Returns the
    names of the tables that changed.
    """
    with working_copy(
        requests.select(USER).dropna().distinct(), "erasures"
    ) as users_df:
        tables = map(warehouse.for_writing, filter(warehouse.holds, specs.USER_TABLES))
        changed_tables = [
            table.spec.name
            for table in tables
            if _erase_users_from_table(table, users_df)
        ]
    rebuild_report(warehouse)
    return changed_tables


def find_unerased_folders(warehouse: Warehouse) -> list[str]:
    """List folders orphaned by killed jobs that may contain user IDs and need manual removal."""
    existing_specs = filter(warehouse.holds, specs.USER_TABLES)
    return [
        folder
        for spec in existing_specs
        for folder in warehouse.table(spec).leftovers()
    ]


def _erase_users_from_table(table: Table, users_df: DataFrame) -> bool:
    hot_key_hashes = find_hot_key_hashes(table.read(), [USER])

    def join_users(df: DataFrame, how: str) -> DataFrame:
        return salted_join(df, users_df, [USER], how, hot_key_hashes)

    matched_df = join_users(table.read(), "semi")
    if isinstance(table, DatePartitionedTable):
        days = table.days_of(matched_df)
        if days:
            table.replace(days, join_users(table.read_days(days), "anti"))
        return bool(days)
    if matched_df.isEmpty():
        return False
    with working_copy(join_users(table.read(), "anti"), "kept") as remaining_df:
        table.overwrite(remaining_df)
    return True


def compact(
    table: DatePartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> set[Day]:
    """Compact partitions that have more files than their size requires and return their dates.

    Each partition gets one file per ``target_file_bytes``, each written by a separate task. Ledger
    entries are aggregated into net balances during the rewrite.
    """
    usage = table.usage()
    target_counts = {
        day: math.ceil(stats.size / target_file_bytes) for day, stats in usage.items()
    }
    files_per_day = {
        day: count
        for day, count in target_counts.items()
        if usage[day].files > count > 0
    }
    if files_per_day:
        df = table.read_days(files_per_day)
        row_hash = F.xxhash64(F.monotonically_increasing_id())
        if table.spec.summed:
            df = compute_net_balances(df, table.spec)
            row_hash = F.xxhash64(*table.spec.columns)
        table.replace_as_dealt(
            files_per_day,
            repartition_for_write(df, table.spec.partition_by, files_per_day, row_hash),
        )
    return set(files_per_day)


def compact_all(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact every table that receives appends and return the rewritten partition counts."""
    tables = map(warehouse.for_writing, filter(warehouse.holds, specs.APPENDED_TABLES))
    return {table.spec.name: len(compact(table, target_file_bytes)) for table in tables}


def compact_and_compare(warehouse: Warehouse) -> DataFrame:
    """Compact the facts table and return daily totals with file counts before and after."""
    facts_table = warehouse.for_writing(specs.FACTS)
    usage_before = facts_table.usage()
    compact(facts_table)
    usage_after = facts_table.usage()
    file_counts = {
        "event_date": pa.array(list(usage_after), pa.date32()),
        "files_before": pa.array(
            [usage_before[day].files for day in usage_after], pa.int64()
        ),
        "files_after": pa.array(
            [stats.files for stats in usage_after.values()], pa.int64()
        ),
    }
    file_counts_df = warehouse.spark.createDataFrame(pa.table(file_counts))
    return combine_summaries(
        summarise_days(facts_table.read()), file_counts_df, keys=["event_date"]
    )


def backfill_and_compare(
    warehouse: Warehouse,
    events: DataFrame,
    first: date,
    last: date,
    options: LoadOptions = LENIENT_OPTIONS,
) -> DataFrame:
    """Backfill a date range and return each stored partition's row counts before and after."""
    facts_table = warehouse.for_writing(specs.FACTS)
    before_df = materialize(facts_table.read().groupBy("event_date").count(), "days")
    backfill(warehouse, events, first, last, options)
    comparison_df = combine_summaries(
        summarise_days(facts_table.read()), before_df, keys=["event_date"]
    )
    return comparison_df.filter("row_count IS NOT NULL").select(
        "event_date",
        F.col("event_date").between(first, last).eqNullSafe(True).alias("backfilled"),
        F.coalesce("count", F.lit(0)).alias("rows_before"),
        F.col("row_count").alias("rows_after"),
        F.col("value_usd").alias("value_after_usd"),
    )
