"""Load strategies for writing raw purchase events to the facts table.

Every load flattens its source once and audits the purchases before publishing them. An
interrupted load is completed by the next job that writes to the table.
"""

import uuid
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import FACT_KEY, VERSION
from tillbook.events.facts import loadable, flatten_purchases_for_audit
from tillbook.events.selection import PURCHASE
from tillbook.functions.days import Day, day_text, parse_day
from tillbook.operators.layout import count_rows_per_partition
from tillbook.operators.merge import KeyedMerge
from tillbook.plans.audit import (
    LENIENT_OPTIONS,
    LoadOptions,
    LoadResult,
    audit_batch,
    enforce_required_fields,
)
from tillbook.quality.blockers import AMBIGUOUS_MATCH
from tillbook.scratch import cached, working_copy, workspace
from tillbook.sources.feed import parse_lines
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.journal import Batch
from tillbook.warehouse.specs import FACTS, UNREADABLE_LINES

# High-water mark used when the table has no dated rows.
INITIAL_HIGH_WATER_MARK = date(1970, 1, 1)


def import_history(
    warehouse: Warehouse,
    history: DataFrame,
    replace: bool = False,
    options: LoadOptions = LENIENT_OPTIONS,
) -> None:
    """Seed the facts table with historical facts whose raw events are no longer available.

    All rows are loaded unless ``options`` enforces the required columns.
    """
    facts_table = warehouse.for_writing(FACTS)
    if facts_table.days() and not replace:
        raise ValueError(f"{facts_table.name} already holds facts")
    enforce_required_fields(warehouse, history, options)
    accepted_df = history.filter(options.admits())
    write = facts_table.overwrite if replace else facts_table.append
    write(accepted_df, count_rows_per_partition(accepted_df, FACTS.partition_by))


def get_high_water_mark(warehouse: Warehouse) -> date:
    """Return the exclusive start date for the next incremental load."""
    return warehouse.facts.latest_day() or INITIAL_HIGH_WATER_MARK


def load_full(
    warehouse: Warehouse, events: DataFrame, options: LoadOptions = LENIENT_OPTIONS
) -> LoadResult:
    """Overwrite the table with the source purchases, dropping partitions absent from the source."""
    return _replace(warehouse, events, warehouse.for_writing(FACTS).days(), options)


def load_incremental(
    warehouse: Warehouse, events: DataFrame, options: LoadOptions = LENIENT_OPTIONS
) -> LoadResult:
    """Append purchases dated after the high-water mark, leaving existing partitions unchanged.

    Late-arriving purchases for dates already loaded are never picked up; use ``load_lookback``
    or ``backfill`` to recover them.
    """
    warehouse.facts.recover()
    high_water_mark = day_text(get_high_water_mark(warehouse))
    return add_purchases(
        warehouse,
        _filter_events_by_period(events, lambda day: day > high_water_mark),
        options,
    )


def load_lookback(
    warehouse: Warehouse,
    events: DataFrame,
    days: int = 3,
    options: LoadOptions = LENIENT_OPTIONS,
) -> LoadResult:
    """Reload from ``days`` days before the high-water mark to pick up late-arriving purchases."""
    if days < 0:
        raise ValueError("the lookback cannot be negative")
    high_water_mark = warehouse.for_writing(FACTS).latest_day() or date.min
    first = date.fromordinal(max(high_water_mark.toordinal() - days, 1))
    return backfill(warehouse, events, first, date.max, options)


def backfill(
    warehouse: Warehouse,
    events: DataFrame,
    first: date,
    last: date,
    options: LoadOptions = LENIENT_OPTIONS,
) -> LoadResult:
    """Replace partitions ``first`` through ``last`` with the source purchases from any shard."""
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    in_range_df = _filter_events_by_period(
        events, lambda day: day.between(day_text(first), day_text(last))
    )
    existing_days = [
        day
        for day in warehouse.for_writing(FACTS).days()
        if day and first <= day <= last
    ]
    return _replace(warehouse, in_range_df, existing_days, options)


def add_purchases(
    warehouse: Warehouse,
    events: DataFrame,
    options: LoadOptions = LENIENT_OPTIONS,
    batch_id: str | None = None,
) -> LoadResult:
    """Append all purchases in a new batch of events, regardless of date.

    The rows alone cannot distinguish a retry from a new batch, so pass ``batch_id`` to make the
    load idempotent: replaying a batch is a no-op, however long ago it was loaded.
    """
    return add_screened(
        warehouse,
        flatten_purchases_for_audit(events, options.marker),
        options,
        batch_id,
    )


def add_screened(
    warehouse: Warehouse, flattened_df: DataFrame, options: LoadOptions, batch: Batch
) -> LoadResult:
    """Like ``add_purchases``, but for the output of ``flatten_purchases_for_audit``."""
    facts_table = warehouse.for_writing(FACTS)
    if facts_table.has_batch(batch):
        return LoadResult()
    with cached(flattened_df):
        result = audit_batch(warehouse, flattened_df, options, batch=batch)
        facts_table.append(
            loadable(flattened_df).filter(options.admits()), result.per_day, batch
        )
    return result


def upsert(
    warehouse: Warehouse,
    restated_events: DataFrame,
    options: LoadOptions = LENIENT_OPTIONS,
    batch_id: str | None = None,
) -> LoadResult:
    """Upsert restated purchases on the fact key, rewriting only the affected partitions.

    Matched rows are updated from the highest restatement version for their key, and unmatched
    purchases are inserted. Keys containing a null never match, so a retry inserts those rows
    again unless it uses the same ``batch_id``.
    """
    facts_table = warehouse.for_writing(FACTS)
    if facts_table.has_batch(batch_id):
        return LoadResult()
    flattened_df = flatten_purchases_for_audit(
        restated_events, options.marker, [VERSION]
    )
    with cached(flattened_df) as cached_df, workspace(warehouse.spark) as store:
        source_df = loadable(cached_df, [VERSION]).filter(options.admits())
        target_df = facts_table.read_days(facts_table.days_of(source_df))
        merge = KeyedMerge(target_df, source_df, FACT_KEY, VERSION, store)
        updates_df = store(merge.updates(), "updates")
        result = audit_batch(
            warehouse,
            cached_df,
            options,
            _find_conflicting_updates(updates_df),
            batch_id,
        )
        facts_table.replace(result.days, merge.result(updates_df), batch=batch_id)
    return result


def ingest_feed(
    warehouse: Warehouse,
    lines: DataFrame,
    options: LoadOptions = LENIENT_OPTIONS,
    batch_id: str | None = None,
) -> LoadResult:
    """Run ``add_purchases`` on raw JSON lines, quarantining malformed lines in a separate table."""
    is_malformed = F.col("defect").isNotNull()
    filtered_df = (
        parse_lines(lines)
        .filter(is_malformed | (F.col("event.event_name") == PURCHASE))
        .withColumn("json_text", F.when(is_malformed, F.col("json_text")))
    )
    with working_copy(filtered_df, "feed") as parsed_df:
        warehouse.table(UNREADABLE_LINES).overwrite_partitions(
            parsed_df.filter(is_malformed).withColumn(
                "batch_id", F.lit(batch_id or uuid.uuid4().hex)
            )
        )
        return add_purchases(
            warehouse,
            parsed_df.filter(~is_malformed).select("event.*"),
            options,
            batch_id,
        )


def _filter_events_by_period(
    events: DataFrame, in_period: Callable[[Column], Column]
) -> DataFrame:
    """Return events in the period, plus all with an invalid date, as their period is unknown.

    The filter uses the raw date string, and other shards are scanned separately, so that Parquet
    predicate pushdown can skip their row groups that have no matching date. The scan for invalid
    dates in those shards prunes the array columns, which account for most of their size.
    """
    shard_in_period = in_period(F.col("shard_suffix"))
    date_in_period = in_period(F.col("event_date"))
    has_invalid_date = parse_day("event_date").isNull()
    period_shards_df = events.filter(
        shard_in_period & (date_in_period | has_invalid_date)
    )
    other_shards_df = events.filter(~shard_in_period | F.col("shard_suffix").isNull())
    invalid_date_df = other_shards_df.filter(has_invalid_date).select(
        "event_name", "event_date", "traffic_source"
    )
    matching_date_df = other_shards_df.filter(date_in_period & ~has_invalid_date)
    return period_shards_df.union(matching_date_df).unionByName(
        invalid_date_df, allowMissingColumns=True
    )


def _replace(
    warehouse: Warehouse,
    events: DataFrame,
    superseded: Iterable[Day],
    options: LoadOptions,
) -> LoadResult:
    """Overwrite partitions that have source purchases and drop the other ``superseded`` ones."""
    with cached(flatten_purchases_for_audit(events, options.marker)) as flattened_df:
        result = audit_batch(warehouse, flattened_df, options)
        dropped_days = frozenset(superseded) - result.days
        warehouse.facts.replace(
            dropped_days,
            loadable(flattened_df).filter(options.admits()),
            result.per_day,
        )
    return LoadResult(result.per_day, result.issues, dropped_days)


def _find_conflicting_updates(updates_df: DataFrame) -> DataFrame:
    """Return audit issues for updates that match more than one source purchase."""
    return updates_df.filter("versions > 1").select(
        F.lit(AMBIGUOUS_MATCH).alias("reason"),
        F.date_format("event_date", "yyyyMMdd").alias("day_text"),
        F.col("versions").alias("purchases"),
    )
