"""Detect abandoned checkouts: those with no purchase by the same user within the next hour.

A checkout is completed (settled) if a purchase occurs at or after it in the same hourly bucket,
or within an hour of it in the next bucket. Both checks need only the purchase span: the first and
last purchase timestamp per user and hour. Each checkout therefore joins to at most one row, even
for shared devices with many purchases.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import CHECKOUT, PURCHASE, event_name_in, visitor_events
from tillbook.functions.days import (
    HOUR_MICROS,
    day_in,
    month_start,
    month_starts,
    time_bucket,
    utc_day,
)
from tillbook.operators.joins import salted_join, split_by_key_bitmap
from tillbook.scratch import Store, workspace
from tillbook.streaming.runner import StreamJob
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.dated import DatePartitionedTable
from tillbook.warehouse.journal import StreamBatch
from tillbook.warehouse.ledgers import compute_net_balances, build_reversal_entries

CHECKOUT_COLUMNS = (
    USER,
    "event_timestamp",
    "traffic_source_medium",
    "event_value_in_usd",
)


def watch_checkouts(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains the ``unsettled_checkouts`` ledger, allowing out-of-order events."""

    def process_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        pending_table = warehouse.for_writing(specs.UNSETTLED_CHECKOUTS)
        spans_table = warehouse.for_writing(specs.PURCHASE_SPANS)
        if pending_table.has_batch(batch_id):
            return
        with workspace(batch_df.sparkSession) as store:
            new_events = store(batch_df, "arrived")
            new_spans = _aggregate_purchase_spans(
                new_events.filter(event_name_in(PURCHASE))
            )
            spans_table.append(new_spans, batch=batch_id)
            new_pending = _find_new_pending_checkouts(
                pending_table, spans_table, new_events.filter(event_name_in(CHECKOUT))
            )
            reversals = build_reversal_entries(
                _find_newly_completed_checkouts(pending_table, new_spans, store),
                pending_table.spec,
            )
            pending_table.append(
                compute_net_balances(
                    new_pending.unionByName(reversals), pending_table.spec
                ),
                batch=batch_id,
            )

    relevant_events = visitor_events(events).filter(event_name_in(CHECKOUT, PURCHASE))
    stream_df = relevant_events.select(*CHECKOUT_COLUMNS, "event_name")
    return StreamJob("checkouts", stream_df, warehouse, process_batch)


def read_abandoned_checkouts(
    warehouse: Warehouse, as_of_micros: int | None = None
) -> DataFrame:
    """Return pending checkouts, limited to those over an hour old at ``as_of_micros`` if given."""
    entries = warehouse.table(specs.UNSETTLED_CHECKOUTS).read()
    if as_of_micros is not None:
        entries = entries.filter(F.col("event_timestamp") < as_of_micros - HOUR_MICROS)
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    checkouts = compute_net_balances(entries, specs.UNSETTLED_CHECKOUTS).select(
        *CHECKOUT_COLUMNS, copy_index
    )
    return checkouts.select(*CHECKOUT_COLUMNS)


def _find_new_pending_checkouts(
    pending_table: DatePartitionedTable,
    spans_table: DatePartitionedTable,
    new_checkouts: DataFrame,
) -> DataFrame:
    """Return ledger entries for the batch's checkouts that have no matching purchase yet."""
    checkout_day = utc_day(F.col("event_timestamp")).alias("checkout_day")
    checkouts = new_checkouts.select(
        *CHECKOUT_COLUMNS, checkout_day, F.lit(1).alias("copies")
    )
    candidate_spans, _ = split_by_key_bitmap(
        _read_nearby_spans(spans_table, pending_table.days_of(checkouts)),
        checkouts,
        [USER],
    )
    return _filter_by_outcome(checkouts, candidate_spans, settled=False)


def _find_newly_completed_checkouts(
    pending_table: DatePartitionedTable, new_spans: DataFrame, store: Store
) -> DataFrame:
    """Return existing ledger entries for checkouts completed by the batch's purchases."""
    first_timestamp = F.col("first_timestamp")
    affected_day = F.explode(
        F.array(utc_day(first_timestamp), utc_day(first_timestamp - HOUR_MICROS))
    )
    days = pending_table.days_of(new_spans.select(affected_day.alias("checkout_day")))
    candidate_checkouts, _ = split_by_key_bitmap(
        pending_table.read_days(days), new_spans, [USER]
    )
    return _filter_by_outcome(
        store(candidate_checkouts, "waiting"), new_spans, settled=True
    )


def _hour_bucket(column_name: str) -> Column:
    return time_bucket(F.col(column_name), HOUR_MICROS)


def _aggregate_purchase_spans(purchases: DataFrame) -> DataFrame:
    return (
        purchases.groupBy(USER, _hour_bucket("event_timestamp").alias("hour"))
        .agg(
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
        )
        .withColumn("span_day", utc_day(F.col("first_timestamp")))
        .withColumn("report_month", month_start("span_day"))
    )


def _read_nearby_spans(
    spans_table: DatePartitionedTable, checkout_days: set[date]
) -> DataFrame:
    days = checkout_days | {day + timedelta(days=1) for day in checkout_days}
    return spans_table.read_days(month_starts(days)).filter(day_in("span_day", days))


def _filter_by_outcome(
    checkouts: DataFrame, spans: DataFrame, settled: bool
) -> DataFrame:
    """Return checkouts with a matching purchase in ``spans`` if ``settled``, else those without."""
    is_same_hour = F.col("hours_back") == 0
    hourly_bounds = (
        spans.withColumn("hours_back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            USER, (_hour_bucket("first_timestamp") - F.col("hours_back")).alias("hour")
        )
        .agg(
            F.max(F.when(is_same_hour, F.col("last_timestamp"))).alias("last_in_hour"),
            F.min(F.when(~is_same_hour, F.col("first_timestamp"))).alias(
                "first_in_next"
            ),
        )
    )
    checkout_time = F.col("event_timestamp")
    is_completed = (F.col("last_in_hour") >= checkout_time) | (
        F.col("first_in_next") <= checkout_time + HOUR_MICROS
    )
    checkouts_with_hour = checkouts.withColumn("hour", _hour_bucket("event_timestamp"))
    joined = salted_join(checkouts_with_hour, hourly_bounds, [USER, "hour"], "left")
    return joined.filter(is_completed.eqNullSafe(True) == settled).select(
        *checkouts.columns
    )
