"""Streaming aggregations that are idempotent under micro-batch replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.events.facts import purchase_facts
from tillbook.functions.days import month_start, utc_day
from tillbook.functions.money import sum_to_cents
from tillbook.quality.deliveries import FEED_ERROR_TYPES, count_feed_errors
from tillbook.reports.monthly import medium, monthly_report
from tillbook.scratch import working_copy
from tillbook.streaming.runner import StreamJob
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.journal import StreamBatch
from tillbook.warehouse.ledgers import compute_net_balances


def keep_monthly_report(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that overwrites the monthly report with totals for all purchases streamed so far."""

    def write_report(report_df: DataFrame, _batch_id: StreamBatch) -> None:
        warehouse.store(specs.REPORT, report_df)

    totals_df = monthly_report(purchase_facts(events))
    return StreamJob("report", totals_df, warehouse, write_report, "complete")


def keep_hourly_purchases(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts purchase count and value per UTC hour and traffic medium."""
    merge_keys = ["hour_start", "traffic_source_medium"]
    month = month_start(utc_day(F.unix_micros("hour_start")))

    def upsert_hourly_totals(batch_df: DataFrame, _batch_id: StreamBatch) -> None:
        table = warehouse.for_writing(specs.HOURLY_PURCHASES)
        with working_copy(
            batch_df.withColumn("report_month", month), "hours"
        ) as updates_df:
            months = table.days_of(updates_df)
            unchanged_df = table.read_days(months).join(updates_df, merge_keys, "anti")
            table.replace(months, unchanged_df.unionByName(updates_df))

    totals_df = (
        purchase_facts(events)
        .groupBy(F.window(F.timestamp_micros("event_timestamp"), "1 hour"), medium())
        .agg(
            F.count("*").alias("purchases"),
            sum_to_cents("event_value_in_usd").alias("value_usd"),
        )
        .withColumn("hour_start", F.col("window.start"))
        .drop("window")
    )
    return StreamJob("hourly", totals_df, warehouse, upsert_hourly_totals, "update")


def monitor_feed(lines: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that counts malformed lines and invalid purchases per feed file.

    Each micro-batch appends its own counts to a ledger in the assertion schema, so the stream
    stays stateless regardless of how many files arrive.
    """

    def append_error_counts(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        counts_df = count_feed_errors(batch_df).withColumn(
            "checked_day", F.current_date()
        )
        warehouse.for_writing(specs.FEED_HEALTH).append(counts_df, batch=batch_id)

    return StreamJob("feed_health", lines, warehouse, append_error_counts)


def feed_health(warehouse: Warehouse) -> DataFrame:
    """Return cumulative counts per monitored file, with ``passed`` true if it has no errors."""
    entries_df = warehouse.table(specs.FEED_HEALTH).read().drop("checked_day")
    return compute_net_balances(entries_df, specs.FEED_HEALTH).withColumn(
        "passed", F.greatest(*FEED_ERROR_TYPES) == 0
    )
