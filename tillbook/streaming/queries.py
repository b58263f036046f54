"""Streaming entry points, each processing all available input files into its own new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.loads import import_history
from tillbook.sources.declarations import (
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
)
from tillbook.streaming import checkouts, purchases, totals, visits
from tillbook.streaming.runner import drain
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse


def stream_purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed purchases exactly once and return the fact table."""
    warehouse = Warehouse.in_scratch(spark)
    drain(purchases.append_facts(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return warehouse.facts.read()


def stream_purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed purchases and return the stored rows, one per key."""
    warehouse = Warehouse.in_scratch(spark)
    drain(purchases.drop_redeliveries(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return warehouse.table(specs.UNIQUE_PURCHASES).read()


def stream_facts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest streamed restatement per key into the history and return the fact table."""
    warehouse = Warehouse.in_scratch(spark)
    import_history(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    drain(
        purchases.apply_restatements(RESTATED_EVENTS.stream(spark, data_dir), warehouse)
    )
    return warehouse.facts.read()


def stream_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly report incrementally and return it after the last micro-batch."""
    warehouse = Warehouse.in_scratch(spark)
    drain(totals.keep_monthly_report(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return warehouse.report.read()


def stream_hourly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase count and value per hour and medium, and return the stored windows."""
    warehouse = Warehouse.in_scratch(spark)
    drain(totals.keep_hourly_purchases(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return warehouse.table(specs.HOURLY_PURCHASES).read().drop("report_month")


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the raw feed for malformed lines and invalid purchases, and return counts per file."""
    warehouse = Warehouse.in_scratch(spark)
    drain(totals.monitor_feed(FEED_LINES.stream(spark, data_dir), warehouse))
    return totals.feed_health(warehouse)


def stream_inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed events with a 30-minute inactivity gap and return all visits."""
    warehouse = Warehouse.in_scratch(spark)
    drain(visits.keep_visits(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return visits.read_current_visits(warehouse)


def stream_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track streamed checkouts and return those not followed by a purchase within an hour."""
    warehouse = Warehouse.in_scratch(spark)
    drain(checkouts.watch_checkouts(WEB_EVENTS.stream(spark, data_dir), warehouse))
    return checkouts.read_abandoned_checkouts(warehouse)
