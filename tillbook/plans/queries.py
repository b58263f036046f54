"""Pipeline jobs that each read a directory of input tables into a new temporary warehouse.

To run them against a persistent warehouse, use the CLI or call the underlying functions.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.events.facts import purchase_facts
from tillbook.functions.days import day_in
from tillbook.plans import (
    enforcement,
    loads,
    profiles,
    reporting,
    runs,
    upkeep,
    versions,
)
from tillbook.quality.reconcile import reconcile_report, reconcile_source
from tillbook.reports.monthly import build_weekly_report
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.csv_files import read_csv, read_numbered_csv, write_csv
from tillbook.sources.declarations import (
    ERASURE_REQUESTS,
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
)
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse

SHOP_LABELS = {
    "data_schema": {"layer": "all", "project": "web_shop"},
    "assertion_schema": {"purpose": "assertions", "project": "web_shop"},
    "facts": {"layer": "silver", "project": "web_shop"},
    "report": {"layer": "gold", "project": "web_shop"},
}


def _warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    loads.import_history(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    return warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on top of the imported history and return the rebuilt report."""
    warehouse = _warehouse_with_history(spark, data_dir)
    runs.run(warehouse, WEB_EVENTS.read(spark, data_dir))
    return warehouse.report.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the imported history and its report from raw events and return the report."""
    warehouse = _warehouse_with_history(spark, data_dir)
    reporting.rebuild_report(warehouse)
    runs.run(warehouse, WEB_EVENTS.read(spark, data_dir), full_refresh=True)
    return warehouse.report.read()


def manual_build_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from scratch, export the report and return a one-row validation summary."""
    events = WEB_EVENTS.read(spark, data_dir)
    return runs.build_and_validate(
        Warehouse.in_scratch(spark), events, new_scratch_path(spark, "export")
    )


def assertion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of both layers and return the stored result of each assertion."""
    warehouse = Warehouse.in_scratch(spark)
    runs.run(warehouse, WEB_EVENTS.read(spark, data_dir), full_refresh=True)
    return warehouse.table(specs.ASSERTION_RESULTS).read()


def catalog_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the schemas and tables and return their column metadata from the catalog.

    Loads the history rows that have all required fields, then reruns setup as a later job would.
    """
    warehouse = Warehouse.in_scratch(spark)
    warehouse.set_up()
    valid_df = PURCHASE_HISTORY.read(spark, data_dir).dropna(
        subset=specs.FACTS.required_columns
    )
    loads.import_history(warehouse, valid_df)
    reopened = Warehouse(spark, warehouse.root, warehouse.data_schema)
    reopened.set_up()
    return reopened.describe()


def catalog_labels(
    spark: SparkSession, data_dir: str, labels: dict = SHOP_LABELS
) -> DataFrame:
    """Label the schemas and tables, reload both tables and return the labels from the catalog."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.set_up(labels)
    reopened = Warehouse(spark, warehouse.root, warehouse.data_schema)
    loads.import_history(reopened, PURCHASE_HISTORY.read(spark, data_dir), replace=True)
    reporting.rebuild_report(reopened)
    return reopened.describe_labels()


def facts_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all raw purchases into the facts table and return it."""
    warehouse = Warehouse.in_scratch(spark)
    loads.load_full(warehouse, WEB_EVENTS.read(spark, data_dir))
    return warehouse.facts.read()


def facts_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append purchases dated after the imported history and return the full facts table."""
    warehouse = _warehouse_with_history(spark, data_dir)
    loads.load_incremental(warehouse, WEB_EVENTS.read(spark, data_dir))
    return warehouse.facts.read()


def facts_required_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and new purchases with date and user required, and return counts per batch.

    A batch with nulls in either column is rejected, then retried without the invalid rows.
    """
    warehouse = Warehouse.in_scratch(spark)
    history = PURCHASE_HISTORY.read(spark, data_dir)
    events = WEB_EVENTS.read(spark, data_dir)
    load_history = partial(loads.import_history, warehouse, history)
    load_events = partial(loads.load_incremental, warehouse, events)
    history_counts_df = enforcement.load_with_quarantine_fallback(
        warehouse, "history", history, load_history
    )
    new_facts_df = purchase_facts(events).filter(
        F.col("event_date") > loads.get_high_water_mark(warehouse)
    )
    return history_counts_df.union(
        enforcement.load_with_quarantine_fallback(
            warehouse, "events", new_facts_df, load_events
        )
    )


def facts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restated purchases into the imported history and return the full facts table."""
    warehouse = _warehouse_with_history(spark, data_dir)
    loads.upsert(warehouse, RESTATED_EVENTS.read(spark, data_dir))
    return warehouse.facts.read()


def facts_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the history and its restatements, and return all versions with validity periods."""
    warehouse = Warehouse.in_scratch(spark)
    history = PURCHASE_HISTORY.read(spark, data_dir)
    versions.record_versions(warehouse, history, RESTATED_EVENTS.read(spark, data_dir))
    return versions.read_versions(warehouse)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases from the JSON Lines feed, quarantine malformed lines and return the facts."""
    warehouse = Warehouse.in_scratch(spark)
    loads.ingest_feed(warehouse, FEED_LINES.read(spark, data_dir))
    return warehouse.facts.read()


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to the imported history and return the remaining facts."""
    warehouse = _warehouse_with_history(spark, data_dir)
    upkeep.erase_users(warehouse, ERASURE_REQUESTS.read(spark, data_dir))
    return warehouse.facts.read()


def visitor_profiles(
    spark: SparkSession, data_dir: str, cutoff_suffix: str = "20241231"
) -> DataFrame:
    """Build and return user profiles in two batches: shards through the cutoff, then the rest."""
    warehouse = Warehouse.in_scratch(spark)
    events = WEB_EVENTS.read(spark, data_dir)
    in_first_batch = F.col("shard_suffix") <= cutoff_suffix
    for shard_filter in (in_first_batch, ~in_first_batch):
        profiles.update_profiles(warehouse, events.filter(shard_filter))
    return profiles.read_profiles(warehouse)


def report_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the report table from the purchase history and return it."""
    warehouse = Warehouse.in_scratch(spark)
    reporting.rebuild_report(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    return warehouse.report.read()


def report_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all raw purchases to the history and rebuild only the months with new facts.

    Returns the report, with ``refreshed`` marking those months.
    """
    warehouse = _warehouse_with_history(spark, data_dir)
    reporting.rebuild_report(warehouse)
    load_result = loads.add_purchases(warehouse, WEB_EVENTS.read(spark, data_dir))
    months = reporting.refresh_report(warehouse, load_result.days)
    is_refreshed = F.coalesce(day_in("report_month", months), F.lit(False))
    return warehouse.report.read().withColumn("refreshed", is_refreshed)


def weekly_period_report(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 5, 15),
    last: date = date(2024, 7, 14),
) -> DataFrame:
    """Return the report metrics by week, reading only the fact partitions in the date range."""
    return build_weekly_report(
        _warehouse_with_history(spark, data_dir).facts.read(), first, last
    )


def facts_report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load and reconcile the report with the facts, before and after rebuilding it."""
    warehouse = _warehouse_with_history(spark, data_dir)

    def reconcile_stage(stage: str) -> DataFrame:
        counts_df = reconcile_report(warehouse.facts.read(), warehouse.report.read())
        return counts_df.select(F.lit(stage).alias("stage"), "*")

    reporting.rebuild_report(warehouse)
    loads.load_incremental(warehouse, WEB_EVENTS.read(spark, data_dir))
    before_df = materialize(reconcile_stage("before_rebuild"), "reconciliation")
    reporting.rebuild_report(warehouse)
    return before_df.union(reconcile_stage("after_rebuild"))


def source_facts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return daily counts of purchases loaded or skipped, by reason."""
    warehouse = _warehouse_with_history(spark, data_dir)
    events = WEB_EVENTS.read(spark, data_dir)
    high_water_mark = loads.get_high_water_mark(warehouse)
    loads.load_incremental(warehouse, events)
    return reconcile_source(events, warehouse.facts.read(), high_water_mark)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchase history report as sorted CSV and read it back with row numbers."""
    warehouse = Warehouse.in_scratch(spark)
    folder = new_scratch_path(spark, "export")
    reporting.rebuild_report(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    reporting.export_report(warehouse, folder)
    return read_numbered_csv(spark, folder, specs.REPORT.schema)


def facts_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all purchase facts to CSV without a shuffle and read them back."""
    folder = new_scratch_path(spark, "extract")
    write_csv(purchase_facts(WEB_EVENTS.read(spark, data_dir)), folder)
    return read_csv(spark, folder, specs.FACTS.schema)
