"""Data quality queries, each run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.events.facts import purchase_facts
from tillbook.plans.loads import import_history, load_full, load_incremental
from tillbook.quality import (
    anomalies,
    assertions,
    blockers,
    deliveries,
    reconcile,
    summaries,
)
from tillbook.quality.baseline import compare_to_baseline, measure_facts, measure_source
from tillbook.reports.monthly import monthly_report
from tillbook.scratch import materialize, new_scratch_path
from tillbook.sources.declarations import (
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
)
from tillbook.sources.shards import read_shards, write_shards
from tillbook.warehouse.catalog import Warehouse


def _get_failing_rows(suite: assertions.AssertionSuite, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.in_scratch(df.sparkSession)
    assertions.run_assertion_suite(warehouse, suite, df)
    return warehouse.table(suite.failed_rows).read()


def _write_event_shards(spark: SparkSession, data_dir: str) -> str:
    root = new_scratch_path(spark, "shards")
    write_shards(WEB_EVENTS.read(spark, data_dir), root)
    return root


def facts_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the purchase history and return the failing rows from the assertion schema."""
    return _get_failing_rows(
        assertions.FACTS_SUITE, PURCHASE_HISTORY.read(spark, data_dir)
    )


def report_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the monthly report and return the failing rows from the assertion schema."""
    report = materialize(
        monthly_report(PURCHASE_HISTORY.read(spark, data_dir)), "report"
    )
    return _get_failing_rows(assertions.REPORT_SUITE, report)


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct users and date range of the raw purchase events."""
    return summaries.summarise_source(WEB_EVENTS.read(spark, data_dir))


def source_baseline_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the facts against the source after an incremental load and after a full load."""
    warehouse = Warehouse.in_scratch(spark)
    events = WEB_EVENTS.read(spark, data_dir)
    import_history(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    load_incremental(warehouse, events)
    after_append = materialize(
        measure_facts(warehouse.facts.read(), "after_append"), "measures"
    )
    load_full(warehouse, events)
    after_full_load = measure_facts(warehouse.facts.read(), "after_full_load")
    return compare_to_baseline(measure_source(events), after_append, after_full_load)


def facts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the purchase history."""
    return summaries.summarise_facts(PURCHASE_HISTORY.read(spark, data_dir))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the monthly report built from the purchase history."""
    return summaries.summarise_report(
        monthly_report(PURCHASE_HISTORY.read(spark, data_dir))
    )


def facts_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the purchase history, with either identical or conflicting rows."""
    return anomalies.find_duplicate_keys(PURCHASE_HISTORY.read(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily volume with its recent baseline to detect missing or duplicate loads."""
    return anomalies.detect_volume_anomalies(PURCHASE_HISTORY.read(spark, data_dir))


def purchase_basket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the completeness and consistency of the baskets used for item and value metrics."""
    return anomalies.audit_baskets(WEB_EVENTS.read(spark, data_dir))


def strict_load_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restatements that would fail a strict merge into the purchase history."""
    history = PURCHASE_HISTORY.read(spark, data_dir)
    return blockers.find_merge_blockers(history, RESTATED_EVENTS.read(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how merging the restatements would change the published monthly metrics."""
    history = PURCHASE_HISTORY.read(spark, data_dir)
    return blockers.compute_merge_impact(history, RESTATED_EVENTS.read(spark, data_dir))


def late_purchases_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late purchases that daily incremental loads skip due to the high-water mark."""
    return reconcile.missed_purchases(WEB_EVENTS.read(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late purchases recovered by each lookback window, to tune the daily load."""
    return reconcile.compute_lookback_coverage(WEB_EVENTS.read(spark, data_dir))


def facts_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and new purchases, then check each day for drift from the source."""
    events = WEB_EVENTS.read(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    import_history(warehouse, PURCHASE_HISTORY.read(spark, data_dir))
    load_incremental(warehouse, events)
    return reconcile.detect_source_drift(events, warehouse.facts.read())


def feed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed lines by file and status: loadable, or the rejection reason."""
    return deliveries.count_line_statuses(FEED_LINES.read(spark, data_dir))


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as daily shards and report daily volume, late rows and missing shards."""
    return deliveries.build_shard_calendar(
        read_shards(spark, _write_event_shards(spark, data_dir))
    )


def shard_range_scan(
    spark: SparkSession, data_dir: str, first: str = "20241125", last: str = "20241205"
) -> DataFrame:
    """Write the events as daily shards and summarise a range without scanning the other shards."""
    root = _write_event_shards(spark, data_dir)
    return deliveries.summarise_shard_activity(read_shards(spark, root, first, last))


def shard_single_load(
    spark: SparkSession, data_dir: str, suffix: str = "20241129"
) -> DataFrame:
    """Write the events as daily shards and build one shard's facts, e.g. for a test or repair."""
    return purchase_facts(
        read_shards(spark, _write_event_shards(spark, data_dir), suffix, suffix)
    )
