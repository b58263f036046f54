"""Subcommand handlers. Each returns a result dict, and its docstring is used as CLI help text."""

import inspect
from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame

from tillbook.functions.days import month_starts
from tillbook.plans import derived, loads, profiles, reporting, runs, upkeep, versions
from tillbook.plans.audit import LoadOptions, LoadResult
from tillbook.quality.baseline import compare_to_baseline, measure_facts, measure_source
from tillbook.quality.summaries import summarise_source, validate_layers
from tillbook.registry import all_queries
from tillbook.reports.monthly import monthly_report, report_sort_order
from tillbook.session import get_spark_submit_session
from tillbook.sources.csv_files import write_csv
from tillbook.sources.declarations import (
    ERASURE_REQUESTS,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
)
from tillbook.sources.feed import read_line_files, stream_line_files
from tillbook.sources.shards import read_shards
from tillbook.streaming import checkouts, purchases, runner, totals, visits
from tillbook.warehouse.catalog import CATALOG_OBJECTS, Warehouse

CommandResult = dict[str, Any]

# Maps each streaming job name to its (job builder, source reader) pair.
STREAMS = {
    "facts": (purchases.append_facts, WEB_EVENTS.stream_path),
    "unique-purchases": (purchases.drop_redeliveries, WEB_EVENTS.stream_path),
    "restatements": (purchases.apply_restatements, RESTATED_EVENTS.stream_path),
    "report": (totals.keep_monthly_report, WEB_EVENTS.stream_path),
    "hourly": (totals.keep_hourly_purchases, WEB_EVENTS.stream_path),
    "visits": (visits.keep_visits, WEB_EVENTS.stream_path),
    "checkouts": (checkouts.watch_checkouts, WEB_EVENTS.stream_path),
    "feed-health": (totals.monitor_feed, stream_line_files),
}


def setup(arguments: Namespace) -> CommandResult:
    """Create the schemas, the facts table and the report if they are absent, and label them."""
    warehouse = _open_warehouse(arguments)
    labels = {name: dict(arguments.label or []) for name in CATALOG_OBJECTS}
    for name, key, value in arguments.label_on or []:
        labels[name][key] = value
    warehouse.set_up(labels)
    return {
        "tables": [warehouse.facts.name, warehouse.report.name],
        "labels": warehouse.labels(),
    }


def import_history(arguments: Namespace) -> CommandResult:
    """Seed the facts table with historical data."""
    warehouse = _open_warehouse(arguments)
    history = PURCHASE_HISTORY.read_path(warehouse.spark, arguments.path)
    options = LoadOptions(incomplete=arguments.incomplete)
    loads.import_history(warehouse, history, arguments.replace, options)
    return {"mark": loads.get_high_water_mark(warehouse)}


def run(arguments: Namespace) -> CommandResult:
    """Run the scheduled pipeline: load and check the facts, then rebuild and check the report."""
    result = runs.run(
        _open_warehouse(arguments),
        _read_events(arguments) if arguments.events else None,
        [arguments.only] if arguments.only else runs.LAYERS,
        arguments.full_refresh,
        arguments.lookback_days,
        _build_load_options(arguments),
    )
    load_summary = _summarize_load(result.load) if result.load else {}
    return load_summary | {"failures": result.failures, "passed": result.passed}


def build(arguments: Namespace) -> CommandResult:
    """Create, load and validate the tables from raw events, and export the report."""
    warehouse = _open_warehouse(arguments)
    events = _read_events(arguments)
    return _summarize_validation(
        runs.build_and_validate(
            warehouse, events, arguments.export, _build_load_options(arguments)
        )
    )


def backfill(arguments: Namespace) -> CommandResult:
    """Reload a date range from the raw events."""
    warehouse = _open_warehouse(arguments)
    events = _read_events(arguments)
    return _summarize_load(
        loads.backfill(
            warehouse,
            events,
            arguments.first,
            arguments.last,
            _build_load_options(arguments),
        )
    )


def append(arguments: Namespace) -> CommandResult:
    """Append all purchases in a new batch, such as one shard, regardless of event date."""
    warehouse = _open_warehouse(arguments)
    events = _read_events(arguments)
    return _summarize_load(
        loads.add_purchases(
            warehouse, events, _build_load_options(arguments), arguments.batch_id
        )
    )


def upsert(arguments: Namespace) -> CommandResult:
    """Upsert restated purchases into the facts table on its merge key."""
    warehouse = _open_warehouse(arguments)
    restated = RESTATED_EVENTS.read_path(warehouse.spark, arguments.path)
    return _summarize_load(
        loads.upsert(
            warehouse, restated, _build_load_options(arguments), arguments.batch_id
        )
    )


def record_versions(arguments: Namespace) -> CommandResult:
    """Record existing facts and restatements in the version history; run before each upsert."""
    warehouse = _open_warehouse(arguments)
    restated = RESTATED_EVENTS.read_path(warehouse.spark, arguments.path)
    versions.record_versions(
        warehouse, warehouse.facts.read(), restated, arguments.marker
    )
    return {"versions": versions.read_versions(warehouse).count()}


def ingest_feed(arguments: Namespace) -> CommandResult:
    """Ingest purchases from JSON Lines files, quarantining malformed records."""
    warehouse = _open_warehouse(arguments)
    lines = read_line_files(warehouse.spark, arguments.path)
    return _summarize_load(
        loads.ingest_feed(
            warehouse, lines, _build_load_options(arguments), arguments.batch_id
        )
    )


def refresh_report(arguments: Namespace) -> CommandResult:
    """Rebuild the given months of the report, such as those listed in a load's output."""
    reporting.refresh_report(_open_warehouse(arguments), arguments.months)
    return {"months": [f"{month:%Y-%m}" for month in arguments.months]}


def derive(arguments: Namespace) -> CommandResult:
    """Rebuild a derived table from the raw events: line items, sessions or other reports."""
    table = derived.rebuild_derived_table(
        _open_warehouse(arguments), arguments.table, _read_events(arguments)
    )
    return {"table": arguments.table, "rows": table.count()}


def update_profiles(arguments: Namespace) -> CommandResult:
    """Incrementally update the visitor profiles from unprocessed shards."""
    warehouse = _open_warehouse(arguments)
    events = _read_events(arguments)
    return {"shards": profiles.update_profiles(warehouse, events, arguments.marker)}


def erase(arguments: Namespace) -> CommandResult:
    """Delete the rows of users who requested erasure, and rebuild the report."""
    warehouse = _open_warehouse(arguments)
    requests = ERASURE_REQUESTS.read_path(warehouse.spark, arguments.path)
    rewritten = upkeep.erase_users(warehouse, requests)
    unerased_dirs = upkeep.find_unerased_folders(warehouse)
    return {
        "rewritten_tables": rewritten,
        "leftovers": unerased_dirs,
        "passed": not unerased_dirs,
    }


def compact(arguments: Namespace) -> CommandResult:
    """Compact the small files created by appends."""
    rewritten = upkeep.compact_all(
        _open_warehouse(arguments), arguments.file_mb * 2**20
    )
    return {"rewritten_partitions": rewritten}


def validate(arguments: Namespace) -> CommandResult:
    """Profile and reconcile the source, the facts table and the report."""
    warehouse = _open_warehouse(arguments)
    events = _read_events(arguments)
    facts = warehouse.facts.read()
    report = warehouse.report.read()
    scopes = compare_to_baseline(
        measure_source(events, arguments.marker), measure_facts(facts)
    ).collect()
    baseline = {
        "source": summarise_source(events).first().asDict(),
        "baseline": {row.scope: row.asDict() for row in scopes},
    }
    return baseline | _summarize_validation(
        validate_layers(events, facts, report, arguments.marker)
    )


def export(arguments: Namespace) -> CommandResult:
    """Write the sorted report or all facts as CSV files with a header."""
    write = (
        reporting.export_report
        if arguments.layer == "report"
        else reporting.extract_facts
    )
    write(_open_warehouse(arguments), arguments.folder)
    return {"folder": arguments.folder}


def export_as_of(arguments: Namespace) -> CommandResult:
    """Write a point-in-time CSV snapshot of the report or the facts from the version history."""
    facts = versions.facts_as_of(
        versions.read_versions(_open_warehouse(arguments)), arguments.instant
    )
    if arguments.layer == "report":
        write_csv(monthly_report(facts), arguments.folder, report_sort_order())
    else:
        write_csv(facts, arguments.folder)
    return {"folder": arguments.folder}


def stream(arguments: Namespace) -> CommandResult:
    """Resume a streaming job, either until all available input is processed or indefinitely."""
    warehouse = _open_warehouse(arguments)
    build_job, read_stream = STREAMS[arguments.job]
    job = build_job(
        read_stream(warehouse.spark, arguments.path, arguments.files_per_batch),
        warehouse,
    )
    if arguments.every:
        runner.start_continuous(job, arguments.every).awaitTermination()
    else:
        runner.drain(job)
    return {"job": arguments.job}


def query(arguments: Namespace) -> CommandResult:
    """Run a built-in query on a directory of input tables."""
    result = all_queries()[arguments.name](
        get_spark_submit_session(), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
        return {"folder": arguments.output}
    result.show()
    return {}


def list_queries(_arguments: Namespace) -> CommandResult:
    """List the built-in queries."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_queries().items()
    }
    print("\n".join(f"{name:30}{summary}" for name, summary in summaries.items()))
    return {}


def _open_warehouse(arguments: Namespace) -> Warehouse:
    labels = dict(arguments.label or [])
    return Warehouse(
        get_spark_submit_session(), arguments.warehouse, arguments.schema, labels
    )


def _read_events(arguments: Namespace) -> DataFrame:
    spark = get_spark_submit_session()
    shard_range = (arguments.first_shard, arguments.last_shard)
    if any(shard_range):
        return read_shards(spark, arguments.events, *shard_range)
    return WEB_EVENTS.read_path(spark, arguments.events)


def _build_load_options(arguments: Namespace) -> LoadOptions:
    return LoadOptions(arguments.marker, arguments.strict, arguments.incomplete)


def _summarize_load(result: LoadResult) -> CommandResult:
    months = sorted(f"{month:%Y-%m}" for month in month_starts(result.days) if month)
    return {"facts": result.facts, "months": months, "issues": result.issues}


def _summarize_validation(validation: DataFrame) -> CommandResult:
    row = validation.first()
    counts_match = row.row_count == (row.grand_total_purchases or 0)
    return row.asDict() | {"passed": counts_match and not row.deleted_rows_leaked}
