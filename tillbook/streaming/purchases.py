"""Streaming jobs that append, deduplicate and upsert purchase records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import FACT_KEY, VERSION
from tillbook.events.facts import purchase_facts, flatten_purchases_for_audit
from tillbook.functions.days import day_in, month_start, month_starts
from tillbook.functions.measures import all_not_null
from tillbook.operators.joins import salted_join
from tillbook.operators.merge import latest_per_key
from tillbook.plans.audit import LENIENT_OPTIONS, LoadOptions
from tillbook.plans.loads import add_screened
from tillbook.scratch import working_copy
from tillbook.streaming.runner import StreamJob
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.journal import StreamBatch


def append_facts(
    events: DataFrame, warehouse: Warehouse, options: LoadOptions = LENIENT_OPTIONS
) -> StreamJob:
    """Build a job that appends each purchase to the fact table exactly once, including late data.

    Each micro-batch is a regular audited load, so reporting, compaction and erasure can run on
    the table between runs of the stream.
    """

    def append_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        add_screened(warehouse, batch_df, options, batch_id)

    return StreamJob(
        "facts",
        flatten_purchases_for_audit(events, options.marker),
        warehouse,
        append_batch,
    )


def drop_redeliveries(events: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that deduplicates purchases by key and appends them to ``unique_purchases``.

    Key comparison is null-safe. The target table serves as the deduplication state, so keys are
    retained for as long as the data is.
    """
    key = F.struct(*FACT_KEY).alias("key")
    min_payload = F.min(F.struct("traffic_source_medium", "event_value_in_usd")).alias(
        "copy"
    )

    def append_new_purchases(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        table = warehouse.for_writing(specs.UNIQUE_PURCHASES)
        deduplicated = (
            batch_df.groupBy(*FACT_KEY).agg(min_payload).select(*FACT_KEY, "copy.*")
        )
        with working_copy(deduplicated, "purchases") as staged:
            existing_keys = table.read_days(table.days_of(staged)).select(key)
            table.append(
                staged.select(key, "*").join(existing_keys, "key", "anti"),
                batch=batch_id,
            )

    stream_df = purchase_facts(events).select(*specs.UNIQUE_PURCHASES.columns)
    return StreamJob("unique_purchases", stream_df, warehouse, append_new_purchases)


def apply_restatements(restated: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts the latest version of each restated key into the fact table.

    Versions are logged so that a late-arriving older version cannot overwrite a newer one. Each
    micro-batch derives the updates for its dates from that log, which makes replays idempotent.
    Purchases with a null key column are quarantined in ``unkeyed_restatements``.
    """
    has_key = all_not_null(*FACT_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: StreamBatch) -> None:
        with working_copy(batch_df, "restatements") as updates:
            quarantine_table = warehouse.for_writing(specs.UNKEYED_RESTATEMENTS)
            quarantine_table.append(updates.filter(~has_key), batch=batch_id)
            _upsert_latest(warehouse, updates.filter(has_key))

    month = month_start("event_date")
    stream_df = purchase_facts(restated, keep=[VERSION]).withColumn(
        "report_month", month
    )
    return StreamJob("restatements", stream_df, warehouse, upsert_batch)


def _upsert_latest(warehouse: Warehouse, updates: DataFrame) -> None:
    fact_table = warehouse.for_writing(specs.FACTS)
    restatement_log = warehouse.for_writing(specs.RESTATEMENT_LOG)
    restatement_log.append(latest_per_key(updates, FACT_KEY, VERSION))

    days = fact_table.days_of(updates)
    logged_versions = restatement_log.read_days(month_starts(days))
    latest_versions = latest_per_key(
        logged_versions.filter(day_in("event_date", days)), FACT_KEY, VERSION
    )
    latest_versions = latest_versions.select(*specs.FACTS.columns)
    unchanged_facts = salted_join(
        fact_table.read_days(days), latest_versions, FACT_KEY, "anti"
    )
    fact_table.replace(days, unchanged_facts.unionByName(latest_versions))
