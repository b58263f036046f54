"""Row-level event jobs. Each job reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.events import facts, params
from tillbook.sources.declarations import WEB_EVENTS
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse


def source_preview(spark: SparkSession, data_dir: str, num_rows: int = 5) -> DataFrame:
    """Return a few raw events to verify that the source is readable with its declared schema."""
    return WEB_EVENTS.read(spark, data_dir).limit(num_rows)


def purchase_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase facts that a full load would produce, without writing them."""
    return facts.purchase_facts(WEB_EVENTS.read(spark, data_dir))


def purchase_item_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one fact row per purchased line item, partitioned by day, and return the table."""
    line_items = facts.item_lines(WEB_EVENTS.read(spark, data_dir))
    return Warehouse.in_scratch(spark).store(specs.ITEM_FACTS, line_items)


def transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases by order, since reloading a confirmation page resends the event."""
    return facts.deduplicate_orders(
        facts.purchases_with_transaction_id(WEB_EVENTS.read(spark, data_dir))
    )


def event_params_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's common parameters into typed columns."""
    return params.flatten_params(WEB_EVENTS.read(spark, data_dir))


def param_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parameter keys and their first appearance by event type to detect tagging changes."""
    return params.profile_params(WEB_EVENTS.read(spark, data_dir))
