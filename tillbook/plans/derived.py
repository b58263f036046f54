"""Full refresh of the tables derived from raw events, other than the facts and the report."""

from pyspark.sql import DataFrame

from tillbook.events.facts import item_lines
from tillbook.journeys.visits import sessions
from tillbook.reports.estimates import daily_user_sketches
from tillbook.reports.monthly import device_country_report
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse

BUILDERS = {
    specs.ITEM_FACTS: item_lines,
    specs.SESSION_FACTS: sessions,
    specs.DEVICE_COUNTRY_REPORT: device_country_report,
    specs.DAILY_USER_SKETCHES: daily_user_sketches,
}
DERIVED_TABLES = {spec.name: spec for spec in BUILDERS}


def rebuild_derived_table(
    warehouse: Warehouse, table_name: str, events: DataFrame
) -> DataFrame:
    """Rebuild the named table from ``events`` and return the stored result."""
    spec = DERIVED_TABLES[table_name]
    return warehouse.store(spec, BUILDERS[spec](events))
