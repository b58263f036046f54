"""Keep the monthly report in sync with the facts, and export both tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillbook.functions.days import Day, month_starts
from tillbook.reports.monthly import monthly_report, report_sort_order
from tillbook.sources.csv_files import write_csv
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.specs import REPORT


def rebuild_report(warehouse: Warehouse, facts: DataFrame | None = None) -> None:
    """Rebuild the full report from ``facts``, defaulting to the warehouse's facts table."""
    source_df = warehouse.facts.read() if facts is None else facts
    warehouse.store(REPORT, monthly_report(source_df))


def refresh_report(warehouse: Warehouse, changed_days: Iterable[Day]) -> set[Day]:
    """Rebuild only the months containing ``changed_days`` and return those months."""
    months = month_starts(changed_days)
    days = [day for day in warehouse.facts.days() if month_starts([day]) <= months]
    warehouse.for_writing(REPORT).replace(
        months, monthly_report(warehouse.facts.read_days(days))
    )
    return months


def export_report(warehouse: Warehouse, folder: str) -> None:
    """Export the stored report as CSV, latest month and highest value first."""
    write_csv(warehouse.report.read(), folder, report_sort_order())


def extract_facts(warehouse: Warehouse, folder: str) -> None:
    """Export the stored facts as CSV, unsorted to avoid a shuffle."""
    write_csv(warehouse.facts.read(), folder)
