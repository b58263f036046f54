"""Data quality checks that run on incoming purchases before a load publishes them."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.events.facts import loadable
from tillbook.events.selection import DELETION_MARKER
from tillbook.functions.days import Day
from tillbook.functions.measures import all_not_null
from tillbook.quality.assertions import label_matching_rows
from tillbook.quality.blockers import ROW_ISSUES
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.journal import Batch

log = logging.getLogger(__name__)

# Policies for handling facts with a null in a required column.
KEEP, REFUSE, SET_ASIDE = INCOMPLETE_CHOICES = ("keep", "refuse", "set-aside")

MISSING_VALUE_CONDITIONS = {
    "missing_date": "event_date IS NULL",
    "missing_user": "user_pseudo_id IS NULL",
}


@dataclass(frozen=True)
class LoadOptions:
    """Load settings: the soft-delete marker and whether any issue rejects the whole batch.

    ``incomplete`` sets the policy for facts with no date or user: load them as usual (the
    default), reject the whole batch, or quarantine them and load the rest.
    """

    marker: str = DELETION_MARKER
    strict: bool = False
    incomplete: str = KEEP

    def __post_init__(self) -> None:
        if not self.marker:
            raise ValueError("an empty marker would mark every medium as deleted")
        if self.incomplete not in INCOMPLETE_CHOICES:
            raise ValueError(f"incomplete must be one of {INCOMPLETE_CHOICES}")

    def admits(self) -> Column:
        """Return a predicate matching the rows that may be loaded into the facts table."""
        return (
            F.lit(True)
            if self.incomplete == KEEP
            else all_not_null(*specs.FACTS.required_columns)
        )


LENIENT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load: facts loaded per day, issue counts and the days that were emptied."""

    per_day: dict[Day, int] = field(default_factory=dict)
    issues: dict[str, int] = field(default_factory=dict)
    emptied: frozenset[Day] = frozenset()

    @property
    def facts(self) -> int:
        """The total number of facts loaded."""
        return sum(self.per_day.values())

    @property
    def days(self) -> frozenset[Day]:
        """The days that the load changed."""
        return self.emptied.union(self.per_day)


class LoadRejectedError(Exception):
    """Raised when a load fails its data quality checks, leaving the facts table unchanged."""

    def __init__(self, issues: dict[str, int]):
        super().__init__(f"load refused: {issues}")
        self.issues = issues


def audit_batch(
    warehouse: Warehouse,
    purchases: DataFrame,
    options: LoadOptions,
    extra_issues: DataFrame | None = None,
    batch: Batch = None,
) -> LoadResult:
    """Count a materialized batch of screened purchases and report its data quality issues.

    Issues are logged and appended to the ``load_issues`` table; a strict load then fails.
    Otherwise, purchases with an invalid date are dropped and ambiguous sessions are loaded as null.
    ``extra_issues`` holds additional rows of ``reason``, ``day_text`` and ``purchases`` to report.
    """
    flagged_count = F.count_if(F.expr(" OR ".join(ROW_ISSUES.values()))).alias(
        "doubtful"
    )
    accepted_count = F.count_if(options.admits()).alias("rows")
    daily_counts = (
        purchases.groupBy("event_date").agg(accepted_count, flagged_count).collect()
    )
    issues = {}
    if extra_issues is not None or any(day.doubtful for day in daily_counts):
        flagged_rows = label_matching_rows(purchases, ROW_ISSUES, "reason")
        issues = _record_issues(warehouse, flagged_rows, extra_issues)
    if issues and options.strict:
        raise LoadRejectedError(issues)
    issues |= enforce_required_fields(warehouse, loadable(purchases), options, batch)
    per_day = {
        day.event_date: day.rows for day in daily_counts if day.event_date and day.rows
    }
    return LoadResult(per_day, issues)


def enforce_required_fields(
    warehouse: Warehouse, facts: DataFrame, options: LoadOptions, batch: Batch = None
) -> dict[str, int]:
    """Reject the batch or quarantine its incomplete facts as configured, and return issue counts.

    ``incomplete_facts`` is an append-only log: every load that encounters a row records it, unless
    that load is a replay of the same ``batch``.
    """
    if options.incomplete == KEEP:
        return {}
    incomplete = facts.filter(~options.admits())
    with_day_text = incomplete.withColumn(
        "day_text", F.date_format("event_date", "yyyyMMdd")
    )
    issues = _record_issues(
        warehouse,
        label_matching_rows(with_day_text, MISSING_VALUE_CONDITIONS, "reason"),
        None,
    )
    if issues and options.incomplete == REFUSE:
        raise LoadRejectedError(issues)
    if issues:
        missing_columns = (
            F.when(F.col(name).isNull(), name) for name in specs.FACTS.required_columns
        )
        audit_columns = {
            "missing_columns": F.array_compact(F.array(*missing_columns)),
            "found_at": F.current_timestamp(),
            "found_day": F.current_date(),
        }
        quarantine = warehouse.for_writing(specs.INCOMPLETE_FACTS)
        quarantine.append(incomplete.withColumns(audit_columns), batch=batch)
    return issues


def _record_issues(
    warehouse: Warehouse, flagged_rows: DataFrame, extra_issues: DataFrame | None
) -> dict[str, int]:
    issue_rows = flagged_rows.select("reason", "day_text", F.lit(1).alias("purchases"))
    if extra_issues is not None:
        issue_rows = issue_rows.unionByName(extra_issues)
    total = F.sum("purchases").alias("purchases")
    issues = dict(issue_rows.groupBy("reason").agg(total).collect())
    if issues:
        table = warehouse.table(specs.LOAD_ISSUES)
        details = issue_rows.groupBy("reason", "day_text").agg(total)
        table.append(details.withColumn("found_at", F.current_timestamp()))
        log.warning("doubtful purchases in this load: %s; see %s", issues, table.name)
    return issues
