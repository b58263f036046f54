"""Validate stored facts against the source on purchase count, distinct users and date range."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import (
    DELETION_MARKER,
    PURCHASE,
    event_name_in,
    not_deleted,
)
from tillbook.functions.days import parse_day

SOURCE, EXPECTED = "source", "expected"

# Maps each check to the measures it compares.
MEASURES_BY_CHECK = {
    "count_matches": ["row_count"],
    "users_match": ["distinct_users"],
    "dates_match": ["earliest_date", "latest_date"],
}


def measure_source(events: DataFrame, marker: str = DELETION_MARKER) -> DataFrame:
    """Measure all purchase events (``source``) and the loadable ones (``expected``) in one scan."""
    purchase_events = events.filter(event_name_in(PURCHASE)).select(
        USER,
        parse_day("event_date").alias("event_date"),
        not_deleted(marker=marker).alias("kept"),
    )
    is_loadable = F.col("kept") & F.col("event_date").isNotNull()
    return _measure_scopes(
        purchase_events, {SOURCE: F.lit(True), EXPECTED: is_loadable}
    )


def measure_facts(facts: DataFrame, scope: str = "stored") -> DataFrame:
    """Return the row count, distinct users and date range of the facts as a single row."""
    return _measure_scopes(facts, {scope: F.lit(True)})


def compare_to_baseline(baseline: DataFrame, *measurements: DataFrame) -> DataFrame:
    """Return all scopes, flagging whether each measurement matches the ``expected`` scope.

    Date comparisons are null-safe. The check columns are null for the two baseline scopes.
    """
    scopes = reduce(DataFrame.union, measurements, baseline)
    row = F.struct(*scopes.columns)
    collected = scopes.agg(
        F.collect_list(row).alias("scopes"),
        F.max(F.when(F.col("scope") == EXPECTED, row)).alias(EXPECTED),
    )

    def build_check(measures: list[str]) -> Column:
        matches = F.struct(*measures) == F.struct(
            *(f"{EXPECTED}.{name}" for name in measures)
        )
        return F.when(~F.col("scope").isin(SOURCE, EXPECTED), matches)

    checks = {
        name: build_check(measures) for name, measures in MEASURES_BY_CHECK.items()
    }
    return (
        collected.select(F.inline("scopes"), EXPECTED)
        .withColumns(checks)
        .drop(EXPECTED)
    )


def _measure_scopes(df: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
    """Return one row per scope, even if empty. All scopes share one per-user shuffle."""

    def agg_user(scope: str, cond: Column) -> Column:
        day = F.when(cond, F.col("event_date"))
        aggs = (
            F.count_if(cond).alias("n"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        return F.struct(*aggs).alias(scope)

    def agg_scope(scope: str) -> Column:
        user_stats = F.col(scope)
        return F.struct(
            F.lit(scope).alias("scope"),
            F.zeroifnull(F.sum(user_stats["n"])).alias("row_count"),
            F.count(F.when(user_stats["n"] > 0, F.col(USER))).alias("distinct_users"),
            F.min(user_stats["first"]).alias("earliest_date"),
            F.max(user_stats["last"]).alias("latest_date"),
        )

    per_user = df.groupBy(USER).agg(*map(agg_user, scopes, scopes.values()))
    return per_user.agg(F.array(*map(agg_scope, scopes)).alias("all")).select(
        F.inline("all")
    )
