"""Raw event filters shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import SESSION, USER
from tillbook.functions.days import parse_day
from tillbook.functions.nested import param_value, session_id
from tillbook.operators.projection import select_with_pushdown_barrier

# The source writes this marker to the medium field of rows whose data was deleted.
DELETION_MARKER = "(data deleted)"

# Event names used by the jobs.
SESSION_START = "session_start"
PAGE_VIEW = "page_view"
SEARCH = "view_search_results"
ITEM_VIEW = "view_item"
CART = "add_to_cart"
CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
REFUND = "refund"


def event_name_in(*names: str) -> Column:
    """Return whether ``event_name`` exactly matches one of ``names``."""
    return F.col("event_name").isin(*names)


def not_deleted(
    medium_col: str = "traffic_source.medium", marker: str = DELETION_MARKER
) -> Column:
    """Return whether the medium is null or does not contain the deletion marker."""
    return F.col(medium_col).isNull() | ~F.col(medium_col).contains(marker)


def filter_not_deleted(events: DataFrame, marker: str = DELETION_MARKER) -> DataFrame:
    """The events not marked as deleted, with their medium as ``traffic_source_medium``."""
    valid_events = events.filter(not_deleted(marker=marker))
    return valid_events.withColumn(
        "traffic_source_medium", F.col("traffic_source.medium")
    )


def filter_valid_dates(events: DataFrame) -> DataFrame:
    """Parse ``event_date`` and drop events whose date is missing or invalid."""
    return events.withColumn("event_date", parse_day("event_date")).filter(
        "event_date IS NOT NULL"
    )


def purchases(events: DataFrame, marker: str = DELETION_MARKER) -> DataFrame:
    """Return non-deleted purchase events with a valid date, keeping all columns and duplicates."""
    return filter_valid_dates(
        filter_not_deleted(events.filter(event_name_in(PURCHASE)), marker)
    )


def visitor_events(events: DataFrame, marker: str = DELETION_MARKER) -> DataFrame:
    """Return non-deleted events with a non-null user ID."""
    return filter_not_deleted(events.filter(F.col(USER).isNotNull()), marker)


def select_visitor_days(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the user ID, parsed date and ``columns`` from visitor events with a valid date."""
    event_date = parse_day("event_date").alias("event_date")
    return select_with_pushdown_barrier(
        visitor_events(events), USER, event_date, *columns
    ).dropna(subset="event_date")


def select_visitor_sessions(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the user ID, session ID and ``columns`` from visitor events with a session ID."""
    session = session_id().alias(SESSION)
    return select_with_pushdown_barrier(
        visitor_events(events), USER, session, *columns
    ).dropna(subset=SESSION)


def touch_medium(marker: str = DELETION_MARKER) -> Column:
    """Return the session medium of a session start; null for other events or a deleted medium.

    Unlike ``traffic_source.medium``, which is the user's first-touch medium, it varies by session.
    """
    medium = param_value("medium", "string_value")
    return F.when(event_name_in(SESSION_START) & ~medium.contains(marker), medium)
