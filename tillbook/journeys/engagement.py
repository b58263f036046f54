"""Engagement, retention, landing page and site search metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.columns import SESSION, USER
from tillbook.events.selection import (
    PAGE_VIEW,
    PURCHASE,
    SEARCH,
    event_name_in,
    select_visitor_days,
    select_visitor_sessions,
)
from tillbook.functions.measures import coalesce_not_set
from tillbook.functions.money import sum_to_cents
from tillbook.functions.nested import param_flag, param_value, session_id
from tillbook.operators.joins import salted_join
from tillbook.reports.monthly import medium, month_and_medium
from tillbook.scratch import materialize


def monthly_engagement(events: DataFrame) -> DataFrame:
    """Aggregate sessions, engaged sessions, engagement time and page views by month and medium.

    Tracking tags flag which sessions are engaged. A session that spans two months or mediums is
    counted in both groups, each with its own events.
    """
    engagement_events = select_visitor_days(
        events,
        "traffic_source_medium",
        "event_name",
        session_id().alias(SESSION),
        param_flag("session_engaged").alias("engaged"),
        (param_value("engagement_time_msec", "int_value") / 1000).alias("seconds"),
    )
    sessions = (
        engagement_events.dropna(subset=SESSION)
        .groupBy(*month_and_medium(), USER, SESSION)
        .agg(
            F.bool_or("engaged").alias("engaged"),
            F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
            F.count_if(event_name_in(PAGE_VIEW)).alias("pages"),
        )
    )
    return sessions.groupBy("report_month", "traffic_source_medium").agg(
        F.count("*").alias("sessions"),
        F.count_if("engaged").alias("engaged_sessions"),
        (F.count_if("engaged") / F.count("*")).alias("engagement_rate"),
        F.avg("seconds").alias("seconds_per_session"),
        F.avg("pages").alias("pages_per_session"),
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and medium of a user's first event.

    Weeks start on Monday. Events are pre-aggregated to one row per user, week and medium before
    the per-user window is applied.
    """
    user_weeks = (
        select_visitor_days(events, medium())
        .groupBy(
            USER, F.trunc("event_date", "week").alias("week"), "traffic_source_medium"
        )
        .agg(F.min("event_date").alias("first_day"))
    )
    user_window = Window.partitionBy(USER).orderBy("first_day", "traffic_source_medium")
    with_cohort = user_weeks.select(
        "week",
        F.first("week").over(user_window).alias("cohort_week"),
        F.first("traffic_source_medium").over(user_window).alias("first_medium"),
        F.lag("week").over(user_window).eqNullSafe(F.col("week")).alias("week_counted"),
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohort_activity = (
        with_cohort.filter("NOT week_counted")
        .groupBy("cohort_week", "first_medium", weeks_since)
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_week", "first_medium")
    )
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def landing_pages(sessions: DataFrame) -> DataFrame:
    """Aggregate ``visits.sessions`` output into sessions, bounces and conversions by landing page.

    URLs are normalized by stripping the query string and fragment. A bounce is a session
    with at most one page view and no purchase.
    """
    page = coalesce_not_set(F.regexp_replace("landing_page", r"(?s)[?#].*", "")).alias(
        "landing_page"
    )
    has_purchase = F.col("purchases") > 0
    return sessions.groupBy(page).agg(
        F.count("*").alias("sessions"),
        F.count_if((F.col("page_views") <= 1) & ~has_purchase).alias("bounces"),
        F.count_if(has_purchase).alias("converting_sessions"),
        (F.count_if(has_purchase) / F.count("*")).alias("conversion_rate"),
        sum_to_cents("value_usd").alias("value_usd"),
    )


def search_terms(events: DataFrame) -> DataFrame:
    """Count searches, sessions and sessions with a subsequent purchase per raw search term."""
    event_ts = F.col("event_timestamp")
    term = F.when(
        event_name_in(SEARCH),
        coalesce_not_set(param_value("search_term", "string_value")),
    )
    # A session's purchases aggregate into a single row with a null search term.
    per_term = (
        select_visitor_sessions(
            events.filter(event_name_in(SEARCH, PURCHASE)),
            event_ts,
            term.alias("search_term"),
        )
        .groupBy(USER, SESSION, "search_term")
        .agg(
            F.count("*").alias("n"),
            F.min(event_ts).alias("first"),
            F.max(event_ts).alias("last"),
        )
    )
    per_term = materialize(per_term, "searches")
    searches = per_term.filter("search_term IS NOT NULL").drop("last")
    last_purchases = per_term.filter("search_term IS NULL").select(
        USER, SESSION, "last"
    )
    converting_sessions = F.count_if(F.col("first") <= F.col("last"))
    return (
        salted_join(searches, last_purchases, [USER, SESSION], "left")
        .groupBy("search_term")
        .agg(
            F.sum("n").alias("searches"),
            F.count("*").alias("sessions"),
            converting_sessions.alias("converting_sessions"),
            (converting_sessions / F.count("*")).alias("conversion_rate"),
        )
    )
