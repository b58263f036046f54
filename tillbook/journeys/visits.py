"""Session aggregation, conversion and funnel metrics.

Event order within a session or user is derived from min and max timestamps. These support partial
aggregation, so no task has to sort or buffer all events of a high-volume device.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import SESSION, USER
from tillbook.events.selection import (
    CART,
    CHECKOUT,
    ITEM_VIEW,
    PAGE_VIEW,
    PURCHASE,
    event_name_in,
    purchases,
    select_visitor_days,
    select_visitor_sessions,
)
from tillbook.functions.days import DAY_MICROS, HOUR_MICROS
from tillbook.functions.measures import nulls_last
from tillbook.functions.money import amount, to_dollars, total
from tillbook.functions.nested import param_value, session_id
from tillbook.operators.joins import salted_join
from tillbook.reports.monthly import medium, month_and_medium
from tillbook.scratch import materialize

# Time-to-first-purchase bands, each with its exclusive upper bound in microseconds.
LAG_BANDS = {
    "under_1_hour": HOUR_MICROS,
    "under_1_day": DAY_MICROS,
    "under_7_days": 7 * DAY_MICROS,
    "under_30_days": 30 * DAY_MICROS,
}


def sessions(events: DataFrame) -> DataFrame:
    """Return the time range, activity, purchases and landing page for each user and session ID."""
    page = F.when(
        event_name_in(PAGE_VIEW), param_value("page_location", "string_value")
    ).alias("page")
    page_view = F.when(F.col("page").isNotNull(), F.struct("event_timestamp", "page"))
    purchase_amount = amount(
        F.when(event_name_in(PURCHASE), F.col("event_value_in_usd"))
    )
    return (
        select_visitor_sessions(
            events, "event_name", "event_timestamp", "event_value_in_usd", page
        )
        .groupBy(USER, SESSION)
        .agg(
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.count("*").alias("events"),
            F.count_if(event_name_in(PAGE_VIEW)).alias("page_views"),
            F.count_if(event_name_in(PURCHASE)).alias("purchases"),
            to_dollars(total(purchase_amount)).alias("value_usd"),
            F.min(page_view)["page"].alias("landing_page"),
        )
    )


def conversion(events: DataFrame) -> DataFrame:
    """Compute exact counts of users, sessions, buyers and converting sessions by month and medium.

    Aggregating by session and then by user reduces the data at each step, whereas four distinct
    counts in one aggregation would first expand it.
    """
    group_keys = ["report_month", "traffic_source_medium"]
    per_session = (
        select_visitor_days(
            events, "traffic_source_medium", "event_name", session_id().alias(SESSION)
        )
        .groupBy(*month_and_medium(), USER, SESSION)
        .agg(F.bool_or(event_name_in(PURCHASE)).alias("bought"))
    )
    per_user = per_session.groupBy(*group_keys, USER).agg(
        F.count(SESSION).alias("sessions"),
        F.count_if(F.col("bought") & F.col(SESSION).isNotNull()).alias("converting"),
        F.bool_or("bought").alias("bought"),
    )
    return per_user.groupBy(*group_keys).agg(
        F.count("*").alias("users"),
        F.sum("sessions").alias("sessions"),
        F.count_if("bought").alias("buyers"),
        F.sum("converting").alias("converting_sessions"),
        F.try_divide(F.sum("converting"), F.sum("sessions")).alias("conversion_rate"),
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count sessions per medium at each funnel step: item view, cart, checkout and purchase.

    Steps are matched from both ends. The first pass finds each session's first item view and last
    purchase; the second finds the first add-to-cart after that view and the last checkout before
    that purchase. The session completes the funnel if those two events are in order.
    """
    session_keys = [USER, SESSION, "traffic_source_medium"]
    steps = materialize(_funnel_steps(events, session_keys), "funnel-steps")
    session_bounds = steps.filter("step IS NULL").select(
        *session_keys, "first_view", "last_purchase"
    )
    intermediate_steps = steps.filter("step IS NOT NULL").select(
        *session_keys, "step", "instant"
    )
    event_ts = F.col("instant")

    def get_step_ts(step: str, condition: Column | bool = True) -> Column:
        return F.when((F.col("step") == step) & condition, event_ts)

    step_timestamps = (
        salted_join(
            intermediate_steps,
            session_bounds.filter("first_view IS NOT NULL"),
            session_keys,
        )
        .groupBy(*session_keys)
        .agg(
            F.min(get_step_ts(CART, event_ts >= F.col("first_view"))).alias("cart"),
            F.max(get_step_ts(CHECKOUT)).alias("checkout"),
            F.max(get_step_ts(CHECKOUT, event_ts <= F.col("last_purchase"))).alias(
                "paid"
            ),
        )
    )
    funnel_rows = session_bounds.withColumn("visit", F.lit(1)).unionByName(
        step_timestamps, allowMissingColumns=True
    )
    return funnel_rows.groupBy("traffic_source_medium").agg(
        F.count("visit").alias("visits"),
        F.count("first_view").alias("viewed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("cart") <= F.col("checkout")).alias("checked_out"),
        F.count_if(F.col("cart") <= F.col("paid")).alias("purchased"),
    )


def _funnel_steps(events: DataFrame, session_keys: list[str]) -> DataFrame:
    """Return one row per distinct cart or checkout event, plus one summary row per session.

    The summary row has a null ``step`` and holds the first item view and last purchase timestamps.
    """
    event_ts = F.col("event_timestamp")
    null_step = F.lit(None)
    step_and_summary = F.when(
        event_name_in(CART, CHECKOUT), F.array("event_name", null_step)
    )
    return (
        select_visitor_sessions(events, medium(), "event_name", event_ts)
        .withColumn("step", F.explode(step_and_summary.otherwise(F.array(null_step))))
        .groupBy(
            *session_keys,
            "step",
            F.when(F.col("step").isNotNull(), event_ts).alias("instant")
        )
        .agg(
            F.min(F.when(event_name_in(ITEM_VIEW), event_ts)).alias("first_view"),
            F.max(F.when(event_name_in(PURCHASE), event_ts)).alias("last_purchase"),
        )
    )


def first_purchase_lags(events: DataFrame) -> DataFrame:
    """Count buyers by medium and by lag band from first visit to first purchase."""
    sort_key = nulls_last(
        "event_timestamp", "traffic_source_medium", "user_first_touch_timestamp"
    )
    first_purchases = (
        purchases(events)
        .filter(F.col(USER).isNotNull())
        .withColumn("traffic_source_medium", medium())
        .groupBy(USER)
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    elapsed = F.col("event_timestamp") - F.col("user_first_touch_timestamp")
    lag = F.when(elapsed >= 0, elapsed)
    band = F.when(lag.isNull(), "unknown")
    for label, upper_bound in LAG_BANDS.items():
        band = band.when(lag < upper_bound, label)
    return first_purchases.groupBy(
        "traffic_source_medium", band.otherwise("later").alias("lag_band")
    ).agg(
        F.count("*").alias("buyers"), F.avg(lag / HOUR_MICROS).alias("mean_lag_hours")
    )
