"""Estimate incremental purchases per visit medium using coarsened exact matching.

A medium's visits are compared with visits from other mediums in the same month, on the same device
category, by users with a similar history before that day. The estimate is observational: it is
causal only to the extent that these covariates explain which medium a user arrives through.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import (
    PURCHASE,
    SESSION_START,
    event_name_in,
    touch_medium,
    select_visitor_days,
)
from tillbook.functions.days import month_start
from tillbook.functions.measures import Z_SCORE_95
from tillbook.functions.nested import session_id

STRATUM_COLUMNS = ("month", "device", "visit_band", "purchase_band")

# Prior visit and purchase counts are binned as 0, 1-2, 3-6, 7-14, 15-30 and 31+.
TOP_BAND = 5


def incremental_purchases(events: DataFrame) -> DataFrame:
    """Compare each medium's purchases with those of matched visits from other mediums.

    Visits whose stratum has no other medium are unmatched and count only towards ``visits``.
    """
    stratum_window = Window.partitionBy(*STRATUM_COLUMNS)

    def control_sum(col_name: str) -> Column:
        return F.sum(col_name).over(stratum_window) - F.col(col_name)

    def pooled_mean(col_name: str) -> Column:
        return F.sum(col_name).over(stratum_window) / F.sum("visits").over(
            stratum_window
        )

    strata_df = _aggregate_by_stratum_and_medium(events).withColumns(
        {
            "controls": control_sum("visits"),
            "control_rate": F.try_divide(
                control_sum("purchases"), control_sum("visits")
            ),
            "variance": F.greatest(
                pooled_mean("squares") - pooled_mean("purchases") ** 2, F.lit(0.0)
            ),
        }
    )

    def matched_sum(value: Column) -> Column:
        return F.sum(F.when(F.col("controls") > 0, value).otherwise(0))

    visits = F.col("visits")
    lift_variance = F.col("variance") * (visits + visits**2 / F.col("controls"))
    mediums_df = strata_df.groupBy("touch_medium").agg(
        F.sum(visits).alias("visits"),
        matched_sum(visits).alias("matched_visits"),
        matched_sum(F.col("purchases")).alias("purchases"),
        matched_sum(visits * F.col("control_rate")).alias("expected_purchases"),
        F.sqrt(matched_sum(lift_variance)).alias("error"),
    )
    lift = F.when(
        F.col("matched_visits") > 0, F.col("purchases") - F.col("expected_purchases")
    )
    margin_of_error = Z_SCORE_95 * F.col("error")
    return mediums_df.withColumns(
        {
            "incremental_purchases": lift,
            "incremental_low": lift - margin_of_error,
            "incremental_high": lift + margin_of_error,
            "relative_lift": F.try_divide(lift, "expected_purchases"),
        }
    ).drop("error")


def _aggregate_by_stratum_and_medium(events: DataFrame) -> DataFrame:
    """Sum visits, purchases and squared per-visit purchases by stratum and visit medium."""
    visit_events_df = select_visitor_days(
        events.filter(event_name_in(SESSION_START, PURCHASE)),
        "event_name",
        "event_timestamp",
        session_id().alias("session"),
        touch_medium().alias("touch_medium"),
        F.col("device.category").alias("device"),
    )
    touchpoint = F.struct("event_timestamp", "touch_medium", "event_date", "device")
    visits_df = (
        visit_events_df.filter("session IS NOT NULL")
        .groupBy(USER, "session")
        .agg(
            F.min(F.when(F.col("touch_medium").isNotNull(), touchpoint)).alias(
                "opening"
            ),
            F.count_if(event_name_in(PURCHASE)).alias("purchases"),
        )
        .filter("opening IS NOT NULL")
        .select(USER, "opening.*", "purchases")
    )
    # Pre-aggregate by day to keep window partitions small for high-volume shared devices.
    daily_df = visits_df.groupBy(USER, "event_date", "device", "touch_medium").agg(
        F.count("*").alias("visits"),
        F.sum("purchases").alias("purchases"),
        F.sum(F.col("purchases") ** 2).alias("squares"),
    )
    user_window = Window.partitionBy(USER).orderBy(F.unix_date("event_date"))

    def prior_count_band(col_name: str) -> Column:
        prior_count = F.sum(col_name).over(
            user_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        return F.least(
            F.floor(F.log2(F.coalesce(prior_count, F.lit(0)) + 1)), F.lit(TOP_BAND)
        )

    covariates = {
        "month": month_start("event_date"),
        "visit_band": prior_count_band("visits"),
        "purchase_band": prior_count_band("purchases"),
    }
    sums = (F.sum(name).alias(name) for name in ("visits", "purchases", "squares"))
    return (
        daily_df.withColumns(covariates)
        .groupBy(*STRATUM_COLUMNS, "touch_medium")
        .agg(*sums)
    )
