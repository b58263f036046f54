"""Predict each known user's probability of purchasing in the month after a cutoff.

The model is trained on the month before the cutoff, with features as of the start of that month and
a label for whether the user purchased during it. Scoring uses the same features as of the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import CART, PURCHASE, event_name_in, select_visitor_days
from tillbook.functions.days import day_text
from tillbook.models.regression import decayed_sum, fit_glm
from tillbook.scratch import materialize


def score_purchase_propensity(
    events: DataFrame, cutoff: date, month_days: int = 31
) -> DataFrame:
    """Return ``recent_events`` and a ``score`` from 0 to 1 for each user seen before ``cutoff``.

    Events dated on or after the cutoff are filtered out at the scan to prevent data leakage.
    """
    history_df = select_visitor_days(
        events.filter(F.col("event_date") < day_text(cutoff)), "event_name"
    )
    activity_df = history_df.groupBy(USER, "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(event_name_in(CART)).alias("carts"),
        F.count_if(event_name_in(PURCHASE)).alias("purchases"),
    )
    activity_df = materialize(activity_df, "activity")
    training_df = _build_user_features(
        activity_df, cutoff - timedelta(days=month_days), month_days
    )
    features = {
        name: F.log1p(name)
        for name in training_df.columns
        if name not in (USER, "buys_next")
    }
    score = fit_glm(training_df, features, F.col("buys_next"), "binomial")
    scoring_df = _build_user_features(activity_df, cutoff, month_days)
    return scoring_df.select(USER, "recent_events", score.alias("score"))


def _build_user_features(
    activity_df: DataFrame, as_of: date, month_days: int
) -> DataFrame:
    """Build user features from activity before ``as_of``, labelled by any purchase from then on."""
    age_days = F.datediff(F.lit(as_of), "event_date")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    features_df = activity_df.groupBy(USER).agg(
        sum_if("events", age_days.between(1, month_days)).alias("recent_events"),
        sum_if("purchases", age_days > 0).alias("purchases"),
        sum_if("carts", age_days > 0).alias("carts"),
        F.count_if(age_days > 0).alias("active_days"),
        decayed_sum(F.lit(1), age_days, half_life_days=14).alias("faded_active_days"),
        F.min(F.when(age_days > 0, age_days)).alias("days_since_last"),
        F.max(age_days).alias("days_since_first"),
        (sum_if("purchases", age_days <= 0) > 0).alias("buys_next"),
    )
    return features_df.filter("active_days > 0")
