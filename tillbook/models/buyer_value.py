"""Predict each buyer's spend after a cutoff as expected purchase days times spend per purchase day.

Purchase days are modelled as a multiple of the buyer's recent purchase days, trained on several
earlier cutoffs with known outcomes. Each older cutoff gets its own fixed effect, so predictions are
calibrated to the last full horizon. Days are weighted inversely to their buyer count so that past
promotions are not projected forward, and counting days rather than purchases keeps one high-volume
device from dominating the fit. Spend per day is the buyer's own average, shrunk towards the mean
across buyers when the buyer has few purchase days.

If the shop's repeat rate changes after the cutoff, all predictions are biased by a similar factor,
but the ranking of buyers still holds.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.models.regression import decayed_sum, fit_glm
from tillbook.reports.buyers import identified
from tillbook.scratch import materialize

# Weight of the prior (mean daily spend across buyers), in purchase days.
PRIOR_DAYS = 5

# Lower bound on a buyer's decayed purchase days, however long they have been inactive.
DORMANT_DAYS = 0.01

# Offsets of the training cutoffs before the prediction cutoff, in horizons.
TRAINING_LAGS = (1.0, 1.5, 2.0)


def predict_spend(facts: DataFrame, cutoff: date, horizon_days: int = 60) -> DataFrame:
    """Return ``past_purchases`` and ``predicted_value_usd`` for each buyer seen before ``cutoff``.

    Facts dated on or after the cutoff are filtered out at the scan to prevent data leakage.
    """
    activity_df = _get_weighted_purchase_days(
        identified(facts).filter(F.col("event_date") < cutoff)
    )
    # Features stay roughly within [0, 1], so histories longer than those in training are safe.
    features = {
        "one_off": 1 / F.col("past_days"),
        "occasional": 1 / F.sqrt("past_days"),
        "habit": F.col("faded_days") / horizon_days,
        "freshness": F.pow(F.lit(0.5), F.col("days_since_last") / (horizon_days / 2)),
    }
    features |= {
        f"lag_{lag}": (F.col("lag") == lag).cast("double") for lag in TRAINING_LAGS[1:]
    }
    exposure = F.greatest("faded_days", F.lit(DORMANT_DAYS))
    training_df = _build_buyer_features(
        activity_df, cutoff, horizon_days, TRAINING_LAGS
    )
    prediction = fit_glm(
        training_df, features, F.col("next_days"), "poisson", exposure=exposure
    )
    expected_days = F.least(prediction, F.lit(horizon_days))

    buyers_df = _build_buyer_features(activity_df, cutoff, horizon_days, (0.0,))
    prior_spend = (
        PRIOR_DAYS * buyers_df.agg(F.avg(F.expr("past_spend / past_days"))).scalar()
    )
    daily_spend = (F.col("past_spend") + prior_spend) / (
        F.col("past_days") + PRIOR_DAYS
    )
    return buyers_df.select(
        USER,
        "past_purchases",
        (expected_days * daily_spend).alias("predicted_value_usd"),
    )


def _get_weighted_purchase_days(facts: DataFrame) -> DataFrame:
    """Aggregate by buyer and day, with ``weight`` = median daily buyers / that day's buyers."""
    daily_df = facts.groupBy(USER, "event_date").agg(
        F.count("*").alias("purchases"),
        F.sum(F.greatest("event_value_in_usd", F.lit(0.0))).alias("spend"),
    )
    daily_df = materialize(daily_df, "activity")
    # The unpartitioned window and the broadcast table hold only one row per calendar day.
    weight = F.median("count").over(Window.partitionBy()) / F.col("count")
    weights_df = (
        daily_df.groupBy("event_date")
        .count()
        .select("event_date", weight.alias("weight"))
    )
    return daily_df.join(F.broadcast(weights_df), "event_date")


def _build_buyer_features(
    activity_df: DataFrame, cutoff: date, horizon_days: int, lags: tuple[float, ...]
) -> DataFrame:
    """Build buyer features at each lagged cutoff, plus the next horizon's weighted purchase days."""
    age_days = F.datediff(F.lit(cutoff), "event_date") - F.ceil(
        F.col("lag") * horizon_days
    )
    in_label_window = age_days.between(1 - horizon_days, 0)
    features_df = (
        activity_df.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy(USER, "lag")
        .agg(
            F.sum(F.when(age_days > 0, F.col("purchases"))).alias("past_purchases"),
            F.sum(F.when(age_days > 0, F.col("spend"))).alias("past_spend"),
            F.count_if(age_days > 0).alias("past_days"),
            decayed_sum("weight", age_days, half_life_days=horizon_days / 2).alias(
                "faded_days"
            ),
            F.min(F.when(age_days > 0, age_days)).alias("days_since_last"),
            F.sum(F.when(in_label_window, F.col("weight")).otherwise(0.0)).alias(
                "next_days"
            ),
        )
    )
    return features_df.filter("past_days > 0")
