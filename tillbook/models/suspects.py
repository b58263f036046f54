"""Score user ids for behaviour that suggests a bot or shared device rather than one person."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import PURCHASE, event_name_in, visitor_events
from tillbook.functions.days import HOUR_MICROS, MINUTE_MICROS, time_bucket
from tillbook.functions.money import amount, to_cents, total
from tillbook.scratch import materialize

# Minimum threshold per signal: a value that is normal for one person regardless of other users.
SIGNALS = {
    "events": 100,
    "active_hours": 24,
    "peak_events_per_minute": 15,
    "peak_purchases_per_hour": 3,
    "accounts": 2,
    "setups": 2,
}

# Each signal's threshold is the greater of its minimum and this quantile across all users.
NORMAL_QUANTILE = 0.99

# Reached by one signal at 4x its threshold, or by two signals at 2x.
REVIEW_SCORE = 0.5


def score_suspect_users(events: DataFrame) -> DataFrame:
    """Return each user's signals, purchase totals and ``suspect_score`` from 0 to 1.

    The score is 1 - 1 / sqrt(p), where p is the product of value / threshold for all signals above
    their threshold. ``reasons`` lists those signals, and ``needs_review`` flags high scores.
    """
    signals_df = materialize(_compute_user_signals(events), "user-signals")
    quantiles = signals_df.approxQuantile(
        list(SIGNALS), [NORMAL_QUANTILE], relativeError=0.001
    )
    thresholds = {
        name: max([minimum, *q])
        for (name, minimum), q in zip(SIGNALS.items(), quantiles)
    }
    ratios = (
        F.greatest(F.col(name) / threshold, F.lit(1.0))
        for name, threshold in thresholds.items()
    )
    ratio_product = math.prod(ratios)
    reasons = F.array(
        *(
            F.when(F.col(name) > threshold, name)
            for name, threshold in thresholds.items()
        )
    )
    return signals_df.withColumns(
        {
            "suspect_score": 1 - 1 / F.sqrt(ratio_product),
            "reasons": F.array_compact(reasons),
        }
    ).withColumn("needs_review", F.col("suspect_score") >= REVIEW_SCORE)


def _compute_user_signals(events: DataFrame) -> DataFrame:
    """Compute user signals in one scan, using grouping sets for minute, hour, account and setup.

    A setup is a combination of device category, operating system and browser, which stays constant
    for a single real device.
    """
    timestamp = F.col("event_timestamp")
    dimensions = {
        "minute": time_bucket(timestamp, MINUTE_MICROS),
        "hour": time_bucket(timestamp, HOUR_MICROS),
        "account": F.nullif("user_id", F.lit("")),
        "setup": F.when(F.col("device").isNotNull(), F.xxhash64("device")),
    }
    counts_df = (
        visitor_events(events)
        .withColumns(dimensions)
        .groupingSets(
            [[USER, dimension] for dimension in dimensions], USER, *dimensions
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(event_name_in(PURCHASE)).alias("purchases"),
            total(
                amount(F.when(event_name_in(PURCHASE), F.col("event_value_in_usd")))
            ).alias("value"),
        )
    )

    def metric_by(dimension: str, metric: str) -> Column:
        return F.when(F.col(dimension).isNotNull(), F.col(metric))

    return counts_df.groupBy(USER).agg(
        F.sum(metric_by("hour", "events")).alias("events"),
        F.count("hour").alias("active_hours"),
        F.max(metric_by("minute", "events")).alias("peak_events_per_minute"),
        F.max(metric_by("hour", "purchases")).alias("peak_purchases_per_hour"),
        F.count("account").alias("accounts"),
        F.count("setup").alias("setups"),
        F.sum(metric_by("hour", "purchases")).alias("purchases"),
        to_cents(total(metric_by("hour", "value"))).alias("purchase_value_usd"),
    )
