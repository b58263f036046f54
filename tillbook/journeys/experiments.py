"""A/B test analysis for checkout variants.

Variants are assigned per user, so the user is the unit of analysis. Counting checkouts would
treat repeated events from a few high-volume devices as independent trials.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.events.selection import CHECKOUT, PURCHASE, event_name_in, visitor_events
from tillbook.functions.measures import Z_SCORE_95
from tillbook.functions.nested import param_value


def variant_conversion(events: DataFrame, variant_key: str) -> DataFrame:
    """Compute the share of users who purchased after exposure to each checkout variant.

    The variant is read from the checkout event's ``variant_key`` parameter. Users exposed to
    multiple variants cannot be attributed to any of them and are reported under a null variant.
    """
    event_ts = F.col("event_timestamp")
    variant = F.when(
        event_name_in(CHECKOUT), param_value(variant_key, "string_value")
    ).alias("variant")
    user_variants = (
        visitor_events(events.filter(event_name_in(CHECKOUT, PURCHASE)))
        .groupBy(USER, variant)
        .agg(
            F.min(event_ts).alias("seen"),
            F.max(F.when(event_name_in(PURCHASE), event_ts)).alias("bought"),
        )
    )
    users = user_variants.groupBy(USER).agg(
        F.when(F.count("variant") == 1, F.max("variant")).alias("variant"),
        F.min(F.when(F.col("variant").isNotNull(), F.col("seen"))).alias("first_seen"),
        F.max("bought").alias("last_bought"),
    )
    counts = (
        users.filter("first_seen IS NOT NULL")
        .groupBy("variant")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("first_seen") <= F.col("last_bought")).alias("buyers"),
        )
    )
    rate = F.col("buyers") / F.col("users")
    ci_lower, ci_upper = _wilson_interval(rate, F.col("users"))
    return counts.withColumns(
        {"conversion_rate": rate, "rate_low": ci_lower, "rate_high": ci_upper}
    )


def _wilson_interval(rate: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval, which is robust to small samples and extreme rates."""
    z2_over_n = Z_SCORE_95**2 / trials
    centre = rate + z2_over_n / 2
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    return (centre - margin) / (1 + z2_over_n), (centre + margin) / (1 + z2_over_n)
