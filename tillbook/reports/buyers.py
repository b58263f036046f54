"""Buyer reports: cohorts, new vs. returning, and RFM (recency, frequency, monetary) scores.

Purchases are aggregated per user and month before any window is applied, so a shared device with
a large share of all purchases does not cause data skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.functions.days import month_start
from tillbook.functions.money import amount, sum_to_cents, to_cents, total
from tillbook.operators.running import with_preceding_aggregates
from tillbook.reports.monthly import medium, month_and_medium
from tillbook.scratch import materialize

TOP_SCORE = 5


def identified(facts: DataFrame) -> DataFrame:
    """Filter to facts with a non-null date and user ID."""
    return facts.filter(f"event_date IS NOT NULL AND {USER} IS NOT NULL")


def build_cohorts(facts: DataFrame) -> DataFrame:
    """Return monthly active buyers and value per cohort (month and medium of first purchase)."""
    user_months = (
        identified(facts)
        .groupBy(USER, month_start("event_date").alias("month"))
        .agg(
            F.min(F.struct("event_date", medium())).alias("first"),
            total(amount(F.zeroifnull("event_value_in_usd"))).alias("value"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy(USER)))
    )
    cohort_month = month_start("first.event_date")
    activity = user_months.groupBy(
        cohort_month.alias("cohort_month"),
        F.col("first.traffic_source_medium").alias("first_medium"),
        F.months_between("month", cohort_month).cast("int").alias("months_since"),
    ).agg(F.count("*").alias("active_buyers"), total("value").alias("value"))
    cohort_window = Window.partitionBy("cohort_month", "first_medium").orderBy(
        "months_since"
    )
    return activity.select(
        "cohort_month",
        "first_medium",
        "months_since",
        F.first("active_buyers").over(cohort_window).alias("cohort_size"),
        "active_buyers",
        to_cents("value").alias("value_usd"),
        to_cents(total("value", cohort_window)).alias("cumulative_value_usd"),
    )


def summarise_new_and_returning(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Summarise buyers, purchases and value per month, medium and buyer type.

    A buyer is 'returning' if they purchased in an earlier month. ``history`` is used only to
    identify returning buyers. Purchases without a user ID are labelled 'unknown'.
    """
    prior = identified(history).select("event_date", USER)
    combined = facts.withColumn("counted", F.lit(1)).unionByName(
        prior, allowMissingColumns=True
    )
    per_user = combined.groupBy(USER, *month_and_medium()).agg(
        F.count("counted").alias("purchases"),
        total(amount("event_value_in_usd")).alias("value"),
    )
    first_month = F.min("report_month").over(Window.partitionBy(USER))
    buyer_type = (
        F.when(F.col(USER).isNull(), "unknown")
        .when(first_month < F.col("report_month"), "returning")
        .otherwise("new")
    )
    return (
        per_user.withColumn("buyer_type", buyer_type)
        .filter("purchases > 0")
        .groupBy("report_month", "traffic_source_medium", "buyer_type")
        .agg(
            F.count(USER).alias("buyers"),
            F.sum("purchases").alias("purchases"),
            to_cents(total("value")).alias("value_usd"),
        )
    )


def compute_buyer_totals(facts: DataFrame, spend_agg: Column) -> DataFrame:
    """Return ``recency_days``, ``purchases`` and ``spend`` for each buyer.

    Recency is relative to the latest purchase date across all buyers. ``spend_agg`` is an
    aggregate expression evaluated over each buyer's facts.
    """
    totals = (
        identified(facts)
        .groupBy(USER)
        .agg(
            F.max("event_date").alias("last_day"),
            F.count("*").alias("purchases"),
            spend_agg.alias("spend"),
        )
    )
    totals = materialize(totals, "buyers")
    latest_day = F.lit(totals.agg(F.max("last_day")).first()[0]).cast("date")
    recency = F.datediff(latest_day, "last_day").alias("recency_days")
    return totals.select(USER, recency, "purchases", "spend")


def compute_rfm_scores(facts: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 to 5 based on the share of buyers who rank strictly lower.

    Ranking the distinct values of each measure gives the minimum value for each score. Buyers are
    then scored against these few thresholds, which avoids a global sort of buyers and a join.
    """
    buyers = compute_buyer_totals(
        facts, sum_to_cents(F.zeroifnull("event_value_in_usd"))
    ).select(
        USER,
        "recency_days",
        F.col("purchases").alias("frequency"),
        F.col("spend").alias("monetary_usd"),
    )
    measures = {
        "recency_score": (-F.col("recency_days")).cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "monetary_score": F.col("monetary_usd"),
    }
    counts = (
        buyers.withColumns(measures)
        .unpivot([], list(measures), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_preceding_aggregates(
        counts, ["measure"], ["merit"], sums={"worse": F.col("count")}
    )
    score = 1 + F.call_function(
        "div", TOP_SCORE * F.col("worse"), F.lit(buyers.count())
    )
    thresholds = (
        ranked.groupBy("measure", score.alias("score")).agg(F.min("merit")).collect()
    )

    scores = dict.fromkeys(measures, F.lit(1))
    for name, score_value, threshold in sorted(thresholds):
        scores[name] = F.when(measures[name] >= threshold, score_value).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)
