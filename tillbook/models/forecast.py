"""A top-down forecast of daily purchases per medium, backtested on the latest days of data.

Most mediums have too few purchases to estimate their own weekly seasonality. The shop total is
therefore forecast first, using medians for robustness to promotions and missing loads. It is then
allocated by each medium's recent share, with daily weights capped to limit the effect of spikes.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.models.regression import decayed_sum
from tillbook.reports.monthly import medium
from tillbook.scratch import materialize

BASELINE_DAYS = 28
PATTERN_DAYS = 84
SHARE_HALF_LIFE_DAYS = 28

# When computing shares, cap each day's total at this multiple of the highest daily forecast.
MAX_DAY_WEIGHT = 1.5


def backtest(facts: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Hold out the last ``horizon_days`` days and forecast them per medium from earlier data.

    Returns the forecast, the actual purchases and a baseline (the 28-day mean before the holdout).
    """
    daily_df = (
        facts.filter("event_date IS NOT NULL").groupBy("event_date", medium()).count()
    )
    daily_df = materialize(daily_df, "daily")
    totals = dict(daily_df.groupBy("event_date").agg(F.sum("count")).collect())
    last_day = max(totals, default=date.today())
    test_days = [
        last_day - timedelta(days=offset) for offset in reversed(range(horizon_days))
    ]
    training_totals = {
        day: total for day, total in totals.items() if day < test_days[0]
    }
    predicted_totals = forecast_totals(training_totals, test_days)

    age_days = F.datediff(F.lit(test_days[0]), "event_date")
    recent_purchases = F.sum(
        F.when(age_days <= BASELINE_DAYS, F.col("count")).otherwise(0)
    )
    day_total = F.sum("count").over(Window.partitionBy("event_date"))
    damping = F.least(MAX_DAY_WEIGHT * max(predicted_totals) / day_total, F.lit(1.0))
    mediums_df = (
        daily_df.filter(age_days > 0)
        .withColumn("damped", F.col("count") * damping)
        .groupBy("traffic_source_medium")
        .agg(
            (recent_purchases / BASELINE_DAYS).alias("baseline_purchases"),
            decayed_sum("damped", age_days, SHARE_HALF_LIFE_DAYS).alias("weight"),
        )
    )
    share = F.try_divide("weight", mediums_df.agg(F.sum("weight")).scalar())
    forecast_structs = (
        F.struct(F.lit(day).alias("event_date"), F.lit(total).alias("total"))
        for day, total in zip(test_days, predicted_totals)
    )
    return (
        mediums_df.select("*", F.inline(F.array(*forecast_structs)))
        .join(
            daily_df.filter(age_days <= 0),
            ["event_date", "traffic_source_medium"],
            "left",
        )
        .select(
            "event_date",
            "traffic_source_medium",
            F.coalesce("count", F.lit(0)).alias("actual_purchases"),
            "baseline_purchases",
            F.coalesce(F.col("total") * share, F.lit(0.0)).alias("forecast_purchases"),
        )
    )


def forecast_totals(history: Mapping[date, int], days: Sequence[date]) -> list[float]:
    """Forecast each day's total as its weekday median, scaled to the recent level."""
    lookback_days = [
        days[0] - timedelta(days=offset) for offset in range(1, PATTERN_DAYS + 1)
    ]
    history_start = min(history, default=days[0])
    counts = {day: history.get(day, 0) for day in lookback_days if day >= history_start}
    if len(counts) < 14:
        return [fmean(counts.values() or [0])] * len(days)
    weekday_medians = [
        median(count for day, count in counts.items() if day.weekday() == weekday)
        for weekday in range(7)
    ]
    recent_days = [
        day
        for day in lookback_days[:BASELINE_DAYS]
        if day in counts and weekday_medians[day.weekday()]
    ]
    level = median(
        [counts[day] / weekday_medians[day.weekday()] for day in recent_days] or [1.0]
    )
    return [float(level * weekday_medians[day.weekday()]) for day in days]
