"""Fill gaps in daily time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.scratch import materialize


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing day between the earliest and latest dates.

    The input is read twice, so it is materialized first to avoid recomputing the aggregation.
    """
    daily_df = materialize(daily_df, "daily")
    date_range_df = daily_df.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("days")
    )
    return date_range_df.select(F.explode("days").alias(date_col)).join(
        daily_df, date_col, "left"
    )
