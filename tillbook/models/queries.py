"""Entry points that train and apply each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import buyer_value, forecast, lift, propensity, segments, suspects
from tillbook.sources.declarations import PURCHASE_HISTORY, WEB_EVENTS


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's purchase probability for January 2025 from events through December."""
    scores_df = propensity.score_purchase_propensity(
        WEB_EVENTS.read(spark, data_dir), date(2025, 1, 1)
    )
    return scores_df.withColumnRenamed("recent_events", "december_events")


def buyer_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 8, 2)
) -> DataFrame:
    """Predict each existing buyer's spend in the 60 days starting at ``cutoff``."""
    return buyer_value.predict_spend(PURCHASE_HISTORY.read(spark, data_dir), cutoff)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(PURCHASE_HISTORY.read(spark, data_dir))


def medium_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each medium's purchase forecast on the last 14 days of purchase history."""
    return forecast.backtest(PURCHASE_HISTORY.read(spark, data_dir))


def medium_incremental_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each medium's incremental purchases over matched visits from other mediums."""
    return lift.incremental_purchases(WEB_EVENTS.read(spark, data_dir))


def suspect_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user for bot or shared-device behaviour and report their purchase totals."""
    return suspects.score_suspect_users(WEB_EVENTS.read(spark, data_dir))
