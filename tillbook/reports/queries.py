"""Report entry points, each run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.events.facts import purchase_facts
from tillbook.reports import buyers, estimates, items, mediums, monthly, revenue
from tillbook.sources.declarations import PURCHASE_HISTORY, WEB_EVENTS
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted monthly report of purchase value by medium directly from raw events."""
    facts = purchase_facts(WEB_EVENTS.read(spark, data_dir))
    return monthly.monthly_report(facts).orderBy(*monthly.report_sort_order())


def device_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly metrics by medium, device category and country, and return the table."""
    report = monthly.device_country_report(WEB_EVENTS.read(spark, data_dir))
    return Warehouse.in_scratch(spark).store(specs.DEVICE_COUNTRY_REPORT, report)


def medium_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank mediums within each month of the purchase history, with their share of monthly value."""
    return mediums.rank_mediums(PURCHASE_HISTORY.read(spark, data_dir))


def medium_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical purchase count and value month over month for each medium."""
    return mediums.compute_month_over_month(PURCHASE_HISTORY.read(spark, data_dir))


def medium_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical daily value per medium, with trailing and month-to-date totals."""
    return mediums.compute_daily_trend(PURCHASE_HISTORY.read(spark, data_dir))


def purchase_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of historical purchase value per month and medium."""
    return mediums.compute_value_distribution(PURCHASE_HISTORY.read(spark, data_dir))


def traffic_source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up raw purchases by month, medium, source and campaign, with subtotals."""
    return revenue.build_source_rollup(WEB_EVENTS.read(spark, data_dir))


def net_value_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net value per medium, attributing refunds to their original purchases."""
    return revenue.compute_net_value(WEB_EVENTS.read(spark, data_dir))


def duplicate_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each medium's monthly value comes from duplicate orders."""
    return revenue.measure_double_counting(WEB_EVENTS.read(spark, data_dir))


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions, checkouts, purchases and refunds per item."""
    return items.build_item_funnel(WEB_EVENTS.read(spark, data_dir))


def top_items_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per month and medium."""
    return items.rank_top_items(WEB_EVENTS.read(spark, data_dir))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to four items that are frequently bought together."""
    return items.find_items_bought_together(WEB_EVENTS.read(spark, data_dir))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build repeat-purchase cohorts by acquisition month and medium from history and raw events."""
    recent_purchases = purchase_facts(WEB_EVENTS.read(spark, data_dir))
    return buyers.build_cohorts(
        PURCHASE_HISTORY.read(spark, data_dir).unionByName(recent_purchases)
    )


def new_and_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw purchases by new and returning buyers, based on the purchase history."""
    recent_purchases = purchase_facts(WEB_EVENTS.read(spark, data_dir))
    return buyers.summarise_new_and_returning(
        recent_purchases, PURCHASE_HISTORY.read(spark, data_dir)
    )


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each historical buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return buyers.compute_rfm_scores(PURCHASE_HISTORY.read(spark, data_dir))


def approx_monthly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and buyers per month and medium."""
    return estimates.estimate_monthly_users(WEB_EVENTS.read(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per day and medium, then estimate rolling 7-day and 28-day users."""
    daily_sketches = estimates.daily_user_sketches(WEB_EVENTS.read(spark, data_dir))
    stored_sketches = Warehouse.in_scratch(spark).store(
        specs.DAILY_USER_SKETCHES, daily_sketches
    )
    return estimates.estimate_rolling_users(stored_sketches)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of purchase value, per medium and overall."""
    return estimates.estimate_value_quantiles(WEB_EVENTS.read(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs with a disproportionate share of events, such as shared devices and bots."""
    return estimates.find_heavy_users(WEB_EVENTS.read(spark, data_dir))
