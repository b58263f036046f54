"""User journey jobs. Each job reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.journeys import (
    attribution,
    engagement,
    experiments,
    identity,
    markov,
    visits,
)
from tillbook.sources.declarations import WEB_EVENTS
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per session with its time range, activity and landing page."""
    sessions = visits.sessions(WEB_EVENTS.read(spark, data_dir))
    return Warehouse.in_scratch(spark).store(specs.SESSION_FACTS, sessions)


def medium_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyers and converting sessions with total users and sessions by month and medium."""
    return visits.conversion(WEB_EVENTS.read(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per medium at each step of the ordered funnel from item view to purchase."""
    return visits.funnel(WEB_EVENTS.read(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from a user's first visit to their first purchase, by medium."""
    return visits.first_purchase_lags(WEB_EVENTS.read(spark, data_dir))


def medium_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session engagement by medium, to evaluate mediums with few purchases so far."""
    return engagement.monthly_engagement(WEB_EVENTS.read(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention by acquisition week and medium."""
    return engagement.weekly_retention(WEB_EVENTS.read(spark, data_dir))


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bounces and conversions by landing page."""
    return engagement.landing_pages(visits.sessions(WEB_EVENTS.read(spark, data_dir)))


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search volume and same-session conversion rate by site search term."""
    return engagement.search_terms(WEB_EVENTS.read(spark, data_dir))


def checkout_variant_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkout variant's user conversion rate with its 95% confidence interval."""
    return experiments.variant_conversion(
        WEB_EVENTS.read(spark, data_dir), "checkout_variant"
    )


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the last non-direct session, alongside the first-touch medium."""
    return attribution.attribute_last_click(WEB_EVENTS.read(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase equally to the user's session mediums over a 30-day lookback."""
    return attribution.attribute_linear(WEB_EVENTS.read(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each medium's removal effect: the drop in conversion probability without it."""
    return markov.removal_effects(WEB_EVENTS.read(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to its resolved person and that person's first-touch medium."""
    return identity.resolve_identities(WEB_EVENTS.read(spark, data_dir))
