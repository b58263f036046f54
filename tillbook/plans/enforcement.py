"""Batch loading that enforces NOT NULL on required columns and reports load metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import USER
from tillbook.plans.audit import REFUSE, SET_ASIDE, LoadOptions, LoadRejectedError
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.specs import INCOMPLETE_FACTS


def load_with_quarantine_fallback(
    warehouse: Warehouse, batch_name: str, incoming: DataFrame, load: Callable
) -> DataFrame:
    """Load a batch and, if it is rejected, retry with its incomplete facts quarantined.

    ``load`` takes ``options`` and loads the ``incoming`` facts. Returns one row with counts of the
    incoming facts, their nulls, the quarantined rows, and the stored facts after each attempt.
    """
    quarantine = warehouse.for_writing(INCOMPLETE_FACTS)
    quarantine_count_before = quarantine.read().count()
    rejected = False
    try:
        load(options=LoadOptions(incomplete=REFUSE))
    except LoadRejectedError:
        rejected = True
    count_after_first_attempt = warehouse.facts.read().count()
    if rejected:
        load(options=LoadOptions(incomplete=SET_ASIDE))
    return incoming.agg(
        F.lit(batch_name).alias("batch"),
        F.count("*").alias("offered_rows"),
        F.count_if(F.col("event_date").isNull()).alias("null_date_rows"),
        F.count_if(F.col(USER).isNull()).alias("null_user_rows"),
        F.lit(quarantine.read().count() - quarantine_count_before)
        .cast("long")
        .alias("set_aside_rows"),
        F.lit(rejected).alias("refused"),
        F.lit(count_after_first_attempt).cast("long").alias("rows_after_first_try"),
        F.lit(warehouse.facts.read().count()).cast("long").alias("rows_after"),
    )
