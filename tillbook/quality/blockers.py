"""Find incoming purchases that fail a strict load, and preview the impact of a lenient merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.columns import FACT_KEY, VERSION
from tillbook.events.facts import purchase_facts, flatten_purchases_for_audit
from tillbook.functions.days import month_start
from tillbook.functions.money import sum_to_cents
from tillbook.operators.joins import salted_join
from tillbook.operators.merge import KeyedMerge
from tillbook.quality.assertions import label_matching_rows
from tillbook.reports.monthly import month_and_medium
from tillbook.scratch import materialize

# Row-level issues, as SQL conditions on the flattened audit rows.
ROW_ISSUES = {
    "invalid_day": "event_date IS NULL",
    "repeated_session": "repeated_session",
}

# Multiple incoming purchases match the same stored row on the merge key.
AMBIGUOUS_MATCH = "ambiguous_match"


def explode_issues(audit_rows: DataFrame) -> DataFrame:
    """Return one row per purchase and issue, with the issue name in ``reason``."""
    return label_matching_rows(audit_rows, ROW_ISSUES, "reason")


def find_merge_blockers(facts: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the restatements that fail a strict merge, with the reason and delivery count."""
    audit_rows = flatten_purchases_for_audit(restated, keep=[VERSION])
    deliveries = audit_rows.groupBy(*FACT_KEY, "repeated_session", VERSION).count()
    deliveries = materialize(deliveries, "restatements")
    stored_keys = (
        _filter_to_incoming_months(facts, deliveries)
        .select(*FACT_KEY)
        .dropna()
        .distinct()
    )
    ambiguous_keys = (
        deliveries.groupBy(*FACT_KEY)
        .agg(F.sum("count").alias("versions"))
        .filter("versions > 1")
        .join(stored_keys, list(FACT_KEY), "semi")
    )
    ambiguous = salted_join(deliveries, ambiguous_keys, FACT_KEY, "semi")
    blockers = explode_issues(deliveries).unionByName(
        ambiguous.withColumn("reason", F.lit(AMBIGUOUS_MATCH))
    )
    return blockers.groupBy(VERSION, "reason").agg(F.sum("count").alias("deliveries"))


def compute_merge_impact(facts: DataFrame, restated: DataFrame) -> DataFrame:
    """Dry-run a merge and return the months and mediums whose purchase count or value changes."""
    incoming = materialize(purchase_facts(restated, keep=[VERSION]), "restatements")
    stored = _filter_to_incoming_months(facts, incoming)
    merge = KeyedMerge(stored, incoming, FACT_KEY, VERSION, materialize)
    merged = merge.result(materialize(merge.updates(), "updates"))
    combined = stored.withColumn("stage", F.lit("before")).union(
        merged.withColumn("stage", F.lit("after"))
    )
    stages = {stage: F.col("stage") == stage for stage in ("before", "after")}
    value = F.coalesce("event_value_in_usd", F.lit(0.0))
    comparison = combined.groupBy(*month_and_medium()).agg(
        *(
            F.count_if(in_stage).alias(f"purchases_{stage}")
            for stage, in_stage in stages.items()
        ),
        *(
            sum_to_cents(F.when(in_stage, value).otherwise(0.0)).alias(
                f"value_{stage}_usd"
            )
            for stage, in_stage in stages.items()
        ),
    )
    return comparison.filter(
        "purchases_before != purchases_after OR value_before_usd != value_after_usd"
    )


def _filter_to_incoming_months(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter the facts to the month range of the incoming rows to limit the scan."""
    start_date, end_date = incoming.agg(
        month_start(F.min("event_date")), F.last_day(F.max("event_date"))
    ).first()
    return facts.filter(F.col("event_date").between(F.lit(start_date), F.lit(end_date)))
