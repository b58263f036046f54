"""Data quality assertions for the facts and report, with results stored in a separate schema."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.specs import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AssertionSuite:
    """A layer's named assertions, each defined by a SQL condition that matches failing rows.

    A row passes if the condition evaluates to null.
    """

    layer: str
    breaches: Mapping[str, str]
    failed_rows: TableSpec


FACTS_SUITE = AssertionSuite(
    "facts",
    {
        "event_date_not_null": "event_date IS NULL",
        "user_pseudo_id_not_null": "user_pseudo_id IS NULL",
        "value_not_negative": "event_value_in_usd < 0",
    },
    specs.FAILED_FACTS,
)

REPORT_SUITE = AssertionSuite(
    "report",
    {
        "report_month_not_null": "report_month IS NULL",
        "medium_not_null": "traffic_source_medium IS NULL",
        "purchases_positive": "total_purchases <= 0",
        "avg_items_not_negative": "avg_items_per_purchase < 0",
    },
    specs.FAILED_REPORT_ROWS,
)


def label_matching_rows(
    df: DataFrame, conditions: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return each row once per matching SQL condition, with its name in ``label_column``."""
    labels = F.array(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    matches_any = " OR ".join(f"({condition})" for condition in conditions.values())
    return df.filter(matches_any).select(
        F.explode(F.array_compact(labels)).alias(label_column), "*"
    )


def evaluate_assertions(df: DataFrame, suite: AssertionSuite) -> DataFrame:
    """Return checked and failed row counts per assertion, computed in a single pass."""
    result_structs = [
        F.struct(
            F.lit(suite.layer).alias("layer"),
            F.lit(name).alias("assertion"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.expr(condition)).alias("rows_failed"),
        )
        for name, condition in suite.breaches.items()
    ]
    counts_df = df.agg(F.array(*result_structs).alias("entries")).select(
        F.inline("entries")
    )
    return counts_df.withColumn("passed", F.col("rows_failed") == 0)


def run_assertion_suite(
    warehouse: Warehouse, suite: AssertionSuite, df: DataFrame
) -> dict[str, int]:
    """Validate a layer, overwriting its previous results and failing rows in the warehouse.

    Returns the failing row count per failed assertion, or an empty dict if all pass. ``df`` is
    scanned once: failures are counted from the stored failing rows, and the total from file footers.
    """
    failed_rows_table = warehouse.table(suite.failed_rows)
    failed_rows_table.overwrite(label_matching_rows(df, suite.breaches, "assertion"))
    failure_counts_df = failed_rows_table.read().groupBy("assertion").count()
    failures = dict(
        failure_counts_df.union(df.agg(F.lit(None), F.count("*"))).collect()
    )
    rows_checked = failures.pop(None)
    results = [
        (suite.layer, name, rows_checked, failures.get(name, 0), name not in failures)
        for name in suite.breaches
    ]
    arrow_table = pa.table(
        list(map(list, zip(*results))), names=specs.ASSERTION_RESULTS.columns
    )
    results_table = warehouse.table(specs.ASSERTION_RESULTS)
    results_table.overwrite_partitions(warehouse.spark.createDataFrame(arrow_table))
    if failures:
        log.warning("failed assertions on the %s: %s", suite.layer, failures)
    return failures
