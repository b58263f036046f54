"""Entry points for scheduled and manual end-to-end pipeline runs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.plans.audit import LENIENT_OPTIONS, LoadOptions, LoadResult
from tillbook.plans.loads import load_full, load_incremental, load_lookback
from tillbook.plans.reporting import export_report, rebuild_report
from tillbook.quality.assertions import FACTS_SUITE, REPORT_SUITE, run_assertion_suite
from tillbook.quality.summaries import validate_layers
from tillbook.scratch import materialize
from tillbook.warehouse.catalog import Warehouse

LAYERS = ("facts", "report")


@dataclass(frozen=True)
class RunResult:
    """The load result (if the facts layer ran) and the failing row count per failed assertion."""

    load: LoadResult | None
    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether all assertions passed for the layers that ran."""
        return not self.failures


def run(
    warehouse: Warehouse,
    events: DataFrame | None,
    layers: Collection[str] = LAYERS,
    full_refresh: bool = False,
    lookback_days: int | None = None,
    options: LoadOptions = LENIENT_OPTIONS,
) -> RunResult:
    """Load and validate the facts, then rebuild and validate the report.

    The load is incremental unless ``full_refresh`` or ``lookback_days`` is set. Failed assertions
    are recorded and returned, but do not drop rows or stop the run. Reruns are idempotent, even
    after an interruption. ``events`` is not required when running only the report layer.
    """
    if not layers or not set(layers) <= set(LAYERS):
        raise ValueError(f"layers must be among {LAYERS}")
    if "facts" in layers and events is None:
        raise ValueError("the facts layer needs events to load")
    load_result, failures = None, {}
    if "facts" in layers:
        if full_refresh:
            load_result = load_full(warehouse, events, options)
        elif lookback_days is not None:
            load_result = load_lookback(warehouse, events, lookback_days, options)
        else:
            load_result = load_incremental(warehouse, events, options)
        failures |= run_assertion_suite(warehouse, FACTS_SUITE, warehouse.facts.read())
    if "report" in layers:
        rebuild_report(warehouse)
        failures |= run_assertion_suite(
            warehouse, REPORT_SUITE, warehouse.report.read()
        )
    return RunResult(load_result, failures)


def build_and_validate(
    warehouse: Warehouse,
    events: DataFrame,
    export_folder: str,
    options: LoadOptions = LENIENT_OPTIONS,
) -> DataFrame:
    """Create, load and validate all layers, export the report and return the validation row."""
    warehouse.set_up()
    load_full(warehouse, events, options)
    rebuild_report(warehouse)
    facts = warehouse.facts.read()
    report = warehouse.report.read()
    validation_df = materialize(
        validate_layers(events, facts, report, options.marker), "validation"
    )
    export_report(warehouse, export_folder)
    return validation_df
