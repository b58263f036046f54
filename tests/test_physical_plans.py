"""Test physical plan properties that determine performance at scale."""

import re
from datetime import date
from unittest import mock

import pytest

from tests.rows import fact, facts
from tillbook.plans import loads
from tillbook.registry import all_queries
from tillbook.reports.monthly import build_weekly_report
from tillbook.sources.declarations import WEB_EVENTS
from tillbook.session import temporary_settings


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain_query(name: str) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            all_queries()[name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain_query


def test_purchase_facts_avoid_shuffle_and_prune_nested_columns(plan_of):
    plan = plan_of("purchase_facts")
    scan = re.search("PushedFilters.*", plan).group()
    assert "Exchange" not in plan
    assert "EqualTo(event_name,purchase)" in scan
    assert (
        "event_params:array<struct<key:string,value:struct<int_value:bigint>>>" in scan
    )
    assert "items:array<struct<quantity:bigint>>" in scan
    assert "traffic_source:struct<medium:string>" in scan


def test_monthly_report_prunes_event_params_and_shuffles_only_partial_aggregates(
    plan_of,
):
    plan = plan_of("monthly_report")
    assert "event_params" not in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "medium_conversion",
        "medium_engagement",
        "net_value_after_refunds",
        "approx_monthly_users",
    ],
)
def test_query_scans_events_and_parses_dates_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("RLIKE") == 1
    assert "traffic_source:struct<medium:string>" in plan
    assert "Join" not in plan


def test_top_items_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("top_items_by_medium"))


def test_period_report_prunes_partitions_outside_date_range(warehouse):
    loads.import_history(
        warehouse, facts(*map(fact, ["20241101", "20241102", "20241103", None]))
    )
    report = build_weekly_report(
        warehouse.facts.read(), date(2024, 11, 2), date(2024, 11, 2)
    )
    assert ["event_date=2024-11-02" in file for file in report.inputFiles()] == [True]


def test_date_validation_of_old_shards_prunes_array_columns(
    warehouse, small_data, capsys
):
    with mock.patch.object(loads, "add_screened") as mock_add:
        loads.load_incremental(warehouse, WEB_EVENTS.read(warehouse.spark, small_data))
    mock_add.call_args.args[1].explain("formatted")
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", capsys.readouterr().out
    )
    full_scan_schemas = [
        schema for filters, schema in scans if "GreaterThan(" not in filters
    ]
    assert len(full_scan_schemas) == 1 and "array" not in full_scan_schemas[0]
