"""Test end-to-end pipeline runs, data quality assertions and table maintenance."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import event, events, fact, facts, make_df
from tests.storage import files_by_partition, local_path, stop_after_publishing
from tillbook.journeys.visits import sessions
from tillbook.plans import loads, reporting, runs, upkeep
from tillbook.reports.monthly import monthly_report
from tillbook.warehouse import specs

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)


def test_assertion_failures_are_stored_without_dropping_rows_and_overwritten_on_rerun(
    warehouse,
):
    invalid_event = event(user=None, value=-1.0, quantities=[-9])
    result = runs.run(warehouse, events(event(), invalid_event))
    failed_facts = warehouse.table(specs.FAILED_FACTS)
    assertion_results = warehouse.table(specs.ASSERTION_RESULTS)

    failed_assertions = ["user_pseudo_id_not_null", "value_not_negative"]
    assert result.failures == dict.fromkeys(
        [*failed_assertions, "avg_items_not_negative"], 1
    )
    invalid_fact = fact(user=None, value=-1.0, items=-9)
    assert_same_rows(
        failed_facts.read(), [(name, *invalid_fact) for name in failed_assertions]
    )
    assert_same_rows(warehouse.report.read(), [(NOVEMBER, "organic", 9.0, -7, 2, -3.5)])
    assert failed_facts.name.startswith(warehouse.assertion_schema)

    assert runs.run(warehouse, events(event("20241201")), full_refresh=True).passed
    assert failed_facts.read().isEmpty()
    assert [row.passed for row in assertion_results.read().collect()] == [True] * 7
    assert_same_rows(warehouse.report.read(), [(DECEMBER, "organic", 10.0, 2, 1, 2.0)])


def test_layers_can_run_independently(warehouse):
    runs.run(warehouse, events(event()), layers=["facts"])
    assert warehouse.report.read().isEmpty()
    assert runs.run(warehouse, None, layers=["report"]).load is None
    assert warehouse.report.read().count() == 1
    for layers in (["facts"], ["sessions"], []):
        with pytest.raises(ValueError):
            runs.run(warehouse, None, layers)


def test_run_interrupted_in_report_layer_can_be_retried(warehouse, restart):
    source = events(event(), event("20241201"))
    with stop_after_publishing(warehouse.report, 1):
        runs.run(warehouse, source)
    reopened = restart(warehouse)
    runs.run(reopened, source)
    expected = [(month, "organic", 10.0, 2, 1, 2.0) for month in (NOVEMBER, DECEMBER)]
    assert_same_rows(reopened.report.read(), expected)


def test_report_refresh_does_not_read_or_rewrite_unaffected_months(warehouse):
    history = [fact("20241001"), fact("20241101"), fact("20241201")]
    loads.import_history(warehouse, facts(*history))
    reporting.rebuild_report(warehouse)
    october_files = files_by_partition(warehouse.report)["2024-10-01"]
    result = loads.backfill(
        warehouse, events(event("20241130")), date(2024, 11, 2), DECEMBER
    )
    for file in local_path(warehouse.facts.location).glob(
        "event_date=2024-10-01/*.parquet"
    ):
        file.write_text("made-up damage that would fail any read")

    assert reporting.refresh_report(warehouse, result.days) == {NOVEMBER, DECEMBER}
    assert_same_rows(
        warehouse.report.read(), monthly_report(facts(*history[:2], fact("20241130")))
    )
    assert files_by_partition(warehouse.report)["2024-10-01"] == october_files


def test_erased_users_are_removed_from_all_warehouse_files(warehouse):
    retained_events = [
        event(user="gone "),
        event(user=None),
        event("20241102", user="Gone"),
    ]
    source = events(
        *retained_events, event(user="gone", value=-1.0), event("20241103", user="gone")
    )
    runs.run(warehouse, source)
    warehouse.store(specs.SESSION_FACTS, sessions(source))
    unaffected_files = files_by_partition(warehouse.facts)["2024-11-02"]
    erasure_requests = make_df(
        "user_pseudo_id STRING", [("gone",), ("gone",), ("unknown",), (None,)]
    )

    changed_tables = upkeep.erase_users(warehouse, erasure_requests)
    assert changed_tables == ["purchase_facts", "session_facts", "failed_facts"]
    assert upkeep.erase_users(warehouse, erasure_requests) == []

    files = local_path(warehouse.root).rglob("*.parquet")
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert {row.get("user_pseudo_id") for row in stored_rows} == {"gone ", "Gone", None}
    partitions = files_by_partition(warehouse.facts)
    assert (
        set(partitions) == {"2024-11-01", "2024-11-02"}
        and partitions["2024-11-02"] == unaffected_files
    )
    assert_same_rows(warehouse.report.read(), [(NOVEMBER, "organic", 30.0, 6, 3, 2.0)])


def test_skewed_partition_of_duplicates_is_written_by_multiple_tasks(spark, warehouse):
    date_col = (
        F.when(F.col("id") < 300_000, NOVEMBER).otherwise(DECEMBER).alias("event_date")
    )
    literal_cols = (
        F.lit(value).alias(name)
        for name, value in zip(specs.FACTS.columns[1:], fact()[1:])
    )
    loads.import_history(
        warehouse, spark.range(310_000, numPartitions=1).select(date_col, *literal_cols)
    )

    table_dir = local_path(warehouse.facts.location)
    row_counts = [
        pq.read_metadata(file).num_rows for file in table_dir.glob("*/*.parquet")
    ]
    assert sum(row_counts) == 310_000 and max(row_counts) <= 150_000
    assert warehouse.facts.usage()[DECEMBER].files == 1


def test_large_partitions_are_compacted_to_target_file_size(spark, warehouse):
    table = warehouse.facts
    df = spark.range(20 * 30_000).selectExpr(
        "DATE '2024-11-01' + int(id % 20) AS event_date",
        "string(pmod(hash(id), 9)) AS traffic_source_medium",
        "string(id) AS user_pseudo_id",
        *(f"id AS {name}" for name in specs.FACTS.columns[3:]),
    )
    for _ in range(3):
        table.append(df)
    checksum = F.count("*"), F.sum(F.hash(*specs.FACTS.columns))
    checksum_before = table.read().agg(*checksum).first()

    target_file_bytes = table.usage()[NOVEMBER].size * 2 // 3
    assert len(upkeep.compact(table, target_file_bytes)) == 20
    assert {usage.files for usage in table.usage().values()} == {2}

    assert len(upkeep.compact(table)) == 20 and upkeep.compact(table) == set()
    assert table.read().agg(*checksum).first() == checksum_before
    files = list(local_path(table.location).glob("*/*.parquet"))
    assert len(files) == 20
    for file in files:
        mediums = pq.ParquetFile(file).read()["traffic_source_medium"].combine_chunks()
        assert len(mediums) == 90_000 and mediums.equals(mediums.sort())


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    warehouse, restart
):
    batches = [
        [fact(medium="b"), fact(None), fact("20241102")],
        [fact(medium="a"), fact(None)],
    ]
    for rows in batches:
        warehouse.facts.append(facts(*rows))
    unaffected_files = files_by_partition(warehouse.facts)["2024-11-02"]
    with stop_after_publishing(warehouse.facts, 1):
        upkeep.compact(warehouse.facts)

    reopened = restart(warehouse)
    assert upkeep.compact_all(reopened) == {"purchase_facts": 0}
    files = files_by_partition(reopened.facts)
    assert [len(names) for names in files.values()] == [1, 1, 1]
    assert files["2024-11-02"] == unaffected_files
    assert_same_rows(reopened.facts.read(), batches[0] + batches[1])
