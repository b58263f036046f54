"""Test CLI commands run in sequence against a persistent warehouse, as a scheduler would."""

import json
from datetime import date, datetime
from unittest import mock

import pytest

from tests.comparison import assert_same_rows
from tests.rows import event, events, fact, restatement, write_table
from tests.storage import SimulatedCrash
from tillbook import cli
from tillbook.plans.derived import DERIVED_TABLES
from tillbook.plans.loads import load_full
from tillbook.registry import all_queries
from tillbook.sources.csv_files import read_csv
from tillbook.sources.declarations import (
    ERASURE_REQUESTS,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
)
from tillbook.sources.files import OwnedFolder
from tillbook.sources.shards import write_shards
from tillbook.warehouse import specs
from tillbook.warehouse.journal import Journal


@pytest.fixture
def tillbook(warehouse, tmp_path, capsys):
    """Run a CLI command on the warehouse, assert its exit code and return its JSON output."""
    args_file = tmp_path / "shop.args"
    args_file.write_text(
        f"--warehouse={warehouse.root}\n--schema={warehouse.data_schema}\n"
    )

    def run(*args, code=cli.SUCCESS) -> dict:
        assert cli.main([*map(str, args), f"@{args_file}"]) == code
        return json.loads(capsys.readouterr().out)

    return run


@pytest.fixture
def table_file(spark, tmp_path):
    return lambda source, *rows: write_table(source, rows, source.location(tmp_path))


def test_daily_runs_and_backfill_of_late_arriving_purchase(
    spark, tillbook, table_file, tmp_path
):
    shards = str(tmp_path / "shards")
    late_event = event("20241101", shard_suffix="20241201")
    write_shards(events(event("20241101"), event("20241201"), late_event), shards)
    history_path = table_file(PURCHASE_HISTORY, fact("20241001"))

    assert len(tillbook("setup", "--label", "team=growth")["tables"]) == 2
    assert tillbook("import-history", history_path) == {"mark": "2024-10-01"}
    assert tillbook("run", "--events", shards, "--last-shard", "20241130")[
        "months"
    ] == ["2024-11"]
    assert tillbook("run", "--events", shards)["facts"] == 1
    assert (
        tillbook("backfill", "2024-11-01", "2024-11-30", "--events", shards)["facts"]
        == 2
    )
    assert not tillbook("validate", "--events", shards, code=cli.CHECKS_FAILED)[
        "counts_match"
    ]
    tillbook("refresh-report", "2024-11")
    result = tillbook("validate", "--events", shards)
    assert result["row_count"] == 4
    assert list(result["source"].values()) == [3, 1, "20241101", "20241201"]
    expected, stored = (
        list(result["baseline"][s].values())[1:] for s in ("expected", "stored")
    )
    assert expected == [3, 1, "2024-11-01", "2024-12-01", None, None, None]
    assert stored == [4, 1, "2024-10-01", "2024-12-01", False, True, False]

    tillbook("export", "report", tmp_path / "export")
    exported_df = read_csv(spark, str(tmp_path / "export"), specs.REPORT.schema)
    expected = [(date(2024, 12, 1), 1), (date(2024, 11, 1), 2), (date(2024, 10, 1), 1)]
    assert exported_df.select("report_month", "total_purchases").collect() == expected


def test_all_ingestion_modes_write_to_same_facts_table(
    spark, tillbook, table_file, tmp_path
):
    (tmp_path / "09.jsonl").write_text(json.dumps(event(user="from feed")))
    stream_path = write_table(
        WEB_EVENTS, [event(user="from stream")], tmp_path / "live.parquet"
    )
    events_path = table_file(WEB_EVENTS, event(), event(user="gone"))
    updates_path = table_file(RESTATED_EVENTS, restatement(1, value=1.0))
    requests_path = table_file(ERASURE_REQUESTS, (1, "gone", datetime(2025, 1, 1)))

    assert (
        tillbook("append", "--events", events_path, "--batch-id", "shard")["facts"] == 2
    )
    tillbook("ingest-feed", tmp_path / "09.jsonl", "--batch-id", "feed")
    tillbook("stream", "facts", stream_path)
    assert (
        tillbook("append", "--events", events_path, "--batch-id", "shard")["facts"] == 0
    )
    assert tillbook("compact") == {"rewritten_partitions": {"purchase_facts": 1}}
    tillbook("upsert", updates_path, "--batch-id", "corrections")
    assert tillbook("erase", requests_path)["rewritten_tables"] == ["purchase_facts"]
    tillbook("export", "facts", tmp_path / "extract")

    expected = [fact(value=1.0), fact(user="from feed"), fact(user="from stream")]
    assert_same_rows(
        read_csv(spark, str(tmp_path / "extract"), specs.FACTS.schema), expected
    )


def test_erasure_fails_when_killed_job_leaves_orphaned_rows(
    warehouse, tillbook, table_file
):
    # Disable cleanup, since a killed process would never run it.
    crash_patch = mock.patch.object(Journal, "begin", side_effect=SimulatedCrash)
    with crash_patch, mock.patch.object(OwnedFolder, "remove"), pytest.raises(
        SimulatedCrash
    ):
        load_full(warehouse, events(event(user="gone")))
    load_full(warehouse, events(event(user="gone")))
    requests_path = table_file(ERASURE_REQUESTS, (1, "gone", datetime(2025, 1, 1)))

    [orphaned_path] = tillbook("erase", requests_path, code=cli.CHECKS_FAILED)[
        "leftovers"
    ]
    assert warehouse.spark.read.parquet(orphaned_path).first().user_pseudo_id == "gone"
    assert warehouse.facts.read().isEmpty()


def test_exit_codes_distinguish_rejected_load_from_failed_checks(
    tillbook, table_file, tmp_path
):
    source = table_file(WEB_EVENTS, event(value=-1.0), event("20241131"))
    rejected = tillbook("run", "--events", source, "--strict", code=cli.LOAD_REJECTED)
    assert rejected == {"refused": {"invalid_day": 1}}
    failed = tillbook(
        "run", "--events", source, "--full-refresh", code=cli.CHECKS_FAILED
    )
    assert failed["failures"] == {"value_not_negative": 1}
    assert tillbook("run", "--only", "report")["passed"]
    assert tillbook("build", "--events", source, "--export", tmp_path / "export")[
        "counts_match"
    ]
    with pytest.raises(SystemExit):
        tillbook("run")


@pytest.mark.parametrize("table", DERIVED_TABLES)
def test_derived_table_is_fully_overwritten(
    spark, warehouse, tillbook, table_file, table
):
    for row in (event("20241001", user="bob"), event()):
        assert (
            tillbook("derive", table, "--events", table_file(WEB_EVENTS, row))["rows"]
            == 1
        )
    assert spark.catalog.tableExists(f"{warehouse.data_schema}.{table}")


def test_queries_can_be_listed_and_their_results_stored(
    spark, small_data, tmp_path, capsys
):
    assert cli.main(["list-queries"]) == cli.SUCCESS
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )

    cli.main(
        ["query", "source_preview", small_data, "--output", str(tmp_path / "preview")]
    )
    preview_df = spark.read.parquet(str(tmp_path / "preview"))
    assert preview_df.count() == 5
    assert preview_df.exceptAll(WEB_EVENTS.read(spark, small_data)).isEmpty()


def test_setup_applies_global_and_per_object_labels(tillbook):
    tillbook("setup", "--label", "team=growth", "--label-on", "facts:team=data")
    labels = tillbook("setup")["labels"]
    assert [entry["team"] for entry in labels.values()] == [
        "growth",
        "growth",
        "data",
        "growth",
    ]


def test_export_as_of_writes_point_in_time_snapshots(
    spark, tillbook, table_file, tmp_path
):
    history_path = table_file(PURCHASE_HISTORY, fact(), fact(user=None))
    tillbook(
        "import-history", history_path, "--incomplete", "refuse", code=cli.LOAD_REJECTED
    )
    tillbook("import-history", history_path, "--incomplete", "set-aside")
    updates_path = table_file(RESTATED_EVENTS, restatement(1, value=1.0))
    assert tillbook("record-versions", updates_path) == {"versions": 2}
    tillbook("upsert", updates_path, "--batch-id", "correction")

    tillbook("export-as-of", "report", tmp_path / "before", "2024-12-31T23:59")
    tillbook("export-as-of", "facts", tmp_path / "after", "2025-01-01")
    before_df = read_csv(spark, str(tmp_path / "before"), specs.REPORT.schema)
    after_df = read_csv(spark, str(tmp_path / "after"), specs.FACTS.schema)
    assert_same_rows(before_df.select("purchased_value_usd"), [(10.0,)])
    assert_same_rows(after_df, [fact(value=1.0)])


def test_update_profiles_processes_each_shard_once(tillbook, table_file):
    events_path = table_file(WEB_EVENTS, event())
    assert tillbook("update-profiles", "--events", events_path) == {
        "shards": ["20241101"]
    }
    assert tillbook("update-profiles", "--events", events_path) == {"shards": []}
