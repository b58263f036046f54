"""Tests for the catalog and for crash recovery of date-partitioned tables."""

import shutil
from contextlib import suppress
from datetime import date
from itertools import count
from unittest import mock

import pytest

from tests.comparison import assert_same_rows, sql_rows
from tests.rows import fact, facts
from tests.storage import (
    SimulatedCrash,
    files_by_partition,
    local_path,
    restarted,
    stop_after_publishing,
)
from tillbook.plans.queries import catalog_setup
from tillbook.sources.files import Location
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse
from tillbook.warehouse.dated import ConcurrentChangeError, UnfinishedChangeError
from tillbook.warehouse.journal import Change, Journal, StreamBatch
from tillbook.warehouse.specs import FACTS

FIRST, SECOND, THIRD = (date(2024, 11, day) for day in (1, 2, 3))
EXISTING_FACTS = [fact("20241101"), fact("20241102"), fact("20241102"), fact(None)]
NEW_FACTS = [
    fact("20241101"),
    fact("20241102"),
    fact("20241102", user="bob"),
    fact("20241103"),
]


@pytest.fixture
def table(warehouse):
    warehouse.facts.overwrite(facts(*EXISTING_FACTS))
    return warehouse.facts


def append_batch(table, batch_id=None):
    table.append(facts(*NEW_FACTS), batch=batch_id)


def change_files_dir(warehouse):
    return local_path(warehouse.root) / "changes" / FACTS.name


def test_setup_describes_both_tables_and_preserves_rows(spark, small_data):
    columns = {
        (c.layer, c.column_name): c for c in catalog_setup(spark, small_data).collect()
    }
    [(complete_rows,)] = sql_rows(
        small_data,
        "SELECT count(event_date) FROM purchase_history WHERE user_pseudo_id NOT NULL",
    )
    assert len(columns) == 13
    assert all(column.description for column in columns.values())
    assert {c.data_type for c in columns.values()} == {
        "date",
        "string",
        "bigint",
        "double",
    }
    assert {(c.layer, c.table_rows) for c in columns.values()} == {
        ("facts", complete_rows),
        ("report", 0),
    }
    assert {
        name: column.layout for name, column in columns.items() if column.layout
    } == {
        ("facts", "event_date"): "partition",
        ("facts", "traffic_source_medium"): "cluster",
        ("report", "report_month"): "cluster",
    }
    assert {name for name, column in columns.items() if column.required} == {
        ("facts", "event_date"),
        ("facts", "user_pseudo_id"),
        ("report", "report_month"),
        ("report", "traffic_source_medium"),
    }


def test_schemas_and_tables_are_documented_and_queryable(spark, warehouse, table):
    assert spark.catalog.getDatabase(warehouse.data_schema).description
    assert spark.catalog.getDatabase(warehouse.assertion_schema).description
    assert spark.catalog.getTable(table.name).description == FACTS.description
    assert spark.sql(f"SELECT count(*) FROM {table.name}").first()[0] == len(
        EXISTING_FACTS
    )


def test_rejects_conflicting_schema_location_and_sql_injection(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.data_schema)
    with pytest.raises(ValueError, match="plain schema name"):
        Warehouse(spark, str(tmp_path / "other"), "a; b")


def test_partition_is_written_as_one_file_sorted_by_medium(warehouse):
    warehouse.facts.overwrite(facts(*(fact(medium=medium) for medium in "cadbca")))
    assert [len(files) for files in files_by_partition(warehouse.facts).values()] == [1]
    assert "".join(row[1] for row in warehouse.facts.read().collect()) == "aabccd"


def test_replace_drops_emptied_partitions_and_preserves_others(warehouse, table):
    before = files_by_partition(table)
    table.replace([SECOND, None, date(2030, 1, 1)], facts(fact("20241103")))

    after = files_by_partition(table)
    assert set(after) == {"2024-11-01", "2024-11-03"}
    assert after["2024-11-01"] == before["2024-11-01"]
    assert_same_rows(table.read(), [fact("20241101"), fact("20241103")])
    assert table.days() == restarted(warehouse).facts.days() == {FIRST, THIRD}
    assert not list(change_files_dir(warehouse).glob("staged-*"))


@pytest.mark.parametrize("days", [0, 1, 2, 3])
def test_interrupted_append_recovers_without_duplicating_rows(
    warehouse, table, restart, days
):
    before = files_by_partition(table)
    with stop_after_publishing(table, days):
        append_batch(table, "monday")

    recovered = restart(warehouse).for_writing(FACTS)
    assert_same_rows(recovered.read(), EXISTING_FACTS + NEW_FACTS)
    assert recovered.has_batch("monday") and recovered.leftovers() == []
    assert all(files <= files_by_partition(table)[day] for day, files in before.items())


def test_interrupted_recovery_can_be_retried(warehouse, table, restart):
    with stop_after_publishing(table, 1):
        append_batch(table)
    for days in (2, 3):
        reopened = restart(warehouse).facts
        with stop_after_publishing(reopened, days):
            reopened.recover()
    assert_same_rows(
        restart(warehouse).for_writing(FACTS).read(), EXISTING_FACTS + NEW_FACTS
    )


def test_replace_interrupted_after_partition_delete_loses_no_rows(
    warehouse, table, restart
):
    with stop_after_publishing(table, 1):
        table.replace([FIRST, SECOND], table.read_days([FIRST, SECOND]))
    assert not files_by_partition(table).get("2024-11-01")
    assert_same_rows(restart(warehouse).for_writing(FACTS).read(), EXISTING_FACTS)


def test_interrupted_full_table_replace_recovers(warehouse, table, restart):
    with stop_after_publishing(table, 0):
        table.replace(table.days(), table.read_days([FIRST, SECOND]))
    assert not files_by_partition(table)
    assert_same_rows(restart(warehouse).for_writing(FACTS).read(), EXISTING_FACTS[:3])


def test_replace_is_atomic_when_interrupted_at_any_file_operation(warehouse, restart):
    new = [fact("20241102", user="bob"), fact("20241103")]
    for crash_at in count():
        warehouse.facts.overwrite(facts(*EXISTING_FACTS))
        steps = count()

        def inject_crash(operation):
            return lambda *args: (crash if next(steps) == crash_at else operation)(
                *args
            )

        crash = mock.Mock(side_effect=SimulatedCrash)
        patches = {
            name: inject_crash(getattr(Location, name))
            for name in ("write_text", "_rename")
        }
        with mock.patch.multiple(Location, **patches), suppress(SimulatedCrash):
            warehouse.facts.replace([None], facts(*new), batch=str(crash_at))
        warehouse = restart(warehouse)
        recovered = warehouse.for_writing(FACTS)
        assert recovered.has_batch(str(crash_at)) == (crash_at > 0)
        assert_same_rows(
            recovered.read(), [EXISTING_FACTS[0], *new] if crash_at else EXISTING_FACTS
        )
        if not crash.called:
            break
    assert crash_at > 5


def test_recovery_publishes_staged_files_and_deletes_nothing_if_missing(
    warehouse, table
):
    with mock.patch.object(table, "_clear", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.replace([], facts(*NEW_FACTS))
    [staging] = change_files_dir(warehouse).glob("staged-*")
    staged = {file.name for file in staging.glob("*/*.parquet")}
    before = files_by_partition(table)

    with mock.patch.object(
        Location, "exists", lambda location: staging.name not in location.path
    ):
        with pytest.raises(UnfinishedChangeError, match="without"):
            table.recover()
    assert files_by_partition(table) == before

    table.recover()
    assert len(staged) > 0 and staged <= set().union(
        *files_by_partition(table).values()
    )
    assert not table.spark.catalog.tableExists(f"{table.name}_superseded")


def test_replace_interrupted_before_commit_does_not_restore_dropped_partition(
    warehouse, table
):
    with mock.patch.object(
        Journal, "finish", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        table.replace([SECOND], facts())
    restarted(warehouse).facts.recover()
    assert restarted(warehouse).facts.latest_day() == FIRST


def test_reading_partially_written_table_raises_without_modifying_it(warehouse, table):
    with stop_after_publishing(table, 1):
        append_batch(table)
    before = files_by_partition(table)
    reader = restarted(warehouse).facts
    for read in (reader.read, reader.latest_day):
        with pytest.raises(UnfinishedChangeError):
            read()
    assert files_by_partition(table) == before


def test_second_concurrent_writer_is_rejected(warehouse, table):
    append_batch(restarted(warehouse).for_writing(FACTS))
    with pytest.raises(ConcurrentChangeError):
        append_batch(table)

    assert_same_rows(warehouse.for_writing(FACTS).read(), EXISTING_FACTS + NEW_FACTS)
    assert table.leftovers() == []


def test_truncated_journal_entry_preserves_committed_batches(warehouse, table):
    append_batch(table, "monday")
    # Simulate a writer crash by writing a truncated journal entry.
    Journal(warehouse.spark, str(change_files_dir(warehouse)))._begun.write_text(
        '{"staging": "fi'
    )
    reopened = restarted(warehouse).for_writing(FACTS)
    append_batch(reopened, "tuesday")

    assert reopened.has_batch("monday") and reopened.has_batch("tuesday")
    assert not reopened.has_batch("wednesday") and not reopened.has_batch(None)


def test_append_does_not_commit_orphaned_task_files(table):
    table_dir = local_path(table.location)
    task_dir = (
        table_dir / "_temporary/0/task_202411020000_0001_m_000000/event_date=2024-11-02"
    )
    task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("event_date=2024-11-02/*.parquet")),
        task_dir / "part-9.parquet",
    )
    append_batch(table)
    assert_same_rows(table.read(), EXISTING_FACTS + NEW_FACTS)


def test_retry_is_idempotent_after_many_later_batches(spark, warehouse, table):
    append_batch(table, "a/b: ünusual")
    append_batch(table, StreamBatch("live", 0))
    journal = Journal(spark, str(change_files_dir(warehouse)))
    for number in range(1, 1100):
        batch = StreamBatch("live", number) if number % 2 else f"later {number}"
        journal.begin(Change(f"unused-{number}", frozenset(), frozenset()), batch)
        journal.finish()

    reopened = restarted(warehouse).for_writing(FACTS)
    append_batch(reopened, "a/b: ünusual")
    append_batch(reopened, StreamBatch("live", 0))
    assert_same_rows(reopened.read(), EXISTING_FACTS + NEW_FACTS * 2)
    assert not reopened.has_batch(StreamBatch("live", 1100))
    assert not reopened.has_batch(StreamBatch("other", 0))
    assert (change_files_dir(warehouse) / "done.json").stat().st_size < 200


def test_labels_are_set_on_schemas_and_tables(spark, tmp_path):
    labelled = Warehouse(
        spark, str(tmp_path), "labelled", {"team": "growth's", "layer": "own"}
    )
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {labelled.facts.name}").collect())
    assert (properties["label.team"], properties["layer"]) == ("growth's", "facts")
    for schema in (labelled.data_schema, labelled.assertion_schema):
        details = dict(spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").collect())
        assert "(label.team,growth's)" in details["Properties"]


def test_erasure_covers_every_table_with_a_user_column():
    declared = [
        spec for spec in vars(specs).values() if isinstance(spec, specs.TableSpec)
    ]
    assert {spec for spec in declared if specs.USER_ID.name in spec.columns} == set(
        specs.USER_TABLES
    )
