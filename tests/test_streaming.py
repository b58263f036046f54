"""Test streaming jobs against batch results with out-of-order input, restarts and replays."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, rows_of, sql_rows
from tests.rows import event, events, fact, write_table
from tests.storage import (
    files_by_partition,
    local_path,
    restarted,
    stop_after_publishing,
)
from tillbook.functions.days import DAY_MICROS, HOUR_MICROS, MINUTE_MICROS
from tillbook.plans.loads import import_history
from tillbook.plans.upkeep import compact_all
from tillbook.session import temporary_settings
from tillbook.sources.declarations import (
    FEED_LINES,
    PURCHASE_HISTORY,
    RESTATED_EVENTS,
    WEB_EVENTS,
    Source,
)
from tillbook.sources.feed import stream_line_files
from tillbook.sources.shards import write_shards
from tillbook.streaming import checkouts, purchases, queries, totals, visits
from tillbook.streaming.runner import drain, start_continuous
from tillbook.warehouse import specs
from tillbook.warehouse.catalog import Warehouse


def resume_stream(
    job: Callable, source: Source, input_dir: Path, warehouse: Warehouse
) -> Warehouse:
    """Simulate a restart and process the pending input files, one per micro-batch."""
    reopened = restarted(warehouse)
    drain(
        job(
            source.stream_path(warehouse.spark, str(input_dir), files_per_batch=1),
            reopened,
        )
    )
    return reopened


def delete_last_commit(warehouse: Warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    [commits_dir] = local_path(warehouse.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in list(commits_dir.iterdir()):
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.fixture
def run_roughly(warehouse, odd_data, tmp_path):
    """Stream a table in three batches, with compaction and a replay after the second batch."""

    def run(job: Callable, source: Source) -> Warehouse:
        table = pq.read_table(source.location(odd_data))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        batch_size = table.num_rows // 3
        pq.write_table(table[:batch_size], input_dir / "a.parquet")
        pq.write_table(table[batch_size : 2 * batch_size], input_dir / "b.parquet")
        resume_stream(job, source, input_dir, warehouse)
        compact_all(restarted(warehouse))
        delete_last_commit(warehouse)
        pq.write_table(table[2 * batch_size :], input_dir / "c.parquet")
        resume_stream(job, source, input_dir, warehouse)
        return resume_stream(job, source, input_dir, warehouse)

    return run


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Write events to a new input file and run a streaming job on it."""

    def run(job: Callable, *rows: dict) -> Warehouse:
        input_dir = tmp_path / "inbox"
        write_table(
            WEB_EVENTS, rows, input_dir / f"{len(list(input_dir.glob('*')))}.parquet"
        )
        return resume_stream(job, WEB_EVENTS, input_dir, warehouse)

    return run


def test_deduplication_keeps_one_source_purchase_per_key(run_roughly, odd_data):
    table = run_roughly(purchases.drop_redeliveries, WEB_EVENTS).table(
        specs.UNIQUE_PURCHASES
    )
    deduplicated_rows = rows_of(table.read())
    source_rows = set(
        sql_rows(odd_data, f"SELECT {', '.join(table.spec.columns)} FROM source_facts")
    )
    assert set(deduplicated_rows) <= source_rows
    assert_same_rows(
        [row[:4] for row in deduplicated_rows], {row[:4] for row in source_rows}
    )


def test_upsert_keeps_highest_restatement_id_in_any_order(
    spark, warehouse, run_roughly, odd_data
):
    import_history(warehouse, PURCHASE_HISTORY.read(spark, odd_data))
    updated_warehouse = run_roughly(purchases.apply_restatements, RESTATED_EVENTS)
    assert_matches_sql(
        updated_warehouse.facts.read(), queries.stream_facts_upsert, odd_data
    )
    null_key_sql = (
        "FROM restated_facts WHERE user_pseudo_id IS NULL OR ga_session_id IS NULL"
    )
    quarantined_df = (
        updated_warehouse.table(specs.UNKEYED_RESTATEMENTS).read().drop("report_month")
    )
    assert_same_rows(quarantined_df, sql_rows(odd_data, null_key_sql))


def test_late_purchases_are_aggregated_by_event_time_hour(run_roughly, odd_data):
    table = run_roughly(totals.keep_hourly_purchases, WEB_EVENTS).table(
        specs.HOURLY_PURCHASES
    )
    assert_matches_sql(
        table.read().drop("report_month"), queries.stream_hourly_purchases, odd_data
    )


def test_feed_monitor_counts_every_line_once(run_roughly, odd_data):
    health = totals.feed_health(run_roughly(totals.monitor_feed, FEED_LINES))
    assert_matches_sql(health, queries.stream_feed_monitor, odd_data)


def test_visits_are_independent_of_batch_boundaries(run_roughly, odd_data):
    result = visits.read_current_visits(run_roughly(visits.keep_visits, WEB_EVENTS))
    assert_matches_sql(result, queries.stream_inactivity_sessions, odd_data)


def test_abandoned_checkouts_are_independent_of_batch_boundaries(run_roughly, odd_data):
    result = checkouts.read_abandoned_checkouts(
        run_roughly(checkouts.watch_checkouts, WEB_EVENTS)
    )
    assert_matches_sql(result, queries.stream_abandoned_checkouts, odd_data)


def test_late_event_merges_visit_with_following_multi_day_visit(deliver):
    gap = 30 * MINUTE_MICROS
    scroll_events = [
        event(name="scroll", instant=n) for n in range(gap, 3 * DAY_MICROS + 1, gap)
    ]
    deliver(
        visits.keep_visits,
        event(instant=-2 * gap - 1),
        event(instant=-gap),
        *scroll_events,
    )
    assert_same_rows(
        visits.read_current_visits(deliver(visits.keep_visits, event(instant=0))),
        [
            ("ann", -2 * gap - 1, -2 * gap - 1, 1, 1),
            ("ann", -gap, 3 * DAY_MICROS, 146, 2),
        ],
    )


def test_late_purchase_after_midnight_completes_checkouts_in_preceding_hour(deliver):
    purchase_ts = DAY_MICROS + 10 * MINUTE_MICROS
    expired_ts = purchase_ts - HOUR_MICROS - 1
    in_window_ts = purchase_ts - HOUR_MICROS
    checkout_events = [
        event(name="begin_checkout", instant=n)
        for n in (expired_ts, in_window_ts, purchase_ts + 1)
    ]
    deliver(checkouts.watch_checkouts, *checkout_events)
    updated_warehouse = deliver(checkouts.watch_checkouts, event(instant=purchase_ts))

    def get_abandoned_timestamps(as_of):
        rows = checkouts.read_abandoned_checkouts(updated_warehouse, as_of).collect()
        return sorted(row.event_timestamp for row in rows)

    assert get_abandoned_timestamps(as_of=None) == [expired_ts, purchase_ts + 1]
    assert get_abandoned_timestamps(as_of=purchase_ts + HOUR_MICROS) == [expired_ts]


@pytest.mark.parametrize(
    "job, spec, copies",
    [
        (visits.keep_visits, specs.LIVE_VISITS, [-1, 1]),
        (checkouts.watch_checkouts, specs.UNSETTLED_CHECKOUTS, [-1]),
    ],
)
def test_late_event_appends_only_changed_rows(deliver, job, spec, copies):
    users = ["ann", "bob"]
    timestamps = [0, 5 * HOUR_MICROS, DAY_MICROS]
    rows = [
        event(name="begin_checkout", user=u, instant=n)
        for u in users
        for n in timestamps
    ]
    table_dir = local_path(deliver(job, *rows).table(spec).location)
    files_before = {file: file.read_bytes() for file in table_dir.glob("*/*.parquet")}
    updated_warehouse = deliver(job, event(instant=MINUTE_MICROS))

    assert all(file.read_bytes() == content for file, content in files_before.items())
    [new_file] = set(table_dir.glob("*/*.parquet")) - set(files_before)
    changes = pq.ParquetFile(new_file).read(["user_pseudo_id", "copies"])
    assert_same_rows(changes, [("ann", n) for n in copies])

    assert compact_all(updated_warehouse)[spec.name] == 1
    assert_same_rows(
        updated_warehouse.table(spec).read().select("copies"),
        [(1,)] * (6 + sum(copies)),
    )


def test_key_stays_unique_after_crash_before_partition_is_registered(
    warehouse, restart, tmp_path
):
    def run(target: Warehouse) -> None:
        stream_df = WEB_EVENTS.stream_path(target.spark, str(tmp_path / "inbox"))
        drain(purchases.drop_redeliveries(stream_df, target))

    write_table(WEB_EVENTS, [event()], tmp_path / "inbox" / "a.parquet")
    with stop_after_publishing(warehouse.table(specs.UNIQUE_PURCHASES), 1):
        run(warehouse)
    assert files_by_partition(warehouse.table(specs.UNIQUE_PURCHASES))
    write_table(WEB_EVENTS, [event()], tmp_path / "inbox" / "b.parquet")
    run(reopened := restart(warehouse))
    assert reopened.table(specs.UNIQUE_PURCHASES).read().count() == 1


def test_feed_monitor_writes_counts_only_for_new_files(spark, warehouse, tmp_path):
    (tmp_path / "feed").mkdir()
    for name in ("09.jsonl", "10.jsonl"):
        (tmp_path / "feed" / name).write_text(json.dumps(event()))
        drain(
            totals.monitor_feed(
                stream_line_files(spark, str(tmp_path / "feed")), warehouse
            )
        )
    files = local_path(warehouse.table(specs.FEED_HEALTH).location).glob("*/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [1, 1]
    assert not list(local_path(warehouse.root).glob("checkpoints/*/state"))


def test_running_totals_limit_state_partitions_without_changing_session_conf(
    spark, deliver
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
        root = local_path(deliver(totals.keep_monthly_report, event()).root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "400"
    assert len(list(root.glob("checkpoints/report/state/0/[0-9]*"))) == 8


def test_running_stream_discovers_new_shard_directories(spark, warehouse, tmp_path):
    root = str(tmp_path / "shards")
    write_shards(events(event()), root)
    writer = purchases.append_facts(WEB_EVENTS.stream_path(spark, root), warehouse)
    stream = start_continuous(writer, "100 milliseconds")
    try:
        stream.processAllAvailable()
        write_shards(events(event("20241031", shard_suffix="20241102")), root)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_same_rows(warehouse.facts.read(), [fact(), fact("20241031")])


def test_feed_monitor_reads_raw_jsonl_files(spark, warehouse, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "09.jsonl").write_text(f"{json.dumps(event(user=None))}\n\n")
    drain(
        totals.monitor_feed(stream_line_files(spark, str(tmp_path / "feed")), warehouse)
    )
    expected = [("09.jsonl", 2, 1, 1, 0, 1, 0, False)]
    assert_same_rows(totals.feed_health(warehouse), expected)
