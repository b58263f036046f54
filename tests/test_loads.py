"""Test how each load mode updates the facts table."""

import json
from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    event,
    events,
    fact,
    facts,
    lines,
    param,
    restatement,
    restatements,
)
from tests.storage import files_by_partition, stop_after_publishing
from tillbook.plans import loads
from tillbook.plans.audit import LoadOptions, LoadRejectedError
from tillbook.quality.reconcile import detect_source_drift
from tillbook.warehouse import specs
from tillbook.warehouse.dated import UnfinishedChangeError

STRICT = LoadOptions(strict=True)
DUPLICATE_SESSION_PARAMS = [param("ga_session_id", 5)] * 2
HISTORY = [
    fact("20241101", user="old"),
    fact("20241104", user="old"),
    fact("20241105", user="old"),
]


@pytest.fixture
def loaded(warehouse):
    loads.import_history(warehouse, facts(*HISTORY))
    return warehouse


def purchases_on(*days):
    return events(*map(event, days))


def test_import_history_requires_replace_to_overwrite_facts(loaded):
    with pytest.raises(ValueError, match="already holds"):
        loads.import_history(loaded, facts(fact()))
    loads.import_history(loaded, facts(fact()), replace=True)
    assert_same_rows(loaded.facts.read(), [fact()])


def test_interrupted_import_fails_reads_until_next_job_completes_it(loaded, restart):
    history = [fact("20240101"), fact("20240102"), fact("20240103")]
    with stop_after_publishing(loaded.facts, 1):
        loads.import_history(loaded, facts(*history), replace=True)
    reopened = restart(loaded)
    with pytest.raises(UnfinishedChangeError):
        loads.get_high_water_mark(reopened)
    loads.load_incremental(reopened, purchases_on("20240104"))
    assert_same_rows(reopened.facts.read(), [*history, fact("20240104")])


def test_first_incremental_load_includes_all_dates_after_epoch(warehouse):
    loads.load_incremental(warehouse, purchases_on("19700101", "19700102", "20241101"))
    assert_same_rows(warehouse.facts.read(), [fact("19700102"), fact("20241101")])


def test_incremental_load_appends_only_newer_dates_and_is_idempotent(loaded):
    files_before = files_by_partition(loaded.facts)
    early, unsharded = (
        event("20241107", shard_suffix=suffix) for suffix in ("20241105", None)
    )
    source_df = events(
        event("20241102"), event("20241105"), event("20241106"), early, unsharded
    )

    assert loads.load_incremental(loaded, source_df).facts == 3
    assert loads.load_incremental(loaded, source_df).facts == 0
    appended = [fact("20241106"), fact("20241107"), fact("20241107")]
    assert_same_rows(loaded.facts.read(), HISTORY + appended)
    assert files_before.items() <= files_by_partition(loaded.facts).items()


def test_partial_load_does_not_advance_high_water_mark_past_missing_dates(
    loaded, restart
):
    source_df = purchases_on("20241106", "20241107")
    with stop_after_publishing(loaded.facts, 1):
        loads.load_incremental(loaded, source_df)
    reopened = restart(loaded)
    loads.load_incremental(reopened, source_df)
    assert_same_rows(
        reopened.facts.read(), [*HISTORY, fact("20241106"), fact("20241107")]
    )


def test_full_load_drops_partitions_missing_from_source(loaded):
    loads.load_full(loaded, purchases_on("20241101", "20241102"))
    assert_same_rows(loaded.facts.read(), [fact("20241101"), fact("20241102")])
    loads.load_full(loaded, events())
    assert loaded.facts.read().isEmpty()
    assert loads.get_high_water_mark(loaded) == loads.INITIAL_HIGH_WATER_MARK


def test_deletion_marker_is_configurable_and_matched_literally(warehouse):
    source_df = events(
        *(event(medium=medium) for medium in ("a_%b", "axyb", "(data deleted)"))
    )
    loads.load_full(warehouse, source_df, LoadOptions(marker="_%"))
    assert_same_rows(
        warehouse.facts.read(), [fact(medium="axyb"), fact(medium="(data deleted)")]
    )


def test_lookback_reloads_only_dates_in_window(loaded):
    source_df = purchases_on("20241101", "20241102", "20241105", "20241106")
    loads.load_lookback(loaded, source_df, days=3)
    expected = [HISTORY[0], fact("20241102"), fact("20241105"), fact("20241106")]
    assert_same_rows(loaded.facts.read(), expected)
    loads.load_lookback(loaded, source_df, days=3)
    assert_same_rows(loaded.facts.read(), expected)


def test_backfill_overwrites_date_range_from_any_shard(loaded):
    files_before = files_by_partition(loaded.facts)
    source_df = events(event("20241101"), event("20241102", shard_suffix="20241120"))
    result = loads.backfill(loaded, source_df, date(2024, 11, 2), date(2024, 11, 4))

    assert result.days == {date(2024, 11, 2), date(2024, 11, 4)}
    assert_same_rows(loaded.facts.read(), [HISTORY[0], fact("20241102"), HISTORY[2]])
    files_after = files_by_partition(loaded.facts)
    assert all(
        files_after[day] == files_before[day] for day in ("2024-11-01", "2024-11-05")
    )


def test_invalid_parameters_are_rejected(warehouse):
    with pytest.raises(ValueError, match="after its end"):
        loads.backfill(warehouse, events(), date(2024, 11, 2), date(2024, 11, 1))
    with pytest.raises(ValueError, match="negative"):
        loads.load_lookback(warehouse, events(), days=-1)
    with pytest.raises(ValueError, match="empty marker"):
        LoadOptions(marker="")


def test_lenient_load_reports_issues_and_continues(warehouse):
    source_df = events(
        event(), event("20241131"), event(event_params=DUPLICATE_SESSION_PARAMS)
    )
    result = loads.load_full(warehouse, source_df)

    assert result.issues == {"invalid_day": 1, "repeated_session": 1}
    assert_same_rows(warehouse.facts.read(), [fact(), fact(session=None)])
    assert_same_rows(
        warehouse.table(specs.LOAD_ISSUES).read().drop("found_at"),
        [("invalid_day", "20241131", 1), ("repeated_session", "20241101", 1)],
    )


@pytest.mark.parametrize("load", [loads.load_full, loads.load_incremental])
def test_strict_load_rejects_entire_batch(loaded, load):
    files_before = files_by_partition(loaded.facts)
    invalid_rows = [
        event("", shard_suffix="20241106"),
        event("20241106", event_params=DUPLICATE_SESSION_PARAMS),
    ]
    with pytest.raises(LoadRejectedError) as exc_info:
        load(loaded, events(event("20241106"), *invalid_rows), STRICT)
    assert exc_info.value.issues == {"invalid_day": 1, "repeated_session": 1}
    assert files_by_partition(loaded.facts) == files_before


@pytest.mark.parametrize("invalid", ["20241131", "2024", None])
def test_invalid_date_is_reported_even_if_shard_is_not_past_high_water_mark(
    loaded, invalid
):
    source_df = events(
        *(event(day, shard_suffix="20241105") for day in (invalid, "20241106"))
    )
    with pytest.raises(LoadRejectedError):
        loads.load_incremental(loaded, source_df, STRICT)
    result = loads.load_incremental(loaded, source_df)
    assert (result.facts, result.issues) == (1, {"invalid_day": 1})
    issues_df = loaded.table(specs.LOAD_ISSUES).read().drop("found_at")
    assert_same_rows(issues_df, [("invalid_day", invalid, 1)] * 2)


def test_load_with_null_user_is_rejected_only_when_configured(warehouse):
    source_df = events(event(), event(user=None))
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.load_full(warehouse, source_df, LoadOptions(incomplete="refuse"))
    assert (
        exc_info.value.issues == {"missing_user": 1}
        and warehouse.facts.read().isEmpty()
    )
    assert loads.load_full(warehouse, source_df, STRICT).facts == 2


def test_upsert_updates_all_matched_duplicates_and_inserts_unmatched_rows(warehouse):
    existing = [fact(), fact(), fact(session=None), fact(user="bob"), fact("20241102")]
    loads.import_history(warehouse, facts(*existing))
    files_before = files_by_partition(warehouse.facts)
    batch_df = restatements(
        restatement(9, medium=None, value=None, quantities=[7]),
        restatement(1, value=1.0),
        restatement(2, session=None),
        restatement(3, "20241103"),
        restatement(3, "20241103"),
    )
    assert loads.upsert(warehouse, batch_df, batch_id="corrections").issues == {
        "ambiguous_match": 2
    }
    assert loads.upsert(warehouse, batch_df, batch_id="corrections").facts == 0

    updated = [fact(medium=None, value=None, items=7)] * 2
    inserted = [fact(session=None), fact("20241103"), fact("20241103")]
    assert_same_rows(warehouse.facts.read(), updated + existing[2:] + inserted)
    assert (
        files_by_partition(warehouse.facts)["2024-11-02"] == files_before["2024-11-02"]
    )


def test_strict_upsert_rejects_multiple_updates_to_same_target_row(loaded):
    update = restatement(1, user="old", value=1.0)
    insert = restatement(2)
    with pytest.raises(LoadRejectedError):
        loads.upsert(loaded, restatements(update, update, insert), STRICT)
    assert_same_rows(loaded.facts.read(), HISTORY)
    assert not loads.upsert(loaded, restatements(update, insert, insert), STRICT).issues


def test_retrying_interrupted_upsert_is_idempotent(loaded, restart):
    update = restatement(1, user="old", value=1.0)
    null_key_row = restatement(2, "20241104", user=None)
    batch_df = restatements(update, null_key_row)
    with stop_after_publishing(loaded.facts, 1):
        loads.upsert(loaded, batch_df, batch_id="corrections")
    reopened = restart(loaded)
    loads.upsert(reopened, batch_df, batch_id="corrections")
    expected = [fact(user="old", value=1.0), *HISTORY[1:], fact("20241104", user=None)]
    assert_same_rows(reopened.facts.read(), expected)


def test_feed_ingest_appends_late_purchases_and_quarantines_malformed_lines(loaded):
    # The second line is deliberately truncated.
    feed_df = lines(
        json.dumps(event()), '{"event_name": "purch', json.dumps(event(name="refund"))
    )
    for _ in range(2):
        loads.ingest_feed(loaded, feed_df, batch_id="09:00")
    assert_same_rows(loaded.facts.read(), [*HISTORY, fact()])
    assert_same_rows(
        loaded.table(specs.UNREADABLE_LINES).read(),
        [("a.jsonl", 1, "not_json", '{"event_name": "purch', "09:00")],
    )


def test_drift_detection_distinguishes_matching_and_mismatched_partitions(spark):
    swapped = event("20241102", session=None, instant=5)
    source_df = events(event(), event(), swapped, event("20241103"))
    target_df = facts(
        fact(), fact(), fact("20241102", session=5, instant=None), fact(None)
    )
    assert_same_rows(
        detect_source_drift(source_df, target_df),
        [
            (date(2024, 11, 1), 2, 2, "matches"),
            (date(2024, 11, 2), 1, 1, "differs"),
            (date(2024, 11, 3), 1, 0, "not_loaded"),
            (None, 0, 1, "not_in_source"),
        ],
    )


def test_backfilling_drifted_partitions_preserves_imported_history(loaded):
    late_historical_event = event("20241105", shard_suffix="20241106")
    initial_rows = [late_historical_event, event("20241106"), event("20241107")]
    loads.load_incremental(loaded, events(*initial_rows))
    source_df = events(
        *initial_rows, event("20241106", user="late", shard_suffix="20241108")
    )

    def get_drift_statuses() -> dict[int, str]:
        drift_rows = detect_source_drift(source_df, loaded.facts.read()).collect()
        return {row.event_date.day: row.status for row in drift_rows}

    statuses = get_drift_statuses()
    assert statuses == {
        1: "expired",
        4: "expired",
        5: "expired",
        6: "differs",
        7: "matches",
    }
    for day in (
        date(2024, 11, day) for day, status in statuses.items() if status == "differs"
    ):
        loads.backfill(loaded, source_df, day, day)
    assert get_drift_statuses() == statuses | {6: "matches"}
    assert_same_rows(loaded.facts.read().filter("user_pseudo_id = 'old'"), HISTORY)
