"""Test loads that reject or quarantine facts with a missing date or user."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import event, events, fact, facts, restatement, restatements
from tests.storage import files_by_partition, stop_after_publishing
from tillbook.plans import loads
from tillbook.plans.audit import LoadOptions, LoadRejectedError
from tillbook.warehouse.specs import FACTS, INCOMPLETE_FACTS

REFUSING = LoadOptions(incomplete="refuse")
SETTING_ASIDE = LoadOptions(incomplete="set-aside")


def set_aside(warehouse):
    return (
        warehouse.table(INCOMPLETE_FACTS)
        .read()
        .select(*FACTS.columns, "missing_columns")
    )


def test_history_import_rejects_batch_or_quarantines_incomplete_rows(warehouse):
    valid_rows = [fact(user=""), fact(value=-1.0)]
    history = facts(*valid_rows, fact(None), fact(None, None), fact("20250101", None))
    with pytest.raises(LoadRejectedError) as exc_info:
        loads.import_history(warehouse, history, options=REFUSING)
    assert exc_info.value.issues == {"missing_date": 2, "missing_user": 2}
    assert not warehouse.facts.days() and set_aside(warehouse).isEmpty()

    loads.import_history(warehouse, history, options=SETTING_ASIDE)
    assert_same_rows(warehouse.facts.read(), valid_rows)
    assert loads.get_high_water_mark(warehouse) == date(2024, 11, 1)
    expected = [
        (*fact(None), ["event_date"]),
        (*fact(None, None), ["event_date", "user_pseudo_id"]),
        (*fact("20250101", None), ["user_pseudo_id"]),
    ]
    assert_same_rows(set_aside(warehouse), expected)


def test_rejected_batch_leaves_files_and_high_water_mark_unchanged(warehouse):
    loads.import_history(warehouse, facts(fact()))
    files_before = files_by_partition(warehouse.facts)
    source = events(event("20241102"), event("20241103", user=None))
    for load in (loads.load_incremental, loads.load_full, loads.add_purchases):
        with pytest.raises(LoadRejectedError):
            load(warehouse, source, REFUSING)
    assert files_by_partition(warehouse.facts) == files_before
    assert loads.get_high_water_mark(warehouse) == date(2024, 11, 1)


def test_invalid_date_in_old_shard_is_not_reported_as_missing_user(warehouse):
    loads.import_history(warehouse, facts(fact()))
    source = events(event("20241102"), event("20241000"))
    result = loads.load_incremental(warehouse, source, REFUSING)
    assert (result.facts, result.issues) == (1, {"invalid_day": 1})


def test_full_load_clears_partition_with_only_incomplete_facts(warehouse):
    loads.import_history(warehouse, facts(fact("20241102")))
    loads.load_full(
        warehouse, events(event(), event("20241102", user=None)), SETTING_ASIDE
    )
    assert_same_rows(warehouse.facts.read(), [fact()])


def test_upsert_quarantines_incomplete_facts(warehouse):
    loads.import_history(warehouse, facts(fact(), fact("20241102")))
    batch = restatements(
        restatement(1, value=1.0), restatement(2, "20241102", user=None)
    )
    loads.upsert(warehouse, batch, SETTING_ASIDE)
    assert_same_rows(warehouse.facts.read(), [fact(value=1.0), fact("20241102")])
    assert set_aside(warehouse).count() == 1


def test_retried_batch_quarantines_rows_once(warehouse, restart):
    batch = events(event(), event(user=None))
    with stop_after_publishing(warehouse.table(INCOMPLETE_FACTS), 1):
        loads.add_purchases(warehouse, batch, SETTING_ASIDE, "monday")
    warehouse = restart(warehouse)
    loads.add_purchases(warehouse, batch, SETTING_ASIDE, "monday")
    assert_same_rows(warehouse.facts.read(), [fact()])
    assert set_aside(warehouse).count() == 1


def test_unknown_incomplete_option_is_rejected():
    with pytest.raises(ValueError, match="incomplete must be"):
        LoadOptions(incomplete="drop")
