"""Test the version history of restated purchases and point-in-time fact queries."""

from datetime import datetime, timedelta, timezone

from tests.comparison import assert_same_rows
from tests.rows import fact, facts, restatement, restatements
from tests.storage import files_by_partition
from tillbook.operators import running
from tillbook.plans.versions import facts_as_of, read_versions, record_versions
from tillbook.warehouse.specs import FACT_VERSIONS


def on(day: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=day)


def make_restatement(restatement_id: int, day: int, **fields) -> dict:
    return restatement(restatement_id, value=float(restatement_id), **fields) | {
        "restated_at": on(day)
    }


def test_versions_are_ordered_by_id_regardless_of_arrival_order(warehouse):
    unchanged = [fact(session=None), fact(None), fact("20241102")]
    history = facts(fact(), fact(), *unchanged)
    null_key_rows = [
        make_restatement(7, 1, session=None),
        make_restatement(8, 2, session=None),
    ]
    record_versions(
        warehouse,
        history,
        restatements(make_restatement(9, 5), make_restatement(9, 5), *null_key_rows),
    )
    files_before = files_by_partition(warehouse.table(FACT_VERSIONS))
    record_versions(
        warehouse, history, restatements(make_restatement(3, 2), *null_key_rows)
    )

    expected = [
        *[(*fact(), 0, None, on(2))] * 2,
        (*fact(value=3.0), 1, on(2), on(5)),
        (*fact(value=9.0), 2, on(5), None),
        (*fact(value=7.0, session=None), 1, on(1), None),
        (*fact(value=8.0, session=None), 1, on(2), None),
        *((*row, 0, None, None) for row in unchanged),
    ]
    assert_same_rows(read_versions(warehouse), expected)
    assert (
        files_by_partition(warehouse.table(FACT_VERSIONS))["2024-11-02"]
        == files_before["2024-11-02"]
    )


def test_facts_as_of_returns_one_version_when_timestamp_and_id_order_differ(warehouse):
    ann_rows = [make_restatement(1, 2), make_restatement(2, 4)]
    bob_rows = [make_restatement(3, 4, user="bob"), make_restatement(4, 2, user="bob")]
    record_versions(
        warehouse, facts(fact(), fact(user="bob")), restatements(*ann_rows, *bob_rows)
    )
    one_hour_before = on(2).replace(tzinfo=timezone(timedelta(hours=1)))
    for as_of, ann_value, bob_value in [
        (one_hour_before, 10.0, 10.0),
        (on(2), 1.0, 4.0),
        (on(4), 2.0, 4.0),
    ]:
        expected = [fact(value=ann_value), fact(user="bob", value=bob_value)]
        assert_same_rows(facts_as_of(read_versions(warehouse), as_of), expected)


def test_hot_key_versions_are_numbered_across_slices(warehouse, monkeypatch):
    monkeypatch.setattr(running, "SLICE_ROWS", 4)
    record_versions(
        warehouse,
        facts(),
        restatements(*(make_restatement(n, n) for n in range(1, 31))),
    )
    end_times = [*map(on, range(2, 31)), None]
    expected = [
        (*fact(value=float(n)), n, on(n), end) for n, end in enumerate(end_times, 1)
    ]
    assert_same_rows(read_versions(warehouse), expected)
