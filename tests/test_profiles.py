"""Test incremental, per-shard updates of visitor profiles."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import event, events, make_df
from tests.storage import files_by_partition, restarted, stop_after_publishing
from tillbook.functions.days import DAY_MICROS
from tillbook.plans.profiles import read_profiles, update_profiles
from tillbook.plans.upkeep import erase_users
from tillbook.warehouse.specs import PROFILED_SESSIONS, VISITOR_PROFILES

MARCH, JUNE = 70 * DAY_MICROS, 160 * DAY_MICROS

EARLY_EVENTS = [
    event(instant=5, value=0.004),
    event(user="bob", name="page_view", instant=MARCH, session=None),
    event(user=None),
    event(medium="x (data deleted)", instant=0),
]
LATE_EVENTS = [
    event("20241102", instant=2, medium=None, value=0.001),
    event("20241102", instant=2, medium="cpc", name="refund"),
    event("20241102", instant=JUNE, session=6, value=None, event_date="never"),
]
ANN_PROFILE = ("ann", 2, JUNE, "(not set)", 4, 2, 3, 0.01)
BOB_PROFILE = ("bob", MARCH, MARCH, "organic", 1, 0, 0, None)


def test_updates_count_shards_and_sessions_once_and_skip_unaffected_months(warehouse):
    assert update_profiles(warehouse, events(*EARLY_EVENTS)) == ["20241101"]
    files_before = files_by_partition(warehouse.table(VISITOR_PROFILES))
    assert update_profiles(warehouse, events(*EARLY_EVENTS, *LATE_EVENTS)) == [
        "20241102"
    ]
    assert update_profiles(warehouse, events(*LATE_EVENTS)) == []
    assert_same_rows(read_profiles(warehouse), [ANN_PROFILE, BOB_PROFILE])
    files_after = files_by_partition(warehouse.table(VISITOR_PROFILES))
    assert files_after["1970-03-01"] == files_before["1970-03-01"]


@pytest.mark.parametrize(
    "stopped", [PROFILED_SESSIONS, VISITOR_PROFILES], ids=lambda s: s.name
)
def test_retrying_interrupted_update_of_earlier_shard_is_idempotent(warehouse, stopped):
    update_profiles(warehouse, events(LATE_EVENTS[2]))
    earlier_shard_df = events(
        *(row | {"shard_suffix": "20241101"} for row in EARLY_EVENTS + LATE_EVENTS[:2])
    )
    with stop_after_publishing(warehouse.table(stopped), 1):
        update_profiles(warehouse, earlier_shard_df)
    warehouse = restarted(warehouse)
    update_profiles(warehouse, earlier_shard_df)
    assert_same_rows(read_profiles(warehouse), [ANN_PROFILE, BOB_PROFILE])


def test_erase_users_deletes_profiles_and_sessions(warehouse):
    update_profiles(warehouse, events(*EARLY_EVENTS))
    erase_users(warehouse, make_df("user_pseudo_id STRING", [("ann",)]))
    assert_same_rows(read_profiles(warehouse), [BOB_PROFILE])
    assert warehouse.table(PROFILED_SESSIONS).read().isEmpty()
