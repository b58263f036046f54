"""Report tests on small inputs, with hand-calculated results for ties and boundary cases."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import (
    event,
    events,
    fact,
    facts,
    param,
    restatement,
    restatements,
    touchpoint,
)
from tillbook.functions.days import DAY_MICROS
from tillbook.journeys import attribution, engagement, experiments, visits
from tillbook.quality import blockers, reconcile
from tillbook.reports import items, revenue

pytestmark = pytest.mark.usefixtures("spark")

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
WINDOW_MICROS = 30 * DAY_MICROS
DELETED = "(data deleted)"


def order_event(transaction_id: str | None, day: str = "20241101", **fields) -> dict:
    return event(day, ecommerce={"transaction_id": transaction_id}, **fields)


def test_lookback_window_recovers_late_purchases_with_inclusive_boundary():
    late = {
        "20241130": 1.0,
        "20241127": 2.0,
        "20241102": 4.0,
        "20241101": 8.0,
        "20241201": 16.0,
    }
    rows = [
        event(day, value=value, shard_suffix="20241201") for day, value in late.items()
    ]
    coverage = reconcile.compute_lookback_coverage(events(event("20241130"), *rows))
    expected = [(days, 1, 1.0, 3, 14.0) for days in range(3)]
    expected += [(days, 2, 3.0, 2, 12.0) for days in range(3, 28)]
    assert_same_rows(coverage, [*expected, (28, 3, 7.0, 1, 8.0)])


def test_duplicate_order_overstates_revenue_in_the_month_it_is_resent():
    df = events(
        order_event("A", value=10.0),
        order_event("A", value=10.0),
        order_event("A", "20241201", value=12.0, instant=2, medium="cpc"),
        *[order_event(None, value=1.0), order_event("(not set)", value=None)] * 2,
    )
    assert_same_rows(
        revenue.measure_double_counting(df),
        [
            (NOVEMBER, "organic", 6, 5, 22.0, 12.0, 10.0),
            (DECEMBER, "cpc", 1, 0, 12.0, 0.0, 12.0),
        ],
    )


def test_refunds_are_attributed_to_the_first_purchase_of_their_order():
    df = events(
        order_event("A", value=10.0, medium="email"),
        order_event("A", value=20.005, medium="cpc"),
        *[order_event("A", "20241215", name="refund", value=3.0, instant=9)] * 2,
        order_event("A", name="refund", value=None),
        order_event("unknown", name="refund", value=99.0),
        order_event("(not set)", value=1.0, medium=None),
        order_event("(not set)", name="refund", value=99.0),
    )
    assert_same_rows(
        revenue.compute_net_value(df),
        [
            (NOVEMBER, "cpc", 20.01, 6.0, 14.01, 3),
            (NOVEMBER, "email", 10.0, 0.0, 10.0, 0),
            (NOVEMBER, "(not set)", 1.0, 0.0, 1.0, 0),
        ],
    )


def test_item_funnel_counts_each_item_once_per_event():
    def item_event(name: str, *item_ids: str | None, **fields) -> dict:
        return event(
            name=name, items=[{"item_id": item_id} for item_id in item_ids], **fields
        )

    df = events(
        item_event("view_item", "hat", "hat", None),
        item_event("view_item", "hat"),
        item_event("view_item", "hat", medium=DELETED),
        item_event("view_item_list", "hat"),
        item_event("add_to_cart", "hat"),
        item_event("purchase", "hat", "cap"),
        item_event("refund", "cap", "tie"),
    )
    assert_same_rows(
        items.build_item_funnel(df),
        [
            ("hat", 2, 1, 0, 1, 0, 0.5, 0.0),
            ("cap", 0, 0, 0, 1, 1, None, 1.0),
            ("tie", 0, 0, 0, 0, 1, None, None),
        ],
    )


def test_engagement_of_session_spanning_two_months_is_computed_per_month():
    def page_view(day: str, engaged: str | int, engagement_ms: int, **fields) -> dict:
        params = {"session_engaged": engaged, "engagement_time_msec": engagement_ms}
        return event(day, "page_view", params=params, **fields)

    df = events(
        page_view("20241130", "0", 500),
        page_view("20241130", "1", 2500),
        page_view("20241201", 0, 1000),
        page_view("20241201", 1, 0, user="bob"),
        event("20241130", "scroll", session=6),
        page_view("20241130", 1, 9000, session=None),
    )
    assert_same_rows(
        engagement.monthly_engagement(df),
        [
            (NOVEMBER, "organic", 2, 1, 0.5, 1.5, 1.0),
            (DECEMBER, "organic", 2, 1, 0.5, 0.5, 1.0),
        ],
    )


def test_retention_weeks_start_on_monday_and_medium_ties_break_alphabetically():
    sunday, monday = "20241103", "20241104"
    df = events(
        *(
            event(day, medium=medium)
            for day in (sunday, monday)
            for medium in ("email", "cpc")
        ),
        event("20241028", user="bob", medium="cpc"),
        event("20241117", user="bob"),
        event(monday, user="cy", medium=None),
    )
    first_week = date(2024, 10, 28)
    assert_same_rows(
        engagement.weekly_retention(df),
        [
            (first_week, "cpc", 0, 2, 2, 1.0),
            (first_week, "cpc", 1, 1, 2, 0.5),
            (first_week, "cpc", 2, 1, 2, 0.5),
            (date(2024, 11, 4), "(not set)", 0, 1, 1, 1.0),
        ],
    )


def test_single_page_session_without_purchase_is_a_bounce():
    def page_view(session: int, url: str, timestamp: int = 1) -> dict:
        params = {"page_location": url}
        return event(
            name="page_view", session=session, instant=timestamp, params=params
        )

    df = events(
        page_view(1, "/a?from=x"),
        *(page_view(2, "/a#top"), event(session=2, value=2.5)),
        *(page_view(3, "/b"), page_view(3, "/a")),
        *(page_view(4, "/b"), page_view(4, "/a", timestamp=2)),
        event(name="scroll", session=5),
    )
    assert_same_rows(
        engagement.landing_pages(visits.sessions(df)),
        [
            ("/a", 3, 1, 1, 1 / 3, 2.5),
            ("/b", 1, 0, 0, 0.0, None),
            ("(not set)", 1, 1, 0, 0.0, None),
        ],
    )


def test_search_converts_on_same_session_purchase_at_or_after_search_time():
    def search(term: str | None, timestamp: int, **fields) -> dict:
        params = {"search_term": term}
        return event(
            name="view_search_results", instant=timestamp, params=params, **fields
        )

    df = events(
        *(search("hat", 5), search("hat", 9), search("Hat", 6), event(instant=5)),
        *(search("hat", 1, session=6), search(None, 1, user="bob")),
    )
    assert_same_rows(
        engagement.search_terms(df),
        [("hat", 3, 2, 1, 0.5), ("Hat", 1, 1, 0, 0.0), ("(not set)", 1, 1, 0, 0.0)],
    )


def test_variant_conversion_counts_distinct_users_and_separates_multi_variant_users():
    def checkout(user: str, variant: str | None) -> dict:
        return event(
            name="begin_checkout", user=user, instant=5, params={"variant": variant}
        )

    df = events(
        *(checkout("ann", "A"), checkout("ann", "A"), event(user="ann", instant=5)),
        *(checkout("bob", "A"), checkout("bob", None), event(user="bob", instant=4)),
        *(checkout("cy", "A"), checkout("cy", "B"), event(user="di")),
    )
    result = experiments.variant_conversion(df, "variant").collect()
    assert_same_rows(
        [(*row[:4], round(row.rate_low, 4), round(row.rate_high, 4)) for row in result],
        [("A", 2, 1, 0.5, 0.0945, 0.9055), (None, 1, 0, 0.0, 0.0, 0.7935)],
    )


def test_funnel_steps_may_be_simultaneous_but_not_out_of_order():
    steps = ("view_item", "add_to_cart", "begin_checkout", "purchase")
    session_timestamps = [
        (1, 1, 1, 1),
        (1, 2, 4, 3),
        (1, 3, 2, 4),
        (2, 1, 3, 4),
        (None, 1, 2, 3),
    ]
    rows = [
        event(name=step, session=session, instant=timestamp)
        for session, timestamps in enumerate(session_timestamps)
        for step, timestamp in zip(steps, timestamps)
        if timestamp
    ]
    assert_same_rows(visits.funnel(events(*rows)), [("organic", 5, 4, 3, 2, 1)])


def test_last_click_uses_inclusive_30_day_window_and_ignores_direct_traffic():
    df = events(
        *(
            touchpoint("email", instant=0),
            touchpoint("cpc", instant=0),
            touchpoint("(none)", instant=5),
        ),
        *(
            event(instant=ts, value=v)
            for ts, v in [(-1, 1.0), (0, 2.0), (WINDOW_MICROS, 4.0)]
        ),
        event(instant=WINDOW_MICROS + 1, value=8.0),
        *(touchpoint("email", user=None), event(user=None, value=16.0)),
    )
    assert_same_rows(
        attribution.attribute_last_click(df),
        [
            (NOVEMBER, "organic", "cpc", 2, 6.0),
            (NOVEMBER, "organic", "(none)", 3, 25.0),
        ],
    )


def test_linear_attribution_splits_credit_across_touchpoints_in_inclusive_window():
    df = events(
        *(
            touchpoint("social", instant=-1),
            touchpoint("cpc", instant=0),
            touchpoint("cpc", instant=0),
        ),
        *(
            touchpoint("email", instant=WINDOW_MICROS),
            touchpoint("display", instant=WINDOW_MICROS + 1),
        ),
        event(instant=WINDOW_MICROS, value=9.0),
        event("20241201", instant=2 * WINDOW_MICROS, value=None),
        event(user="bob", value=5.0),
    )
    assert_same_rows(
        attribution.attribute_linear(df),
        [
            (NOVEMBER, "cpc", 2 / 3, 6.0),
            (NOVEMBER, "email", 1 / 3, 3.0),
            (NOVEMBER, "(none)", 1.0, 5.0),
            (DECEMBER, "email", 0.5, 0.0),
            (DECEMBER, "display", 0.5, 0.0),
        ],
    )


@pytest.mark.parametrize("huge", [1e13, 1e18, 1e300])
def test_huge_purchase_causes_no_precision_loss_for_other_mediums(huge):
    df = events(
        *(touchpoint("cpc", instant=1), event(instant=2, value=huge)),
        *(touchpoint("email", instant=3), event(instant=4, value=10.01)),
    )
    expected = [(NOVEMBER, "cpc", 1.5, huge + 5.005), (NOVEMBER, "email", 0.5, 5.005)]
    assert_same_rows(attribution.attribute_linear(df), expected)


def test_duplicate_source_keys_block_strict_merge_only_when_matching_a_target_row():
    duplicate_session_params = [param("ga_session_id", 5)] * 2
    batch = restatements(
        *(restatement(1), restatement(2, value=1.0)),
        *[
            restatement(3, user="bob"),
            restatement(4, user="new"),
            restatement(5, user=None),
        ]
        * 2,
        *(restatement(6, user="cy"), restatement(7, user="cy", medium=DELETED)),
        restatement(8, "20241131", event_params=duplicate_session_params),
        restatement(9, "20241131", name="refund"),
    )
    target = facts(*(fact(user=user) for user in ("ann", "ann", "bob", "cy", None)))
    assert_same_rows(
        blockers.find_merge_blockers(target, batch),
        [
            (1, "ambiguous_match", 1),
            (2, "ambiguous_match", 1),
            (3, "ambiguous_match", 2),
            (8, "invalid_day", 1),
            (8, "repeated_session", 1),
        ],
    )
