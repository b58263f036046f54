"""Test the events-to-facts and facts-to-report transformations on handwritten cases."""

from datetime import date

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import event, events, fact, facts, make_df, param
from tillbook.events.facts import item_lines, purchase_facts
from tillbook.functions.days import DAY_MICROS, day_in, parse_day, utc_day
from tillbook.functions.money import sum_to_cents
from tillbook.reports.monthly import monthly_report, report_sort_order
from tillbook.session import temporary_settings


def test_facts_require_exact_purchase_event_name_and_no_deletion_marker(spark):
    retained = [None, "", "(Data Deleted)", "data deleted"]
    rows = [
        event(medium=medium)
        for medium in [*retained, "(data deleted)", "cpc (data deleted) 2"]
    ]
    rows += [event(name=name) for name in ("Purchase", "purchase ", "refund", None)]
    assert_same_rows(
        purchase_facts(events(*rows)), [fact(medium=medium) for medium in retained]
    )


def test_facts_preserve_duplicates_nulls_and_negative_values(spark):
    events_df = events(
        event(), event(), event(user=None, value=-1.0), event(traffic_source=None)
    )
    expected = [fact(), fact(), fact(user=None, value=-1.0), fact(medium=None)]
    assert_same_rows(purchase_facts(events_df), expected)


def test_item_total_falls_back_to_line_count_only_if_all_quantities_are_null(spark):
    totals = {
        (2, 3): 5,
        (5, None): 5,
        (None, None): 2,
        (0, None): 0,
        (2, -3): -1,
        (): 0,
    }
    events_df = events(
        event(items=None), *(event(quantities=quantities) for quantities in totals)
    )
    expected = [fact(items=total) for total in (0, *totals.values())]
    assert_same_rows(purchase_facts(events_df), expected)
    assert item_lines(events_df).agg(F.sum("units")).first()[0] == sum(totals.values())


def test_session_id_requires_single_integer_param(spark):
    session = param("ga_session_id", 7)
    other = param("page_title", "Cart")
    invalid = [None, [], [other], [session, session], [param("ga_session_id", "7")]]
    invalid += [[param("GA_SESSION_ID", 7)], [param("ga_session_id", None)]]
    param_lists = [[other, param(None, 1), session], *invalid]
    result_df = purchase_facts(
        events(*(event(event_params=params) for params in param_lists))
    )
    assert_same_rows(result_df, [fact(session=7)] + [fact(session=None)] * len(invalid))


def test_parse_day_accepts_only_valid_dates_of_eight_ascii_digits(spark):
    valid = {"20240229": date(2024, 2, 29), "00010101": date.min, "99991231": date.max}
    invalid = [
        "20230229",
        "20241301",
        "20241100",
        "00000101",
        "2024111",
        "202411011",
        "2024111 ",
    ]
    invalid += [
        "2024-1-1",
        "+2024111",
        "2024111T",
        "20241101\n",
        "２０２４１１０１",
        "",
        None,
    ]
    df = make_df("text STRING", [(text,) for text in [*valid, *invalid]])
    expected = [*valid.items(), *((text, None) for text in invalid)]
    assert_same_rows(df.select("text", parse_day("text")), expected)


def test_utc_day_ignores_session_time_zone_and_floors_pre_epoch_timestamps(spark):
    timestamps_df = make_df("instant BIGINT", [(-1,), (0,), (DAY_MICROS - 1,)])
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        days = [
            row[0] for row in timestamps_df.select(utc_day(F.col("instant"))).collect()
        ]
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_day_in_can_match_null_dates(spark):
    facts_df = facts(fact("20241101"), fact("20241102"), fact(None))
    filtered_df = facts_df.filter(day_in("event_date", [date(2024, 11, 2), None]))
    assert_same_rows(filtered_df, [fact("20241102"), fact(None)])
    assert facts_df.filter(day_in("event_date", [])).isEmpty()


def test_half_cents_round_away_from_zero_despite_floating_point_error(spark):
    groups = [[1.005], [-1.005], [0.125], [0.7, 0.1, 0.005], [0.0049], [1e300], [None]]
    df = make_df(
        "n INT, amount DOUBLE",
        [(n, x) for n, group in enumerate(groups) for x in group],
    )
    rounded_df = df.groupBy("n").agg(sum_to_cents("amount")).orderBy("n")
    assert [row[1] for row in rounded_df.collect()] == [
        1.01,
        -1.01,
        0.13,
        0.81,
        0.0,
        1e300,
        None,
    ]


def test_report_groups_null_medium_with_not_set_and_keeps_others_distinct(spark):
    facts_df = facts(
        fact(medium=None, value=10.0, items=2),
        fact("20241130", medium="(not set)", value=5.5, items=1),
        fact(medium="cpc", value=None, items=None),
        fact(medium="cpc ", value=-1.0, items=0),
        fact("20241201", medium="cpc"),
        fact(None, medium="cpc"),
    )
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    assert monthly_report(facts_df).orderBy(*report_sort_order()).collect() == [
        (december, "cpc", 10.0, 2, 1, 2.0),
        (november, "(not set)", 15.5, 3, 2, 1.5),
        (november, "cpc ", -1.0, 0, 1, 0.0),
        (november, "cpc", None, None, 1, None),
        (None, "cpc", 10.0, 2, 1, 2.0),
    ]
