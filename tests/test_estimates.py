"""Test that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_of, sql_rows
from tillbook.reports import estimates, queries


@pytest.fixture(params=["odd_data", "large_data"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_user_counts_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that groups and event counts match, and user counts are within 5% or 2 users."""
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        for estimate, count in zip(estimated_row[3:], exact_row[3:], strict=True):
            assert estimate == pytest.approx(count, rel=0.05, abs=2)
            assert (estimate == 0) == (count == 0)


def test_monthly_users(spark, tables):
    exact_sql = """
        SELECT report_month, medium, count(*), count(DISTINCT user_pseudo_id),
            count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase')
        FROM visitor_events WHERE day IS NOT NULL GROUP BY ALL
    """
    estimated = rows_of(queries.approx_monthly_users(spark, tables))
    assert_user_counts_close(estimated, sql_rows(tables, exact_sql))


def test_rolling_users(spark, tables):
    exact_sql = """
        SELECT own.day, own.medium, own.events,
            count(DISTINCT user_pseudo_id) FILTER (own.day - seen.day < 7),
            count(DISTINCT user_pseudo_id)
        FROM (SELECT day, medium, count(*) AS events FROM visitor_events GROUP BY ALL) AS own
        JOIN (SELECT DISTINCT day, medium, user_pseudo_id FROM visitor_events) AS seen
            ON seen.medium = own.medium AND own.day - seen.day BETWEEN 0 AND 27
        GROUP BY 1, 2, 3
    """
    estimated = rows_of(queries.approx_rolling_users(spark, tables))
    assert_user_counts_close(estimated, sql_rows(tables, exact_sql))


def test_value_quantile_rank_error_is_within_half_a_percent(spark, tables):
    sorted_values_sql = """
        SELECT medium, list(event_value_in_usd ORDER BY event_value_in_usd) FROM purchase_events
        WHERE event_value_in_usd IS NOT NULL GROUP BY ROLLUP (medium)
    """
    exact = dict(sql_rows(tables, sorted_values_sql))
    result = queries.approx_value_quantiles(spark, tables).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(values) for key, values in exact.items()
    }
    for medium, count, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(exact[medium], estimate) <= (probability + 0.005) * count
            assert (
                bisect_right(exact[medium], estimate) >= (probability - 0.005) * count
            )


def test_value_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    num_rows = 500_000
    events_df = spark.range(num_rows, numPartitions=16).select(
        F.lit("purchase").alias("event_name"),
        F.lit("20241101").alias("event_date"),
        F.struct(F.when(F.col("id") % 3 == 0, "cpc").alias("medium")).alias(
            "traffic_source"
        ),
        (F.col("id") / num_rows).alias("event_value_in_usd"),
    )
    result = estimates.estimate_value_quantiles(events_df).collect()
    assert sum(row.valued_purchases for row in result) == 2 * num_rows
    assert [row[2:] for row in result] == [
        pytest.approx((0.5, 0.9, 0.99), abs=0.002)
    ] * 3


def test_heavy_users(spark, tables):
    exact_sql = "SELECT user_pseudo_id, count(*) FROM web_events GROUP BY 1"
    counts = {
        user: count for user, count in sql_rows(tables, exact_sql) if user is not None
    }
    total = sum(counts.values())
    heavy_users = {
        row[0]: row for row in queries.approx_heavy_users(spark, tables).collect()
    }
    assert {user for user, count in counts.items() if count >= total / 1000} <= set(
        heavy_users
    )
    for user, estimate, total_events in heavy_users.values():
        assert total_events == total
        assert counts[user] >= total / 2000 >= abs(estimate - counts[user])


def test_finds_heavy_users_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user = F.when(row_id % 1000 < 3, -1 - row_id % 1000).when(row_id % 2500 == 7, -9)
    ids_df = spark.range(500_000, numPartitions=16)
    users_df = ids_df.select(
        user.otherwise(row_id).cast("string").alias("user_pseudo_id")
    )
    heavy_users = {
        row[0]: row[1] for row in estimates.find_heavy_users(users_df).collect()
    }
    assert heavy_users == pytest.approx(dict.fromkeys(["-1", "-2", "-3"], 500), abs=250)
