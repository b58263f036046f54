"""Test model accuracy on holdout data and model output on cases with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, sql_rows
from tests.rows import event, events, fact, facts, make_df, touchpoint
from tillbook.functions.days import DAY_MICROS
from tillbook.models import (
    buyer_value,
    forecast,
    lift,
    propensity,
    queries,
    segments,
    suspects,
)
from tillbook.models.regression import fit_glm
from tillbook.sources.declarations import PURCHASE_HISTORY, WEB_EVENTS


def area_under_curve(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.fixture(params=[0, 9000], ids=["as stored", "with a day of copies"])
def history(request, spark, large_data) -> DataFrame:
    """Return purchase history, optionally with one purchase duplicated as if by a faulty load."""
    history_df = PURCHASE_HISTORY.read(spark, large_data)
    early_buyer = (
        history_df.where("event_date < '2024-03-01'")
        .agg(F.max("user_pseudo_id"))
        .first()[0]
    )
    return history_df.union(
        facts(*[fact("20240720", early_buyer, "email")] * request.param)
    )


def test_propensity_auc_exceeds_recent_activity_baseline(spark, large_data):
    ground_truth_sql = """
        SELECT user_pseudo_id, count(*) FILTER (report_month = '2024-12-01'),
            count(*) FILTER (report_month = '2025-01-01' AND event_name = 'purchase') > 0
        FROM visitor_events GROUP BY 1 HAVING min(day) < '2025-01-01'
    """
    users = sql_rows(large_data, ground_truth_sql)
    scored = queries.purchase_propensity(spark, large_data).toPandas()
    assert_same_rows(
        zip(scored.user_pseudo_id, scored.december_events), [u[:2] for u in users]
    )
    labels = scored.user_pseudo_id.isin(
        {user for user, _, purchased in users if purchased}
    )

    assert scored.score.between(0, 1).all()
    assert scored.score.mean() == pytest.approx(labels.mean(), rel=0.5)
    assert area_under_curve(scored.score, labels) > area_under_curve(
        scored.december_events, labels
    )


def test_predicted_top_buyers_spend_more_than_most_frequent_buyers(history, large_data):
    ground_truth_sql = """
        SELECT user_pseudo_id, coalesce(sum(event_value_in_usd), 0) FROM purchase_history
        WHERE event_date BETWEEN '2024-08-02' AND '2024-09-30' GROUP BY 1
    """
    buyers = buyer_value.predict_spend(history, date(2024, 8, 2)).toPandas()
    buyers["spent"] = buyers.user_pseudo_id.map(
        dict(sql_rows(large_data, ground_truth_sql))
    ).fillna(0)

    def sum_top_quintile_spend(column: str) -> float:
        ranked = buyers.sort_values([column, "user_pseudo_id"], ascending=[False, True])
        return ranked.spent.head(len(buyers) // 5).sum()

    assert (
        np.isfinite(buyers.predicted_value_usd).all()
        and buyers.predicted_value_usd.min() >= 0
    )
    assert sum_top_quintile_spend("predicted_value_usd") > sum_top_quintile_spend(
        "past_purchases"
    )
    top_spender = buyers.loc[buyers.spent.idxmax()]
    assert top_spender.predicted_value_usd == pytest.approx(top_spender.spent, rel=0.5)


@pytest.mark.parametrize(
    "cutoff", [date(2024, 6, 1), date(2024, 6, 16), date(2024, 7, 1)]
)
def test_predicted_spend_of_typical_buyers_is_close_to_actual(
    spark, large_data, cutoff
):
    history_df = PURCHASE_HISTORY.read(spark, large_data)
    holdout_df = history_df.where(
        F.col("event_date").between(cutoff, cutoff + timedelta(days=59))
    )
    spend_df = holdout_df.groupBy("user_pseudo_id").agg(
        F.sum("event_value_in_usd").alias("spent")
    )
    buyers_df = buyer_value.predict_spend(history_df, cutoff).join(
        spend_df, "user_pseudo_id", "left"
    )
    typical = buyers_df.toPandas().sort_values("past_purchases")[:-1]
    assert typical.predicted_value_usd.sum() == pytest.approx(
        typical.spent.sum(), rel=0.3
    )


@pytest.mark.parametrize("family", ["binomial", "poisson"])
def test_fit_glm_handles_empty_and_small_training_sets(spark, family):
    def fit_predict(*samples: tuple) -> list[float]:
        prediction = fit_glm(
            make_df("x INT, y INT", samples), {"x": F.col("x")}, F.col("y"), family
        )
        return [
            row[0]
            for row in make_df("x INT", [(0,), (1,)]).select(prediction).collect()
        ]

    assert fit_predict() == pytest.approx([0.5, 0.5], abs=0.01)
    assert 0 < max(fit_predict(*[(0, 0), (1, 0)] * 10)) < 0.1
    assert 0.9 < min(fit_predict(*[(0, 1), (1, 1)] * 10))
    low, high = fit_predict((0, 0), (0, 0), (1, 1), (1, 1))
    assert low < 0.4 and high > 0.8


def test_rows_on_or_after_cutoff_do_not_leak_into_predictions(spark, small_data):
    events_df = WEB_EVENTS.read(spark, small_data)
    cutoff = date(2025, 1, 1)
    assert_same_rows(
        propensity.score_purchase_propensity(events_df, cutoff),
        propensity.score_purchase_propensity(
            events_df.where("event_date < '20250101'"), cutoff
        ),
    )
    history_df = PURCHASE_HISTORY.read(spark, small_data)
    cutoff = date(2024, 8, 2)
    assert_same_rows(
        buyer_value.predict_spend(history_df, cutoff),
        buyer_value.predict_spend(
            history_df.where(F.col("event_date") < cutoff), cutoff
        ),
    )


def test_segments_are_compact_converged_and_ordered_by_spend(spark, large_data):
    buyers = queries.buyer_segments(spark, large_data).toPandas()
    features = [
        buyers.recency_days,
        np.log(buyers.purchases),
        np.log1p(buyers.value_usd),
    ]
    points = np.column_stack([(x - x.mean()) / x.std(ddof=0) for x in features])
    centroids = np.array(
        [points[buyers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert set(buyers.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.97
    assert ((points - centroids[buyers.segment]) ** 2).sum() <= (points**2).sum() / 2
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_buyers_share_one_segment(spark):
    df = facts(
        fact(user="ann"), fact(user="bob"), fact(user=None), fact(None, user="cy")
    )
    assert_same_rows(
        segments.segment_buyers(df), [(u, 0, 1, 10.0, 0) for u in ("ann", "bob")]
    )


def test_forecast_error_is_at_most_five_percent_above_baseline(history):
    daily = forecast.backtest(history).toPandas()
    errors = daily[["forecast_purchases", "baseline_purchases"]].sub(
        daily.actual_purchases, axis=0
    )
    assert daily.actual_purchases.sum() >= 500 and daily.forecast_purchases.min() >= 0
    assert (
        errors.forecast_purchases.abs().sum()
        <= 1.05 * errors.baseline_purchases.abs().sum()
    )


def test_forecast_includes_actual_counts_and_baseline(spark, small_data):
    ground_truth_sql = """
        WITH test AS (SELECT max(event_date) - 13 AS start FROM purchase_history)
        SELECT start + n::INTEGER AS day, coalesce(traffic_source_medium, '(not set)'),
            count(*) FILTER (event_date - start = n),
            count(*) FILTER (start - event_date BETWEEN 1 AND 28) / 28
        FROM purchase_history, test, range(14) AS offsets (n)
        GROUP BY 1, 2 HAVING bool_or(event_date < start)
    """
    result_df = queries.medium_purchase_forecast(spark, small_data).drop(
        "forecast_purchases"
    )
    assert_same_rows(result_df, sql_rows(small_data, ground_truth_sql))


def test_forecast_captures_weekly_seasonality_and_ignores_outlier():
    monday = date(2024, 9, 2)
    past_days = [monday - timedelta(days=lag) for lag in range(1, 85)]
    history = {day: 200 if day.weekday() > 4 else 100 for day in past_days} | {
        past_days[3]: 5000
    }
    week = [monday + timedelta(days=offset) for offset in range(7)]
    assert forecast.forecast_totals(history, week) == pytest.approx(
        [100] * 5 + [200] * 2, rel=0.02
    )


def test_lift_controls_for_audience_confounding(spark):
    # Desktop visits convert at 50% and mobile visits at 0%; only email adds incremental lift.
    groups = [
        ("cpc", "desktop", 40, 20),
        ("cpc", "mobile", 10, 0),
        ("organic", "desktop", 10, 5),
        ("organic", "mobile", 40, 0),
        ("email", "tablet", 50, 30),
        ("social", "tablet", 50, 5),
        ("poster", "kiosk", 5, 5),
    ]
    rows = []
    for medium, device, num_visits, num_buyers in groups:
        users = [f"{medium}-{device}-{i}" for i in range(num_visits)]
        rows += [
            touchpoint(medium, user=user, device={"category": device}) for user in users
        ]
        rows += [event(user=user) for user in users[:num_buyers]]
    result = {
        row.touch_medium: row
        for row in lift.incremental_purchases(events(*rows)).collect()
    }

    assert result["cpc"].purchases == 4 * result["organic"].purchases
    assert result["cpc"].incremental_purchases == pytest.approx(0)
    assert result["cpc"].incremental_low < 0 < result["cpc"].incremental_high
    assert result["email"].incremental_purchases == pytest.approx(25)
    assert result["email"].incremental_low > 0
    assert (
        result["poster"].visits == 5 and result["poster"].incremental_purchases is None
    )


def test_bots_and_shared_devices_are_flagged_with_reasons(spark):
    rows = [
        event(user=f"u{n}", instant=day * DAY_MICROS)
        for n in range(500)
        for day in range(3)
    ]
    rows += [event(user="robot", name="page_view", instant=n) for n in range(90)]
    rows += [
        event(user="shared", user_id=f"a{n}", instant=n * DAY_MICROS) for n in range(12)
    ]
    scores = suspects.score_suspect_users(events(*rows)).collect()

    flagged = {
        row[0]: (row.reasons, row.purchases) for row in scores if row.needs_review
    }
    assert flagged == {
        "robot": (["peak_events_per_minute"], 0),
        "shared": (["accounts"], 12),
    }
    assert len(scores) == 502
    assert all(row.suspect_score == 0 for row in scores if not row.needs_review)
