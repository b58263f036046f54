"""Test removal effects against a reference that solves the Markov chain once per medium."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_rows, sql_rows
from tests.rows import event, events, touchpoint
from tillbook.journeys.markov import removal_effects
from tillbook.sources.declarations import WEB_EVENTS

START, BUY, LOST = range(3)


def brute_force_removal_effects(data_dir: str) -> list[tuple]:
    touchpoints = defaultdict(list)
    purchases = defaultdict(list)
    events_sql = (
        "SELECT user_pseudo_id, event_timestamp, event_name, touch FROM visitor_events"
    )
    for user, timestamp, name, medium in sql_rows(data_dir, events_sql):
        if medium is not None:
            touchpoints[user].append((timestamp, medium))
        if name == "purchase":
            purchases[user].append(timestamp)
    transitions, visits = Counter(), Counter()
    for user, user_touchpoints in touchpoints.items():
        cutoff = min(purchases[user], default=float("inf"))
        path = [
            medium
            for timestamp, medium in sorted(user_touchpoints)
            if timestamp <= cutoff
        ]
        if path:
            transitions.update(
                pairwise([START, *path, BUY if purchases[user] else LOST])
            )
            visits.update([START, *path])

    def conversion_prob(removed: str | None) -> float:
        states = [state for state in visits if state != removed]
        transition_matrix = np.array(
            [[transitions[a, b] / visits[a] for b in states] for a in states]
        )
        buy_probs = np.array(
            [transitions[state, BUY] / visits[state] for state in states]
        )
        return float(
            np.linalg.solve(np.eye(len(states)) - transition_matrix, buy_probs)[
                states.index(START)
            ]
        )

    mediums = [state for state in visits if state != START]
    return [
        (name, visits[name], conversion_prob(None), conversion_prob(name))
        for name in mediums
    ]


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_removal_effects_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        removal_effects(WEB_EVENTS.read(spark, data_dir)),
        brute_force_removal_effects(data_dir),
    )


@pytest.mark.parametrize("tile_states", [2, 5])
def test_removal_effects_are_independent_of_tile_size(spark, small_data, tile_states):
    result_df = removal_effects(WEB_EVENTS.read(spark, small_data), tile_states)
    assert_same_rows(result_df, brute_force_removal_effects(small_data))


def test_many_well_mixed_mediums_match_a_direct_solve(spark):
    num_mediums, rng = 1500, np.random.default_rng(1)
    paths = rng.permutation(np.arange(12_000) % num_mediums).reshape(-1, 6)
    rows, transitions = [], np.zeros((num_mediums, num_mediums))
    for user, path in enumerate(paths):
        rows += [
            touchpoint(str(medium), user=str(user), instant=n)
            for n, medium in enumerate(path)
        ]
        rows += [event(user=str(user), instant=9)] * (user % 3 == 0)
        np.add.at(transitions, (path[:-1], path[1:]), 1)
    medium_arrays = paths.ravel(), paths[:, 0], paths[::3, -1]
    visits, starts, conversions = (
        np.bincount(ids, minlength=num_mediums) for ids in medium_arrays
    )
    effects = {int(row[0]): row[3] for row in removal_effects(events(*rows)).collect()}

    assert len(effects) == num_mediums
    for removed in range(0, num_mediums, 97):
        mask = np.arange(num_mediums) != removed
        system = (
            np.eye(num_mediums - 1) - (transitions / visits[:, None])[mask][:, mask]
        )
        probs = np.linalg.solve(system, (conversions / visits)[mask])
        assert effects[removed] == pytest.approx(
            starts[mask] @ probs / len(paths), rel=1e-10
        )


def test_scales_to_thousands_of_rare_mediums_around_one_hub(spark):
    num_users = 20_000
    rows = []
    for i in range(num_users):
        path = enumerate(["cpc", f"rare{i}", "cpc"])
        rows += [
            touchpoint(medium, user=str(i), instant=timestamp)
            for timestamp, medium in path
        ]
        rows.append(event(user=str(i), instant=9))
    effects_df = removal_effects(events(*rows))
    # Hub transition probabilities: 1/2 to conversion, 1/(2 * num_users) to each rare medium.
    expected = [
        (f"rare{i}", 1, 1.0, num_users / (num_users + 1)) for i in range(num_users)
    ]
    assert_same_rows(effects_df, [("cpc", 2 * num_users, 1.0, 0.0), *expected])


def test_path_ends_at_first_purchase(spark):
    buyer_events = [
        touchpoint("cpc", instant=1),
        touchpoint("email", instant=2),
        event(instant=2),
    ]
    df = events(
        *buyer_events,
        touchpoint("social", instant=3),
        touchpoint("cpc", user="bob"),
        event(user="cy"),
    )
    assert_same_rows(
        removal_effects(df), [("cpc", 2, 0.5, 0.0), ("email", 1, 0.5, 0.0)]
    )
