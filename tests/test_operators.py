"""Test the skew-safe operators against brute-force reference implementations."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.rows import make_df
from tillbook.operators import components, joins, running
from tillbook.operators.calendar import fill_missing_days
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.joins import salted_join, combine_summaries
from tillbook.operators.percentiles import exact_percentiles
from tillbook.operators.running import (
    with_covering_span_sums,
    with_preceding_aggregates,
)
from tillbook.session import temporary_settings

# Plan small inputs like large ones: shuffle joins across many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}
KEYS = ["hot"] * 4 + ["a", "b", "", None]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(running, "SLICE_ROWS", 7)
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize(
    "keys, listed_groups", [(["key"], 100), (["key"], 2), ([], 100)]
)
def test_running_aggregates_span_slices_and_partitions(
    monkeypatch, keys, listed_groups
):
    monkeypatch.setattr(running, "MAX_LISTED_GROUPS", listed_groups)
    rng = Random(1)
    positions = rng.sample(range(1000), 400)
    amounts = [None] * 99 + list(range(-99, 99))
    rows = [(rng.choice(KEYS), pos, rng.choice(amounts)) for pos in positions]
    rows += [("small", 2, 5), ("small", 1, None), ("small", 3, -1), ("single", 1, 1)]
    amount = F.col("amount")
    result = with_preceding_aggregates(
        make_df("key STRING, place INT, amount INT", rows),
        keys,
        ["place"],
        sums={"total": amount},
        maxima={"most": amount},
        minima={"least": amount},
    )

    def expected_row(key, pos, value):
        prior = [
            a
            for k, p, a in rows
            if p < pos and a is not None and (k == key or not keys)
        ]
        return (
            key,
            pos,
            value,
            sum(prior),
            max(prior, default=None),
            min(prior, default=None),
        )

    assert_same_rows(result, [expected_row(*row) for row in rows])


@pytest.mark.parametrize("reach", [0, 5])
def test_covering_span_sums_match_inclusive_range_join(reach):
    rng = Random(2)
    points = {(rng.choice(KEYS), rng.randint(-15, 15)) for _ in range(100)}
    starts = [(rng.choice(KEYS), rng.randint(-15, 15)) for _ in range(100)]
    spans = [(key, start, 1e300 if start == 3 else start / 7) for key, start in starts]
    result = with_covering_span_sums(
        make_df("key STRING, instant INT", points),
        make_df("key STRING, start INT, amount DOUBLE", spans),
        ["key"],
        {"total": F.col("amount")},
        reach,
    )
    expected = [
        (
            key,
            ts,
            sum(
                (a for k, start, a in spans if k == key and 0 <= ts - start <= reach),
                0.0,
            ),
        )
        for key, ts in points
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("bits", [128, joins.SIEVE_BITS])
def test_key_bitmap_splits_rows_without_false_negatives(monkeypatch, bits):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    rows = [(key, n) for key in ("a", "", None) for n in range(200)]
    lookup_keys = rows[::20]
    candidates_df, unmatched_df = joins.split_by_key_bitmap(
        *(make_df("key STRING, n INT", r) for r in (rows, lookup_keys)), ["key", "n"]
    )
    assert_same_rows(candidates_df.union(unmatched_df), rows)
    assert set(lookup_keys) <= set(map(tuple, candidates_df.collect()))
    assert candidates_df.count() < (200 if bits == 128 else 31)


def test_percentiles_interpolate_like_numpy():
    rng = Random(3)
    rows = [
        (rng.choice(KEYS), rng.choice([None, 5.0, rng.random()])) for _ in range(300)
    ]
    rows += [("single", -1.0), ("no values", None)]
    quantiles = {"low": 0.0, "median": 0.5, "high": 0.99, "top": 1.0}
    result = exact_percentiles(
        make_df("key STRING, x DOUBLE", rows), ["key"], "x", quantiles
    )
    groups = {
        key: [x for k, x in rows if k == key and x is not None] for key, _ in rows
    }
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
        if values
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(how):
    df = make_df("key STRING, n INT", [(key, n) for n in range(20) for key in KEYS])
    lookup_df = make_df(
        "key STRING, label INT", [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)]
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicates_from_single_partition(spark):
    df = spark.range(6400, numPartitions=1).select(F.least("id", F.lit(0)).alias("key"))
    joined = salted_join(df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400
    assert max(partition_sizes) < 6400 / 3


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_combine_summaries_uses_null_safe_keys():
    left = make_df("key STRING, a INT", [("x", 1), (None, 2)])
    right = make_df("key STRING, b INT", [("y", 3), (None, 4)])
    expected = [("x", 1, None), ("y", None, 3), (None, 2, 4)]
    assert_same_rows(combine_summaries(left, right, keys=["key"]), expected)


def test_missing_days_are_filled_between_min_and_max_date():
    rows = [(date(2024, 2, 28), 1), (date(2024, 3, 1), 2)]
    result = fill_missing_days(make_df("day DATE, n INT", rows), "day")
    assert_same_rows(result, [*rows, (date(2024, 2, 29), None)])


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    rng = Random(4)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(200)]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    edges += [("loop", "loop"), ("", "a\0b"), ("a\0c", "🔔"), ("🔔", "a\0c")]
    # Use tiny Arrow batches so that no single task sees much of the graph.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        labels = connected_components(
            make_df("node STRING, neighbour STRING", edges)
        ).collect()

    groups: list[frozenset] = []
    for endpoints in map(frozenset, edges):
        overlapping = [group for group in groups if group & endpoints]
        groups = [group for group in groups if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]
    nodes_by_label = {
        label: frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert set(nodes_by_label.values()) == {group for group in groups if len(group) > 1}
    assert len(labels) == sum(map(len, nodes_by_label.values()))
    assert all(label in members for label, members in nodes_by_label.items())


def test_frequent_itemsets_match_brute_force_counts():
    rng = Random(5)
    baskets = Counter(
        tuple(sorted(set(rng.choices("aaaabbbccddefghij", k=rng.randint(1, 9)))))
        for _ in range(300)
    )
    counts = Counter()
    for items, weight in baskets.items():
        for size in range(1, 5):
            counts.update(dict.fromkeys(combinations(items, size), weight))
    baskets_df = make_df("items ARRAY<STRING>, weight BIGINT", baskets.items())
    expected = [(list(items), count) for items, count in counts.items() if count >= 12]
    assert any(len(items) == 4 for items, _ in expected)
    assert_same_rows(
        find_frequent_itemsets(baskets_df, min_count=12, max_size=4), expected
    )
