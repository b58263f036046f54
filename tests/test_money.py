"""Test monetary sums against exact decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df
from tillbook.functions.money import amount, sum_to_cents, to_cents, total


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1.004999996], 1.0),
        ([1.0049999999999997], 1.0),
        ([1.005], 1.01),
        ([-1.005, None], -1.01),
        ([0.001] * 5, 0.01),
        ([1e13, 0.005, -1e13], 0.01),
        ([1e300, 2.5, -1e300], 2.5),
        ([1e300, 2.5], 1e300),
        ([9e19, 9e19], 1.8e20),
        ([5e-324], 0.0),
        ([None], None),
        ([], None),
    ],
)
def test_sums_are_rounded_once_and_include_all_finite_values(spark, values, expected):
    df = make_df("n INT, value DOUBLE", enumerate(values))
    partial_sums_df = df.groupBy(F.col("n") < 2).agg(
        total(amount("value")).alias("half")
    )
    assert df.agg(sum_to_cents("value")).first()[0] == expected
    assert partial_sums_df.agg(to_cents(total("half"))).first()[0] == expected


@pytest.mark.parametrize("partitions", [1, 3, 7, 16])
def test_large_sum_rounds_half_up_regardless_of_partitioning(spark, partitions):
    rng = Random(1)
    values = [Decimal(rng.randrange(400_000)) / 100 for _ in range(100_000)] + [
        Decimal("0.005")
    ]
    df = make_df("value DOUBLE", [(float(value),) for value in values]).repartition(
        partitions
    )
    expected = sum(values).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert df.agg(sum_to_cents("value")).first()[0] == float(expected)
