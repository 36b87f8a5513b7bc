import random

import numpy as np
import pytest

from cataloom.operators.ranking import quantiles_within, rank_within, top_ranked
from cataloom.sources.tables import create_small_df
from tests.support import sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")

# Values on both sides of every radix digit boundary, and at the limits of the 64-bit range.
BOUNDARY_VALUES = [
    sign * 2**bits + offset
    for sign in (1, -1)
    for bits in (0, 21, 42)
    for offset in (-1, 0, 1)
]
EXTREME_VALUES = [None, -(2**63), 2**63 - 1]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    values = [
        *BOUNDARY_VALUES,
        *EXTREME_VALUES,
        *(rng.getrandbits(rng.randrange(1, 63)) for _ in range(60)),
    ]
    return [
        (id_, rng.choice(["a", "a", "", None]), rng.choice(values))
        for id_ in range(400)
    ]


def make_df(spark, rows):
    return create_small_df(spark, rows, "id bigint, key string, value bigint")


def brute_force_ranks(rows):
    def ranks_higher(other, value):
        return other is not None and (value is None or other > value)

    return [
        (
            id_,
            key,
            value,
            1
            + sum(
                group == key and ranks_higher(other, value) for _, group, other in rows
            ),
        )
        for id_, key, value in rows
    ]


def test_ranks_are_exact_across_int64_range(spark, rows):
    ranked_df = rank_within(make_df(spark, rows), ["key"], "value")
    assert sorted_rows(ranked_df) == sorted_rows(brute_force_ranks(rows))


def test_ranks_globally_without_partition_keys(spark, rows):
    single_group_rows = [(id_, "", value) for id_, _, value in rows]
    ranked_df = rank_within(make_df(spark, single_group_rows), [], "value")
    assert sorted_rows(ranked_df) == sorted_rows(brute_force_ranks(single_group_rows))


def test_rejects_non_integer_measure(spark):
    with pytest.raises(TypeError, match="integer"):
        rank_within(create_small_df(spark, [(0.5,)], "value double"), [], "value")


def test_top_ranked_includes_ties_at_limit(spark, rows):
    expected = [row for row in brute_force_ranks(rows) if row[-1] <= 7]
    assert sorted_rows(
        top_ranked(make_df(spark, rows), ["key"], "value", 7)
    ) == sorted_rows(expected)


def test_quantiles_use_linear_interpolation(spark, rows):
    rows = [
        *rows,
        (-1, "alone", 3),
        (-2, "two", 0),
        (-3, "two", 10),
        (-4, "void", None),
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "odd": 0.61, "high": 1.0}
    actual = quantiles_within(
        make_df(spark, rows), ["key"], "value", probabilities
    ).collect()
    assert {row.key for row in actual} == {"a", "", None, "alone", "two"}
    for key, n, *quantiles in actual:
        values = [
            float(value)
            for _, group, value in rows
            if group == key and value is not None
        ]
        assert n == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
