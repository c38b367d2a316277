"""Test block-wise ordering and the exact statistics built on it against pure Python references."""

import statistics
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from electorate.operators import ordering
from electorate.operators.distribution import summarize
from tests.support.results import collect_sorted, values


def reference_percentile(sorted_values, percent):
    index, remainder = divmod((len(sorted_values) - 1) * percent, 100)
    next_value = sorted_values[min(index + 1, len(sorted_values) - 1)]
    return sorted_values[index] + Fraction(remainder, 100) * (
        next_value - sorted_values[index]
    )


@pytest.fixture
def clustered(spark):
    """Return rows with keys skewed toward zero and outliers near the 64-bit minimum."""
    key_expr = F.expr(
        "CASE WHEN id < 3 THEN -9223372036854775807 + id ELSE id * id * id * id END"
    )
    return spark.range(20_000).select(
        key_expr.alias("key"), F.expr("id + hash(id) % 500 AS x")
    )


def test_range_blocks_are_ordered_by_key_and_balanced(clustered):
    blocks = [
        block
        for _, _, block in collect_sorted(ordering.with_range_blocks(clustered, "key"))
    ]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < len(blocks) / 8


def test_positions_and_running_maxima_carry_across_blocks(clustered):
    blocked = ordering.with_range_blocks(clustered, "key")
    ordered_values = [x for _, x in collect_sorted(clustered)]

    positions = collect_sorted(
        ordering.with_position(blocked, [], "key", "place").select("key", "place")
    )
    assert [position for _, position in positions] == list(range(len(ordered_values)))

    maxima = ordering.with_running_max(blocked, [], "key", "x")
    assert [x for _, x in collect_sorted(maxima.select("key", "x_so_far"))] == list(
        accumulate(ordered_values, max)
    )
    assert set(values(maxima, "x_overall")) == {max(ordered_values)}


@pytest.mark.parametrize(
    "bounds, expected", [([], [0] * 5), ([3, 1, 3], [0, 0, 1, 1, 2])]
)
def test_bucket_upper_bounds_are_inclusive(spark, bounds, expected):
    bucketed = ordering.with_bucket(spark.range(5), "id", bounds, "bucket")
    assert values(bucketed, "bucket") == expected


VALUES_STRATEGY = (
    st.integers(-5, 5) | st.integers(65_530, 65_540) | st.integers(-(2**63), 2**63 - 1)
)


@given(
    st.lists(
        st.lists(VALUES_STRATEGY, min_size=1, max_size=30), min_size=10, max_size=20
    )
)
@example([[200, 201, 203, 206], [7], [2**63 - 1, 2**63 - 1, -(2**63)]])
def test_summary_statistics_are_exact(spark, groups):
    records = [
        (key, value) for key, group in enumerate(groups) for value in [*group, None]
    ]
    df = spark.createDataFrame(records, "key INT, value BIGINT")
    summaries = summarize(df, ["key"], [0, 25, 50, 90, 100]).orderBy("key").collect()

    for summary, group in zip(summaries, map(sorted, groups), strict=True):
        assert (summary.cnt, summary.total) == (len(group), sum(group))
        assert (summary.min_value, summary.max_value) == (group[0], group[-1])
        for percent in (0, 25, 50, 90, 100):
            assert Fraction(summary[f"p{percent}"]) == reference_percentile(
                group, percent
            )
        assert summary.mean == pytest.approx(statistics.mean(group))
        assert summary.std == (
            pytest.approx(statistics.stdev(group)) if len(group) > 1 else None
        )
