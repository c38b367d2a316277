"""Tests for column expressions, using Python's datetime and arithmetic as the reference."""

import re
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from electorate.functions import instants, numbers, packed_time, text
from electorate.functions.instants import epoch_seconds
from electorate.policy import Days, Months, Policy
from tests.support import brute_force
from tests.support.results import collect_sorted
from tests.support.wiki import (
    AS_OF,
    MALFORMED_TIMESTAMPS,
    ONE_DAY,
    SECOND,
    to_packed_timestamp,
)


def evaluate(spark, expression, inputs, sql_type="BIGINT"):
    """Evaluate ``expression`` for each input, supplied as column ``x``."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"position INT, x {sql_type}")
    return [value for _, value in collect_sorted(df.select("position", expression))]


def parse_strictly(value):
    if value is None or not re.fullmatch("[0-9]{14}", value):
        return None
    try:
        return datetime(
            int(value[:4]), *(int(value[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None


TIMESTAMP_LIKE_STRATEGY = st.tuples(
    st.sampled_from([0, 1, 999, 1582, 1900, 1969, 2000, 2023, 2024, 9999]),
    st.integers(0, 13),
    st.sampled_from([0, 1, 10, 28, 29, 30, 31, 32]),
    st.sampled_from([0, 2, 23, 24]),
    st.sampled_from([0, 59, 60]),
    st.sampled_from([0, 59, 60]),
).map(lambda parts: "{:04d}{:02d}{:02d}{:02d}{:02d}{:02d}".format(*parts))


@given(
    st.lists(
        TIMESTAMP_LIKE_STRATEGY | st.text("0129 +-.e\n", min_size=13, max_size=15),
        min_size=200,
    )
)
@example(
    [
        None,
        "",
        "+0140607101112",
        "2140607101112 ",
        "20240229235959",
        "2024030105420\u0660",
    ]
)
@example(
    [
        *MALFORMED_TIMESTAMPS,
        "19000229000000",
        "20000229000000",
        "20240310023000",
        "202403010542000",
    ]
)
def test_parses_only_valid_fourteen_digit_timestamps(spark, inputs):
    parsed = evaluate(spark, packed_time.try_unpack_time("x"), inputs, "STRING")
    assert parsed == [parse_strictly(value) for value in inputs]


def test_parses_timestamps_from_bytes_integers_and_doubles(spark):
    unpack_expr = packed_time.try_unpack_time("x")
    assert evaluate(
        spark, unpack_expr, [b"20240301054200", b"\xff" * 14], "BINARY"
    ) == [AS_OF, None]
    assert evaluate(spark, unpack_expr, [20240301054200, -2024030105420]) == [
        AS_OF,
        None,
    ]
    doubles = [20240301054200.0, 20240301054200.5, float("nan"), 1e300, None]
    assert evaluate(spark, unpack_expr, doubles, "DOUBLE") == [
        AS_OF,
        None,
        None,
        None,
        None,
    ]


def test_strict_parsing_error_includes_malformed_value(spark):
    with pytest.raises(Exception, match="Malformed x: '20230231120000'"):
        evaluate(spark, packed_time.unpack_time("x"), ["20230231120000"], "STRING")


@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=50))
def test_pack_time_returns_fourteen_digit_timestamp(spark, timestamps):
    packed = evaluate(
        spark, packed_time.pack_time(F.col("x")), map(epoch_seconds, timestamps)
    )
    assert packed == [int(to_packed_timestamp(timestamp)) for timestamp in timestamps]


def test_decode_text_raises_on_invalid_utf8(spark):
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        evaluate(spark, text.decode_text("x"), [b"\xff"], "BINARY")


def test_unquote_only_changes_quoted_fields(spark):
    cases = {
        '"a ""b"""': 'a "b"',
        '""': "",
        '"': '"',
        'a""b': 'a""b',
        '"a': '"a',
        '"\n"': "\n",
    }
    assert evaluate(spark, text.unquote(F.col("x")), cases, "STRING") == list(
        cases.values()
    )


def test_epoch_seconds_uses_utc_and_truncates_microseconds():
    as_of_utc_plus_one = AS_OF.replace(hour=6, tzinfo=timezone(timedelta(hours=1)))
    equivalent_times = (
        AS_OF,
        AS_OF.replace(tzinfo=UTC, microsecond=999_999),
        as_of_utc_plus_one,
    )
    assert set(map(epoch_seconds, equivalent_times)) == {1709271720}


def test_report_time_has_unpadded_day_and_hour(spark):
    seconds = [epoch_seconds(datetime(2021, 7, 9, 7, 5)), -1]
    assert evaluate(spark, instants.format_instant(F.col("x")), seconds) == [
        "9. July 2021, 7:05:00 (UTC)",
        "31. December 1969, 23:59:59 (UTC)",
    ]


def test_next_run_date_treats_run_start_as_inclusive(spark):
    seconds = map(epoch_seconds, [AS_OF - ONE_DAY + SECOND, AS_OF, AS_OF + SECOND])
    dates = evaluate(spark, instants.next_run_date(F.col("x"), AS_OF), seconds)
    assert [day.isoformat() for day in dates] == [
        "2024-03-01",
        "2024-03-01",
        "2024-03-02",
    ]


@pytest.mark.parametrize("span", [Days(365), Days(0), Months(12), Months(2), Months(1)])
def test_span_before_and_after_match_reference_cutoffs(spark, span):
    days = [datetime(2022, 12, 1) + offset * ONE_DAY for offset in range(500)]
    timestamps = [
        day + seconds * SECOND for day in days for seconds in (0, 20_520, 86_399)
    ]
    seconds = list(map(epoch_seconds, timestamps))

    cutoffs = evaluate(spark, F.timestamp_seconds(span.before(F.col("x"))), seconds)
    assert cutoffs == [brute_force.cutoff(timestamp, span) for timestamp in timestamps]

    span_ends = evaluate(spark, F.timestamp_seconds(span.after(F.col("x"))), seconds)
    for timestamp, span_end in zip(timestamps, span_ends, strict=True):
        assert (
            brute_force.cutoff(span_end - SECOND, span)
            < timestamp
            <= brute_force.cutoff(span_end, span)
        )


@pytest.mark.parametrize(
    "change", [{"min_total_edits": -1}, {"recent_window": Days(0)}]
)
def test_policy_rejects_invalid_values(change):
    with pytest.raises(ValueError):
        Policy(**change)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 10**9])
def test_integer_division_is_exact(spark, count):
    totals = [*range(-15, 16), 10**18 + 1, 10**18 + count // 2, 10**18 + 3 * count // 2]

    def evaluate_division(divide_fn):
        return evaluate(spark, divide_fn(F.col("x"), F.lit(count)), totals)

    assert evaluate_division(numbers.divide_down) == [
        total // count for total in totals
    ]
    assert evaluate_division(numbers.divide_up) == [
        -(-total // count) for total in totals
    ]
    assert evaluate_division(numbers.divide_half_even) == [
        round(Fraction(total, count)) for total in totals
    ]


def test_power_of_two_floor_is_exact(spark):
    cases = {-3: 0, 0: 0, 1: 1, 255: 128, 256: 256, 2**62 - 1: 2**61, 2**63 - 1: 2**62}
    assert evaluate(spark, numbers.power_of_two_floor(F.col("x")), cases) == list(
        cases.values()
    )
