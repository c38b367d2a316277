"""Exact integer arithmetic that avoids floating-point errors in edge cases."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_array(values: Iterable[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` literal in a single JVM call, regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(f'{value:d}' for value in values)}) AS ARRAY<BIGINT>)"
    )


def divide_down(total: Column, count: Column) -> Column:
    """Return the floor of ``total / count``. ``count`` must be positive."""
    return F.call_function("div", total - F.pmod(total, count), count)


def divide_up(total: Column, count: Column) -> Column:
    """Return the ceiling of ``total / count``. ``count`` must be positive."""
    return -divide_down(-total, count)


def divide_half_even(total: Column, count: Column) -> Column:
    """Round ``total / count`` to the nearest integer using half-even (banker's) rounding."""
    quotient = divide_down(total, count)
    should_round_up = F.pmod(total, count) * 2 + F.pmod(quotient, 2) > count
    return quotient + should_round_up.cast("long")


def power_of_two_floor(value: Column) -> Column:
    """Return the largest power of two not exceeding ``value``, or 0 for values below 1."""
    power = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(value)) - 1
    )
    return F.when(value > 0, power).otherwise(0)
