"""Exact statistics of an integer ``value`` column, for groups of any size.

Spark's exact ``percentile`` buffers a group's values in the memory of a single task. These
operators instead count each distinct value and compute cumulative counts block by block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.operators.ordering import BLOCK, with_running_sums
from electorate.session import materialize

QUARTILES = (25, 50, 75)

# A block holds at most 2**16 distinct values, so a century of seconds spans about 48,000 blocks.
VALUE_BLOCK_BITS = 16


def frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the occurrences (``cnt``) of each non-null ``value`` per group."""
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("cnt"))
    )


def ranked_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return frequencies with ``mass`` (value times count) and running sums by ascending value.

    ``cnt_before`` and ``mass_before`` sum over the group's smaller values; ``cnt_total`` and
    ``mass_total`` sum over the whole group.
    """
    value_counts = materialize(frequencies(df, keys)).withColumns(
        {
            BLOCK: F.shiftright("value", VALUE_BLOCK_BITS),
            "mass": F.expr("CAST(value AS DECIMAL(19, 0)) * cnt"),
        }
    )
    return with_running_sums(value_counts, keys, "value", ["cnt", "mass"])


def summarize(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int] = QUARTILES
) -> DataFrame:
    """Return ``cnt, total, mean, std, min_value, max_value, pNN`` per group with non-null values.

    ``pNN`` is the linearly interpolated percentile as an exact decimal. ``std`` is the sample
    standard deviation, null for a single value.
    """
    mean_sql = "double(mass_total) / cnt_total"
    variance_sql = f"try_divide(sum(cnt * pow(value - {mean_sql}, 2)), sum(cnt) - 1)"
    return (
        ranked_frequencies(df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("mass").alias("total"),
            F.expr("double(sum(mass)) / sum(cnt)").alias("mean"),
            F.expr(f"sqrt({variance_sql})").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(_percentile(percent).alias(f"p{percent}") for percent in percents),
        )
    )


def whole_percentile(percent: int) -> Column:
    """Round a percentile column from ``summarize`` down to an integer."""
    return F.expr(f"bigint(floor(p{percent})) AS p{percent}")


def _percentile(percent: int) -> Column:
    scaled_rank = f"(cnt_total - 1) * {percent}"
    lower = f"max(IF(cnt_before <= {scaled_rank} DIV 100, value, NULL))"
    upper = f"max(IF(cnt_before <= {scaled_rank} DIV 100 + 1, value, NULL))"
    weight = f"CAST(max({scaled_rank} % 100) AS DECIMAL(2, 0)) * 0.01"
    return F.expr(f"{lower} * (1 - {weight}) + {upper} * {weight}")
