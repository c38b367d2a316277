"""Row positions, running sums and running maxima over windows too large for a single task.

Input rows have a ``block`` column that is non-decreasing in the sort order. Each block is sorted
independently and offset by the aggregates of the preceding blocks, so the only window spanning a
whole group processes one row per block. Keys and blocks must not be null.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from electorate.operators.skew import get_shuffle_partitions

BLOCK = "block"

_MIN_BLOCK_ROWS = 1_000
_BLOCKS_PER_TASK = 8
_MAX_BLOCKS = 50_000
_SAMPLES_PER_BLOCK = 20


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from a partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_bucket(
    df: DataFrame, input_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of distinct ``bounds`` strictly below ``input_col``."""
    splits = sorted({math.nextafter(bound, math.inf) for bound in bounds}) or [
        sys.float_info.max
    ]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=input_col, outputCol=output_col
    )
    # Make the bucket non-nullable so joins on it don't rerun the Bucketizer in a not-null filter.
    return bucketizer.transform(df).withColumn(
        output_col, F.expr(f"coalesce(int({output_col}), 0)")
    )


def with_range_blocks(df: DataFrame, key: str) -> DataFrame:
    """Assign rows to roughly equal-sized blocks by integer ``key``, whatever its distribution.

    Block boundaries come from a fixed-size sample, which affects only balance, never results.
    """
    row_count = df.count()
    num_blocks = min(
        row_count // _MIN_BLOCK_ROWS,
        get_shuffle_partitions(df) * _BLOCKS_PER_TASK,
        _MAX_BLOCKS,
    )
    bounds = []
    if num_blocks > 1:
        sample = (
            df.select(key)
            .sample(num_blocks * _SAMPLES_PER_BLOCK / row_count, seed=0)
            .collect()
        )
        bounds = sorted(value for (value,) in sample)[
            _SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK
        ]
    return with_bucket(df, key, bounds, BLOCK)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, measures: Sequence[str]
) -> DataFrame:
    """Add ``M_before``, the sum over preceding rows, and ``M_total`` for each measure ``M``."""
    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    within_block = Window.partitionBy(*keys, BLOCK).orderBy(order_by)

    def sum_before(measure: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(measure).over(before(window)), F.lit(0))

    block_sums = df.groupBy(*keys, BLOCK).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    block_offsets = block_sums.select(
        *keys,
        BLOCK,
        *(sum_before(name, across_blocks).alias(f"{name}_before") for name in measures),
        *(
            F.sum(name).over(full_partition_frame(across_blocks)).alias(f"{name}_total")
            for name in measures
        ),
    )
    return df.join(block_offsets, [*keys, BLOCK]).withColumns(
        {
            f"{name}_before": F.col(f"{name}_before") + sum_before(name, within_block)
            for name in measures
        }
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: str, output_col: str
) -> DataFrame:
    """Add each row's zero-based position within its ``keys`` group."""
    numbered = with_running_sums(
        df.withColumn("row", F.lit(1)), keys, order_by, ["row"]
    )
    return numbered.withColumnRenamed("row_before", output_col).drop("row", "row_total")


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, measure: str
) -> DataFrame:
    """Add the running maximum ``M_so_far`` and group maximum ``M_overall`` of measure ``M``."""
    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    within_block = Window.partitionBy(*keys, BLOCK).orderBy(order_by)
    running_max_col = f"{measure}_so_far"
    block_maxima = df.groupBy(*keys, BLOCK).agg(F.max(measure).alias(measure))
    prefix_maxima = block_maxima.select(
        *keys,
        BLOCK,
        F.max(measure).over(before(across_blocks)).alias(running_max_col),
        F.max(measure)
        .over(full_partition_frame(across_blocks))
        .alias(f"{measure}_overall"),
    )
    return df.join(prefix_maxima, [*keys, BLOCK]).withColumn(
        running_max_col,
        F.greatest(running_max_col, F.max(measure).over(running_frame(within_block))),
    )
