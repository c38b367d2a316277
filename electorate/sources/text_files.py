"""Read plain text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.operators.ordering import BLOCK, with_position
from electorate.session import materialize


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``paths`` into rows of ``file_name``, zero-based ``line_no`` and ``line``.

    Each input is a file, or a directory whose ``part-`` files are concatenated in name order.
    Used to load legacy dumps and the published series in the format that their parsers expect.
    """
    path = F.col("_metadata.file_path")
    lines_df = spark.read.text(list(paths)).select(
        F.regexp_extract(path, r"([^/]+)(/part-[^/]*)?\z", 1).alias("file_name"),
        F.struct(path, "_metadata.file_block_start").alias(BLOCK),
        # A single task reads each split sequentially, so these IDs increase within a block.
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    numbered_df = with_position(
        materialize(lines_df), ["file_name"], "read_order", "line_no"
    )
    return numbered_df.select("file_name", "line_no", "line")
