"""Parquet tables bucketed by key, so that a join on that key shuffles only the other side.

Spark stores bucketing metadata only in its catalog. Each folder is registered as an external table
under a temporary name, which is dropped once the write finishes or the read is planned.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from electorate.folders import writer_with_success_marker, qualify_path


def write_bucketed(
    df: DataFrame, folder: str, key_cols: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to the new ``folder``."""
    writer = writer_with_success_marker(
        df.repartition(num_buckets, *key_cols)
    ).bucketBy(num_buckets, *key_cols)
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=qualify_path(df.sparkSession, folder))


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: str,
    key_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``key_cols`` and ``num_buckets``."""
    location = qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(key_cols)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"electorate_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
