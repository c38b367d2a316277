"""Named outputs that are overwritten on each run.

Each output is written to a staging path and renamed into place once complete, so a job that fails
mid-write leaves the published version intact. Previous versions are kept in ``_replaced``.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from electorate.folders import exists, move


def publish_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet output ``name`` in ``folder``, then read it back and return it."""
    _replace(
        rows.sparkSession,
        folder,
        name,
        rows.write.partitionBy(list(partition_by)).parquet,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")


def publish_text(
    lines: DataFrame, sort_col: str, folder: str, name: str, header: str | None = None
) -> None:
    """Overwrite the text output ``name`` with ``header`` followed by the ``line`` column.

    Lines are sorted by ``sort_col``. The output is a folder of part files, ordered by file name.
    """
    if header is not None:
        # The header row has a null sort key, and nulls sort first.
        header_df = lines.sparkSession.sql("SELECT ? AS line", [header])
        lines = lines.unionByName(header_df, allowMissingColumns=True)
    _replace(
        lines.sparkSession,
        folder,
        name,
        lines.orderBy(sort_col).select("line").write.text,
    )


def _replace(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> None:
    version = f"{name}-{uuid.uuid4().hex}"
    target_path = f"{folder}/{name}"
    staging_path = f"{folder}/_drafts/{version}"
    write(staging_path)
    if exists(spark, target_path):
        move(spark, target_path, f"{folder}/_replaced/{version}")
    move(spark, staging_path, target_path)
