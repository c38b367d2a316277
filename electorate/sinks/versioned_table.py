"""A versioned Parquet table that jobs can safely read and update in the same run.

Overwriting a directory in place loses data if the job fails midway. Each write instead goes to a
new numbered directory and is visible only once committed, so a failed write changes nothing.
A merge writes only the changed rows, which keeps its cost independent of the table size.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from electorate.folders import list_folder, is_complete, writer_with_success_marker
from electorate.operators.pruning import near_keys
from electorate.operators.skew import (
    filter_by_keys,
    get_shuffle_partitions,
    will_be_broadcast,
)
from electorate.sinks.bucketed import read_bucketed, write_bucketed
from electorate.sources.schemas import empty_table

_FULL = "full"
_DELTA = "delta"
_VERSION_PATTERN = re.compile(
    rf"(?P<number>[0-9]{{8}})-(?P<kind>{_FULL}|{_DELTA})(-(?P<buckets>[0-9]+)buckets)?"
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as directories named ``NUMBER-KIND[-LABEL]``.

    Attributes:
        path: The root directory containing the versions.
        schema: The table schema as a DDL string.
        key: The non-null primary key columns. If empty, ``merge`` appends.
        max_deltas: The number of deltas that triggers compaction, to keep reads cheap.
            If ``None``, ``compact`` must be called explicitly.
        fold: A transform applied during compaction to aggregate rows or drop obsolete ones.
        sorted_by: An integer or date sort column, which must be constant for each key.
            Lets ``lookup`` skip data outside the ranges of the requested values.
        bucketed: Whether to bucket rows by key instead, so that neither ``read`` nor ``lookup``
            shuffles them, regardless of how the changes are distributed.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    max_deltas: int | None = 20
    fold: Transform | None = None
    sorted_by: str | None = None
    bucketed: bool = False

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return any(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._resolve(*self._stored())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df`` on ``sorted_by`` if set, otherwise on the key."""
        columns = [self.sorted_by] if self.sorted_by else self.key
        dfs = self._stored_near(keys_df)
        return self._resolve(*(filter_by_keys(df, keys_df, *columns) for df in dfs))

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of ``lookup``, for callers that join the result with ``keys_df``."""
        return self._resolve(*self._stored_near(keys_df))

    def replace(self, df: DataFrame) -> None:
        """Replace the contents of the table with ``df``."""
        if self.bucketed:
            num_buckets = get_shuffle_partitions(df)
            folder = (
                f"{self.path}/{self._next_version(f'-{_FULL}-{num_buckets}buckets')}"
            )
            write_bucketed(
                df.to(StructType.fromDDL(self.schema)), folder, self.key, num_buckets
            )
        else:
            partitioned_df = (
                df.repartitionByRange(self.sorted_by) if self.sorted_by else df
            )
            self._write(partitioned_df, self.schema, f"-{_FULL}")

    def merge(
        self,
        df: DataFrame,
        label: str | None = None,
        delete_where: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the rows as stored.

        Rows matching ``delete_where`` are deleted instead. The write is skipped if a merge with
        the same ``label``, such as a streaming batch ID, is already committed. This makes replays
        idempotent.
        """
        suffix = f"-{_DELTA}-{label}" if label else f"-{_DELTA}"
        earlier_attempts = (
            name for name in self._versions() if label and name.endswith(suffix)
        )
        if not (version := next(filter(self._is_complete, earlier_attempts), None)):
            is_deleted = (
                F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            version = self._write(
                df.withColumn("deleted", is_deleted), self._delta_schema, suffix
            )
        if self.max_deltas and len(self._live_versions()[1]) >= self.max_deltas:
            self.compact()
        return (
            self._load([version], self._delta_schema)
            .filter("NOT deleted")
            .drop("deleted")
        )

    def compact(self) -> None:
        """Rewrite the table as a single full version, applying ``fold`` if set."""
        self.replace(self.fold(self.read()) if self.fold else self.read())

    def obsolete_folders(self) -> list[str]:
        """List version paths older than the latest full version. Delete only while no job runs."""
        full, _ = self._live_versions()
        return [
            f"{self.path}/{name}"
            for name in self._versions()
            if full and name < full[0]
        ]

    def _stored(self) -> list[DataFrame]:
        """Load the base rows and, separately, any changes that override them."""
        full, deltas = self._live_versions()
        if not (self.key and deltas):
            return [self._load(full + deltas, self.schema)]
        changes_df = self._load(deltas, self._delta_schema)
        if len(deltas) > 1:
            changes_df = changes_df.withColumn("version", F.col("_metadata.file_path"))
        return [self._load(full, self.schema), changes_df]

    def _stored_near(self, keys_df: DataFrame) -> list[DataFrame]:
        dfs = self._stored()
        # For a table small enough to broadcast, a full scan is faster than computing key ranges.
        if self.sorted_by and not all(map(will_be_broadcast, dfs)):
            range_filter = near_keys(keys_df, self.sorted_by)
            dfs = [df.filter(range_filter) for df in dfs]
        return dfs

    def _resolve(self, df: DataFrame, changes_df: DataFrame | None = None) -> DataFrame:
        if changes_df is not None:
            unchanged_df = df.join(changes_df, list(self.key), "left_anti")
            if "version" in changes_df.columns:
                latest = F.max_by(F.struct(*df.columns, "deleted"), "version").alias(
                    "latest"
                )
                changes_df = (
                    changes_df.groupBy(*self.key).agg(latest).select("latest.*")
                )
            df = (
                changes_df.filter("NOT deleted")
                .drop("deleted")
                .unionByName(unchanged_df)
            )
        return df.select(StructType.fromDDL(self.schema).names)

    def _write(self, df: DataFrame, schema: str, suffix: str) -> str:
        version = self._next_version(suffix)
        typed_df = df.to(StructType.fromDDL(schema))
        output_df = (
            typed_df.sortWithinPartitions(self.sorted_by)
            if self.sorted_by
            else typed_df
        )
        writer_with_success_marker(output_df).parquet(f"{self.path}/{version}")
        return version

    def _next_version(self, suffix: str) -> str:
        numbers = [
            int(_VERSION_PATTERN.match(name)["number"]) for name in self._versions()
        ]
        return f"{max(numbers, default=-1) + 1:08d}{suffix}"

    def _versions(self) -> list[str]:
        return list(filter(_VERSION_PATTERN.match, list_folder(self.spark, self.path)))

    def _live_versions(self) -> tuple[list[str], list[str]]:
        """Return the latest committed full version, if any, and the committed deltas after it."""
        deltas = []
        for name in filter(self._is_complete, reversed(self._versions())):
            if _VERSION_PATTERN.match(name)["kind"] == _FULL:
                return [name], deltas
            deltas.append(name)
        return [], deltas

    def _is_complete(self, version: str) -> bool:
        return is_complete(self.spark, f"{self.path}/{version}")

    def _load(self, versions: list[str], schema: str) -> DataFrame:
        if not versions:
            return empty_table(self.spark, schema)
        folders = [f"{self.path}/{name}" for name in versions]
        if num_buckets := _VERSION_PATTERN.match(versions[0])["buckets"]:
            return read_bucketed(
                self.spark, *folders, schema, self.key, int(num_buckets)
            )
        return self.spark.read.schema(schema).parquet(*folders)

    @property
    def _delta_schema(self) -> str:
        return f"{self.schema}, deleted BOOLEAN"
