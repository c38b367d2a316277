"""Read a Parquet extract of the wiki database: a directory with one ``TABLE.parquet`` per table."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.folders import exists, is_complete
from electorate.functions.instants import month_label, seconds_literal
from electorate.functions.packed_time import pack_time, unpack_time
from electorate.functions.text import decode_text
from electorate.operators.skew import SkewJoiner
from electorate.session import run_concurrently
from electorate.sources.schemas import EXTRACT_KEYS, check_schema, column_names

# A database export writes the chunk plan first and the manifest last.
CHUNK_PLAN = "chunk_plan"
MANIFEST = "manifest"


class IncompleteExtractError(RuntimeError):
    """Raised when an extract is not a complete, consistent snapshot of the database."""


def table_path(folder: str, table: str) -> str:
    """Return the path of ``table`` in an extract, which may be a file or a directory."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table, validate its schema and select only its declared columns.

    Raises:
        IncompleteExtractError: ``folder`` contains an unfinished database export.
        SchemaMismatchError: A column is missing or has the wrong type.
    """
    if exists(spark, f"{folder}/{CHUNK_PLAN}") and not is_complete(
        spark, f"{folder}/{MANIFEST}"
    ):
        raise IncompleteExtractError(
            f"The extract in {folder} is unfinished; resume it first"
        )
    df = spark.read.parquet(table_path(folder, table))
    check_schema(df, table)
    return df.selectExpr(*column_names(table))


def decode_revisions(raw_df: DataFrame) -> DataFrame:
    """Parse ``rev_timestamp`` as a timestamp. A malformed value fails the job."""
    return raw_df.withColumn("rev_timestamp", unpack_time("rev_timestamp"))


def decode_accounts(raw_df: DataFrame) -> DataFrame:
    """Decode the user name and registration to strings, without parsing the registration."""
    return raw_df.withColumns(
        {name: decode_text(name) for name in ("user_name", "user_registration")}
    )


@dataclass(frozen=True)
class EditLog:
    """The five decoded tables used to evaluate voting eligibility.

    Every table except ``memberships`` is unique on its first column. Referential integrity is not
    guaranteed. ``stored_revisions`` keeps timestamps in their storage format, packed or not, to
    allow predicate pushdown. ``hot_keys`` handles skewed joins of revisions to the other tables.
    """

    stored_revisions: DataFrame
    wiki_pages: DataFrame
    actors: DataFrame
    accounts: DataFrame
    memberships: DataFrame
    hot_keys: SkewJoiner

    @classmethod
    def from_decoded(cls, revisions: DataFrame, **tables: DataFrame) -> Self:
        """Build a log from five decoded tables. Revisions may also have a ``month`` column."""
        return cls(revisions, **tables, hot_keys=_build_skew_joiner(revisions))

    @classmethod
    def from_raw(cls, accounts: DataFrame, **tables: DataFrame) -> Self:
        """Build a log from the five raw tables, regardless of their source."""
        return cls.from_decoded(accounts=decode_accounts(accounts), **tables)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the raw extract in ``folder``, with the same validation as ``read_table``."""
        readers = (partial(read_table, spark, folder, table) for table in EXTRACT_KEYS)
        return cls.from_raw(
            **dict(zip(EXTRACT_KEYS, run_concurrently(spark, *readers), strict=True))
        )

    @cached_property
    def revisions(self) -> DataFrame:
        """The revisions, with ``rev_timestamp`` as a timestamp."""
        return self._decoded(self.stored_revisions)

    def with_revisions(self, revisions: DataFrame) -> Self:
        """Return a copy with the given raw or decoded revisions, such as a micro-batch."""
        return replace(
            self, stored_revisions=revisions, hot_keys=_build_skew_joiner(revisions)
        )

    def beginning(self) -> DataFrame:
        """Return one row with ``at``, the earliest revision time in epoch seconds.

        Only the minimum is decoded. ``at`` is null if there are no revisions.
        """
        min_df = self.stored_revisions.agg(
            F.min("rev_timestamp").alias("rev_timestamp")
        )
        return self._decoded(min_df.dropna()).agg(
            F.unix_seconds(F.min("rev_timestamp")).alias("at")
        )

    def until(self, as_of: datetime) -> Self:
        """Exclude edits after ``as_of``, giving any operator a point-in-time view."""
        return self.through(seconds_literal(as_of))

    def through(self, cutoff: Column) -> Self:
        """Filter to edits at or before ``cutoff``, a constant in epoch seconds."""
        time_filter = F.col("rev_timestamp") <= self._as_stored(cutoff)
        return self._where(time_filter, F.col("month") <= month_label(cutoff))

    def after(self, cutoff: Column) -> Self:
        """Filter to edits strictly after ``cutoff``, a constant in epoch seconds."""
        time_filter = F.col("rev_timestamp") > self._as_stored(cutoff)
        return self._where(time_filter, F.col("month") >= month_label(cutoff))

    def _where(self, time_filter: Column, month_filter: Column) -> Self:
        predicate = (
            time_filter & month_filter
            if "month" in self.stored_revisions.columns
            else time_filter
        )
        return replace(self, stored_revisions=self.stored_revisions.filter(predicate))

    def _as_stored(self, seconds: Column) -> Column:
        packed = F.lpad(pack_time(seconds).cast("string"), 14, "0").cast("binary")
        return packed if self._is_packed else F.timestamp_seconds(seconds)

    def _decoded(self, stored_df: DataFrame) -> DataFrame:
        return (
            decode_revisions(stored_df) if self._is_packed else stored_df.drop("month")
        )

    @property
    def _is_packed(self) -> bool:
        return ("rev_timestamp", "binary") in self.stored_revisions.dtypes


def _build_skew_joiner(revisions: DataFrame) -> SkewJoiner:
    return SkewJoiner(revisions, "rev_id", ["rev_page", "rev_actor"])
