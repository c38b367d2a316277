"""Ingest the revision feed, deduplicating revisions and quarantining invalid ones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.feeds import (
    ACCEPTED,
    CHECKED_REVISION_SCHEMA,
    check_revision_feed,
    damaged_revisions,
)
from electorate.streaming.batches import process_available_batches


def accepted_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """Return the table of valid revisions."""
    return VersionedTable(
        spark, f"{state_dir}/accepted", CHECKED_REVISION_SCHEMA, sorted_by="rev_id"
    )


def quarantine_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    """Return the table of invalid revisions, with raw values and the error in ``status``."""
    path = f"{state_dir}/quarantine"
    return VersionedTable(spark, path, CHECKED_REVISION_SCHEMA, sorted_by="rev_id")


def deduplicate_feed_batch(batch_df: DataFrame, *tables: VersionedTable) -> DataFrame:
    """Validate a raw feed batch and drop rows whose ``rev_id`` is already in any of ``tables``."""
    existing_ids_df = reduce(
        DataFrame.union, (table.lookup(batch_df).select("rev_id") for table in tables)
    )
    return materialize(
        check_revision_feed(batch_df).join(existing_ids_df, "rev_id", "left_anti")
    )


def ingest_feed(feed: DataFrame, state_dir: str) -> DataFrame:
    """Deduplicate and store the raw ``feed`` stream. Return all accepted and quarantined rows."""
    accepted = accepted_table(feed.sparkSession, state_dir)
    quarantine = quarantine_table(feed.sparkSession, state_dir)

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        new_df = deduplicate_feed_batch(batch_df, accepted, quarantine)
        accepted.merge(new_df.filter(F.col("status") == ACCEPTED), label)
        quarantine.merge(damaged_revisions(new_df), label)

    process_available_batches(feed, state_dir, apply_batch)
    return accepted.read().unionByName(quarantine.read())
