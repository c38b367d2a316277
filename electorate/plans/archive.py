"""Queries on the cohort snapshots written by previous runs.

Snapshots are read from the ``dumps`` path, such as the daily run's ``snapshots`` folder, or from
the ``snapshot_lines`` table if no path is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.jobs.archive import (
    history_table,
    merge_dumps,
    quarantine_rejected_lines,
)
from electorate.operators import archive
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.session import resolve_output_folder
from electorate.sources.dumps import parse_dumps, read_dumps
from electorate.sources.extract import EditLog, read_table


def read_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dumps: str | None = None,
) -> DataFrame:
    """Load all snapshots into one typed table and quarantine malformed lines."""
    entries, rejected = _load(spark, data_dir, dumps)
    quarantine_rejected_lines(rejected, resolve_output_folder(spark, output_dir))
    return entries


def replay_snapshot_report(
    spark: SparkSession, data_dir: str, dumps: str | None = None
) -> DataFrame:
    """Rebuild each past run's report metrics from its snapshot, without reapplying the rule."""
    entries, _rejected = _load(spark, data_dir, dumps)
    return archive.replay_reports(entries, EditLog.read(spark, data_dir))


def snapshot_changes(
    spark: SparkSession, data_dir: str, dumps: str | None = None
) -> DataFrame:
    """Return the accounts added, removed or renamed between consecutive snapshots."""
    entries, _rejected = _load(spark, data_dir, dumps)
    return archive.snapshot_changes(entries)


def snapshot_drift(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    dumps: str | None = None,
) -> DataFrame:
    """Measure drift from the snapshots caused by later deletions, page moves and flag changes."""
    entries, _rejected = _load(spark, data_dir, dumps)
    return archive.snapshot_drift(entries, EditLog.read(spark, data_dir), policy)


def compact_snapshot_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dumps: str | None = None,
) -> DataFrame:
    """Compact the snapshots into a history table of members, names and validity intervals.

    Older snapshots are backfilled first, then the latest is merged as it would be after a daily run.
    """
    folder = resolve_output_folder(spark, output_dir)
    entries, _rejected = _load(spark, data_dir, dumps)
    is_latest = F.col("file_name") == entries.agg(F.max("file_name")).first()[0]
    merge_dumps(entries.filter(~is_latest), folder)
    merge_dumps(entries.filter(is_latest), folder)
    return history_table(spark, folder).read().drop("last_file")


def _load(
    spark: SparkSession, data_dir: str, dumps: str | None
) -> tuple[DataFrame, DataFrame]:
    if dumps:
        return read_dumps(spark, dumps)
    return parse_dumps(read_table(spark, data_dir, "snapshot_lines"))
