"""Incremental updates to the daily series from the revision feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import (
    to_utc_date,
    next_run_date,
    run_start_time,
    seconds_literal,
)
from electorate.functions.numbers import divide_up
from electorate.functions.text import SERIES_LABEL
from electorate.jobs.series import points_table, upsert_points
from electorate.operators.activity import build_bucketed_ledger
from electorate.operators.eligibility import candidate_accounts
from electorate.operators.history import count_periods_per_date, dates_between
from electorate.operators.spells import to_run_date_periods, eligible_periods
from electorate.policy import Policy
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.extract import EditLog
from electorate.sources.feeds import sound_revisions
from electorate.streaming.batches import process_available_batches
from electorate.streaming.ingest import deduplicate_feed_batch

_LEDGER_SCHEMA = (
    "user_id BIGINT, known_on DATE, old_on DATE, at BIGINT, article_edits BIGINT"
)


def update_series(
    feed: DataFrame,
    log: EditLog,
    state_dir: str,
    first_run: datetime,
    last_run: datetime,
    policy: Policy,
) -> DataFrame:
    """Upsert one point per daily run, computed from the data available as of that run.

    Each run includes all of ``log``, plus the valid rows of the raw ``feed`` stream that are not in
    ``log`` and were logged by the run time. The first call reduces ``log`` to a ledger and a sorted
    table of revision ids, which micro-batches read instead of ``log``. Subsequent calls may pass a
    later ``last_run``.
    """
    spark = feed.sparkSession
    ledger = VersionedTable(
        spark, f"{state_dir}/ledger", _LEDGER_SCHEMA, fold=_aggregate_ledger
    )
    processed_ids = VersionedTable(
        spark, f"{state_dir}/counted", "rev_id BIGINT", sorted_by="rev_id"
    )
    extract_ids = VersionedTable(
        spark, f"{state_dir}/extracted", "rev_id BIGINT", sorted_by="rev_id"
    )

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        new_revisions = sound_revisions(
            deduplicate_feed_batch(batch, processed_ids, extract_ids)
        )
        known_at = divide_up(F.unix_micros("logged_at"), F.lit(1_000_000))
        ledger.merge(
            _build_ledger_rows(
                log.with_revisions(new_revisions), known_at, first_run, policy
            ),
            batch_label,
        )
        # Commit the ids last, so a retry after a failure between the merges sees the same rows as new.
        processed_ids.merge(new_revisions, batch_label)

    if not ledger.exists():
        ledger.replace(
            _build_ledger_rows(log, seconds_literal(first_run), first_run, policy)
        )
    if not extract_ids.exists():
        extract_ids.replace(log.revisions.select("rev_id"))
    process_available_batches(feed, state_dir, process_batch)

    dates = dates_between(spark, to_utc_date(first_run), to_utc_date(last_run))
    counts = count_periods_per_date(
        dates, {"cnt": _eligible_run_periods(ledger.read(), log, first_run, policy)}
    )
    points = counts.withColumn("series", F.lit(SERIES_LABEL))
    return upsert_points(points, points_table(spark, state_dir)).select(points.columns)


def _build_ledger_rows(
    log: EditLog, known_at: Column, first_run: datetime, policy: Policy
) -> DataFrame:
    """Aggregate edits by the run dates on which they become visible and leave the recent window."""
    start = seconds_literal(first_run)
    timestamps = {
        "known_on": known_at,
        "old_on": policy.recent_window.after(F.col("at")),
    }
    bucket_cols = (
        next_run_date(F.greatest(ts, start), first_run).alias(name)
        for name, ts in timestamps.items()
    )
    return build_bucketed_ledger(log, policy, *bucket_cols)


def _aggregate_ledger(ledger: DataFrame) -> DataFrame:
    grouped = ledger.groupBy("user_id", "known_on", "old_on")
    return grouped.agg(
        F.min("at").alias("at"), F.sum("article_edits").alias("article_edits")
    )


def _eligible_run_periods(
    ledger: DataFrame, log: EditLog, first_run: datetime, policy: Policy
) -> DataFrame:
    """Return each account's eligible run-date periods, based on the edits visible to each run."""
    buckets = (
        _aggregate_ledger(ledger)
        .join(candidate_accounts(log, policy), "user_id", "left_semi")
        .withColumn("known_at", run_start_time(F.col("known_on"), first_run))
    )
    return to_run_date_periods(eligible_periods(buckets, policy, "known_at"), first_run)
