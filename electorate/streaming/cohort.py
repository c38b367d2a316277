"""Update the cohort incrementally from a stream of revisions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.folders import list_folder, make_folder
from electorate.functions.instants import (
    SECONDS_PER_DAY,
    epoch_seconds,
    seconds_literal,
)
from electorate.jobs.refresh import LEDGER_SCHEMA, cohort_table
from electorate.operators.activity import (
    daily_time_buckets,
    is_recent,
    sum_activity,
    aggregate_edits,
)
from electorate.operators.eligibility import evaluate_eligibility, select_cohort
from electorate.policy import Policy
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.extract import EditLog
from electorate.streaming.batches import process_edits


def update_cohort(
    revisions: DataFrame, log: EditLog, state_dir: str, as_of: datetime, policy: Policy
) -> DataFrame:
    """Aggregate a stream of raw revisions into the ledger, then write and return the cohort.

    The ledger aggregates recent edits by day and rolls up days older than the window into one row
    per account. It can therefore serve later daily runs without rereading revisions, and doesn't
    grow over time. ``log`` supplies the other four tables. An edit keeps the namespace its page
    had at ingestion; ``jobs.refresh`` handles page moves and deletions.

    Raises:
        ValueError: ``as_of`` is before the last run or at a different time of day, so its cutoff
            could fall inside an already aggregated time bucket.
    """
    spark = revisions.sparkSession
    run_seconds = epoch_seconds(as_of)
    last_run_seconds = max(
        map(int, list_folder(spark, f"{state_dir}/runs")), default=run_seconds
    )
    if (
        run_seconds < last_run_seconds
        or (run_seconds - last_run_seconds) % SECONDS_PER_DAY
    ):
        raise ValueError(
            f"The ledger in {state_dir} is too coarse for a run at {as_of}"
        )
    make_folder(spark, f"{state_dir}/runs/{run_seconds}")
    as_of_col = seconds_literal(as_of)
    time_buckets = [
        F.when(is_recent(as_of_col, policy), bucket)
        for bucket in daily_time_buckets(as_of)
    ]

    def roll_up_ledger(df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("edits", "article_edits"))
        time_bounds = F.min("at").alias("at"), F.max("last_at").alias("last_at")
        return df.groupBy("user_id", *time_buckets).agg(*time_bounds, *sum_exprs)

    ledger = VersionedTable(
        spark, f"{state_dir}/ledger", LEDGER_SCHEMA, fold=roll_up_ledger
    )

    def apply_batch(edits_df: DataFrame, label: str) -> None:
        ledger.merge(aggregate_edits(edits_df, "user_id", *time_buckets), label)

    process_edits(revisions, log, policy, state_dir, apply_batch)
    activity_df = sum_activity(ledger.read(), as_of_col, policy)
    cohort = cohort_table(spark, state_dir)
    cohort.replace(
        select_cohort(evaluate_eligibility(activity_df, log, as_of_col, policy))
    )
    return cohort.read()
