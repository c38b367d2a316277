"""Compute cohorts for multiple timestamps in a single pass over the edit log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import epoch_seconds, seconds_literal
from electorate.functions.numbers import long_array
from electorate.operators.activity import (
    build_bucketed_ledger,
    is_recent,
    sum_activity,
    aggregate_edits,
)
from electorate.operators.eligibility import ALL_TIME, LAST_YEAR, evaluate_eligibility
from electorate.operators.ordering import with_bucket
from electorate.operators.spells import candidate_edits, eligible_periods
from electorate.policy import Policy
from electorate.sources.extract import EditLog

_ROLL_COLUMNS = (
    "timestamp_seconds(instant) AS as_of",
    "user_id",
    "user_name",
    f"article_edits AS {ALL_TIME}",
    f"recent_edits AS {LAST_YEAR}",
)


def voter_rolls(
    log: EditLog, instants: Sequence[datetime], policy: Policy
) -> DataFrame:
    """Return the eligible voters at any number of timestamps, using point-in-time edit counts."""
    seconds = sorted(set(map(epoch_seconds, instants)))
    # Bucket edits by the first timestamp that includes them and the first at which they've expired.
    edits = candidate_edits(log, policy)
    edits = edits.withColumn("expires_at", policy.recent_window.after(F.col("at")))
    edits = with_bucket(
        with_bucket(edits, "at", seconds, "seen"), "expires_at", seconds, "old"
    )
    ledger = aggregate_edits(edits, "user_id", "seen", "old")
    periods = with_bucket(eligible_periods(ledger, policy), "starts", seconds, "first")
    periods = with_bucket(periods, "ends", seconds, "stop")
    eligible_instants = F.slice(
        long_array(seconds), F.expr("first + 1"), F.expr("stop - first")
    )
    return (
        periods.join(log.accounts, "user_id")
        .withColumn("instant", F.explode(eligible_instants))
        .selectExpr(*_ROLL_COLUMNS)
    )


def run_cohorts(
    log: EditLog, instants: Sequence[datetime], policy: Policy
) -> DataFrame:
    """Return the cohorts for a few run timestamps, using the full log, including later edits."""
    literals = list(map(seconds_literal, instants))
    recency_flags = (is_recent(literal, policy) for literal in literals)
    ledger = build_bucketed_ledger(log, policy, *recency_flags).withColumn(
        "instant", F.explode(F.array_distinct(F.array(*literals)))
    )
    activity = sum_activity(ledger, F.col("instant"), policy, ["instant"])
    eligibility_df = evaluate_eligibility(activity, log, F.col("instant"), policy)
    return eligibility_df.filter("eligible").selectExpr(*_ROLL_COLUMNS)
