"""Queries on the voting rule: eligibility results and the intermediate steps behind them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.operators import activity, editing, eligibility, proposals, voter_rolls
from electorate.operators.eligibility import evaluate_eligibility_at
from electorate.plans.defaults import LEAP_RUNS, RUN_INSTANT, VOTE_OPENINGS
from electorate.policy import CALENDAR_POLICY, DEFAULT_POLICY, Policy
from electorate.sources.extract import EditLog


def eligible_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the cohort: accounts that pass all five checks, with edit counts and registration."""
    return eligibility.cohort(EditLog.read(spark, data_dir), as_of, policy)


def eligibility_funnel(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the row count at each stage of the eligibility rule."""
    log = EditLog.read(spark, data_dir)
    return eligibility.funnel(evaluate_eligibility_at(log, as_of, policy), log, policy)


def gate_verdicts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each account's eligibility, failed checks and edit shortfall."""
    eligibility_df = evaluate_eligibility_at(
        EditLog.read(spark, data_dir), as_of, policy
    )
    return eligibility.eligibility_report(eligibility_df, policy)


def recent_edit_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return accounts with enough recent article edits, before bot, tenure and lifetime checks."""
    return eligibility.recent_edit_counts(EditLog.read(spark, data_dir), as_of, policy)


def lifetime_edit_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count all-time article edits for each account whose stored counter meets the threshold."""
    return eligibility.lifetime_edit_counts(EditLog.read(spark, data_dir), policy)


def tenured_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the accounts that pass both the stored counter and tenure checks."""
    return eligibility.tenured_accounts(EditLog.read(spark, data_dir), as_of, policy)


def group_members(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the distinct user IDs in the policy's excluded groups, which fail the bot check."""
    return eligibility.bots(EditLog.read(spark, data_dir), policy)


def first_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest edit, used for tenure and as a proxy for registration time."""
    return activity.first_edits(EditLog.read(spark, data_dir))


def attribute_edits(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the fact table for all counts: each edit with its account, namespace and status."""
    return editing.attribute_edits(EditLog.read(spark, data_dir), as_of, policy)


def account_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate edits to one row per account, with the inputs to the three edit-based checks."""
    return activity.account_activity(EditLog.read(spark, data_dir), as_of, policy)


def group_eligibility(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count eligible accounts and accounts that fail only the bot check, per user group."""
    log = EditLog.read(spark, data_dir)
    return eligibility.group_eligibility(
        evaluate_eligibility_at(log, as_of, policy), log
    )


def point_in_time_cohorts(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = VOTE_OPENINGS,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the accounts that were eligible at the start of each past vote."""
    return voter_rolls.voter_rolls(EditLog.read(spark, data_dir), instants, policy)


def calendar_cohort(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = LEAP_RUNS,
    policy: Policy = CALENDAR_POLICY,
) -> DataFrame:
    """Return the cohorts for several runs, using calendar months instead of fixed day counts."""
    cohorts = voter_rolls.run_cohorts(EditLog.read(spark, data_dir), instants, policy)
    return cohorts.drop("user_name")


def policy_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    grid: proposals.ParameterGrid = proposals.DEFAULT_GRID,
) -> DataFrame:
    """Return the cohort size, gains and losses for each proposed policy in a parameter grid."""
    return proposals.policy_sweep(EditLog.read(spark, data_dir), as_of, policy, grid)
