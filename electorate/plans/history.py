"""Queries on eligibility over time. Each point in time uses only the edits made up to then."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.jobs import series
from electorate.operators import editing, history, lifecycle, past_flags, spells
from electorate.plans.defaults import RUN_INSTANT, VOTE_OPENINGS
from electorate.policy import CALENDAR_POLICY, DEFAULT_POLICY, Policy
from electorate.session import resolve_output_folder
from electorate.sources.extract import EditLog, read_table
from electorate.sources.series import published_points, read_series_lines


def eligibility_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute and store the daily voter count for the wiki's full history."""
    points = history.eligibility_history(EditLog.read(spark, data_dir), as_of, policy)
    return series.store_recomputed(
        points, resolve_output_folder(spark, output_dir), "recomputed_series"
    )


def history_with_past_flags(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute and store the series with point-in-time and current bot flags and namespaces."""
    change_logs = (
        read_table(spark, data_dir, table) for table in ("page_log", "membership_log")
    )
    points = past_flags.point_in_time_history(
        EditLog.read(spark, data_dir), *change_logs, as_of, policy
    )
    return series.store_recomputed(
        points, resolve_output_folder(spark, output_dir), "past_flags_series"
    )


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill gaps in the series caused by outages, leaving published points unchanged."""
    log = EditLog.read(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    series.import_points(read_series_lines(spark, data_dir), folder)
    return series.catch_up(log, folder, as_of, policy)


def series_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Detect faulty runs by comparing published points with a recomputation and the prior week."""
    points = published_points(read_series_lines(spark, data_dir))
    return history.audit_series(points, EditLog.read(spark, data_dir), as_of, policy)


def eligibility_spells(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the exact periods in which each account was eligible to vote."""
    return spells.eligibility_spells(EditLog.read(spark, data_dir), as_of, policy)


def cohort_turnover(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count how often eligibility was first gained, regained and lost in each month."""
    return history.cohort_turnover(EditLog.read(spark, data_dir), as_of, policy)


def statistics_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the report's edit statistics at the start of each month to track voter trends."""
    return history.statistics_history(EditLog.read(spark, data_dir), as_of, policy)


def calendar_rule_gap(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    fixed: Policy = DEFAULT_POLICY,
    calendar: Policy = CALENDAR_POLICY,
) -> DataFrame:
    """Compare the daily series under fixed-length and calendar-month intervals."""
    return history.calendar_rule_gap(
        EditLog.read(spark, data_dir), as_of, fixed, calendar
    )


def rule_cutoffs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    fixed: Policy = DEFAULT_POLICY,
    calendar: Policy = CALENDAR_POLICY,
) -> DataFrame:
    """Return each daily run's packed fixed and calendar cutoffs and the revisions between them."""
    return history.rule_cutoffs(EditLog.read(spark, data_dir), as_of, fixed, calendar)


def eligibility_expiry(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    horizon_days: int = 90,
) -> DataFrame:
    """Return each voter's expiry time without new edits, and the edits needed to stay eligible."""
    return lifecycle.eligibility_expiry(
        EditLog.read(spark, data_dir), as_of, policy, horizon_days
    )


def upcoming_voters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the accounts that fail only the tenure check, and when they become eligible."""
    return lifecycle.upcoming_voters(EditLog.read(spark, data_dir), as_of, policy)


def last_minute_voters(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = VOTE_OPENINGS,
    policy: Policy = DEFAULT_POLICY,
    lead_days: int = 14,
) -> DataFrame:
    """Find voters who qualified just before a vote opened, which can indicate canvassing."""
    return lifecycle.last_minute_voters(
        EditLog.read(spark, data_dir), instants, policy, lead_days
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute yearly voter retention, grouped by the year accounts first became eligible."""
    return lifecycle.cohort_retention(EditLog.read(spark, data_dir), as_of, policy)


def time_to_eligibility(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report how many accounts become eligible and how long it takes, by year of first edit."""
    return lifecycle.time_to_eligibility(EditLog.read(spark, data_dir), as_of, policy)


def edits_by_author_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Break down monthly edits by the author's eligibility at the time of the edit."""
    return editing.edits_by_author_status(EditLog.read(spark, data_dir), policy)
