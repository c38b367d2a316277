"""Voter lifecycle analysis: time to eligibility, retention and expiry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import (
    SECONDS_PER_DAY,
    to_utc_date,
    epoch_seconds,
    seconds_literal,
    utc_year,
)
from electorate.functions.numbers import long_array
from electorate.operators.activity import (
    get_account_edits,
    first_edits,
    filter_article_revisions,
)
from electorate.operators.distribution import summarize
from electorate.operators.eligibility import bots
from electorate.operators.skew import top_n_per_group
from electorate.operators.spells import (
    daily_periods,
    exact_periods,
    merge_periods,
    explode_recurring_dates,
)
from electorate.operators.voter_rolls import voter_rolls
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog


def time_to_eligibility(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Count newcomers and those who became eligible, with median days taken, by first-edit year."""
    as_of_seconds = epoch_seconds(as_of)
    newcomers = (
        first_edits(log)
        .selectExpr("user_id", "unix_seconds(first_edit) AS first_at")
        .filter(f"first_at <= {as_of_seconds}")
        .join(log.accounts, "user_id", "left_semi")
        .join(bots(log, policy), "user_id", "left_anti")
    )
    first_eligible = (
        exact_periods(log, policy)
        .filter(f"starts <= {as_of_seconds}")
        .groupBy("user_id")
        .agg(F.min("starts").alias("entered_at"))
    )
    wait_times = materialize(
        newcomers.join(first_eligible, "user_id", "left").select(
            utc_year(F.col("first_at")).alias("year"),
            F.expr(f"(entered_at - first_at) DIV {SECONDS_PER_DAY} AS value"),
        )
    )
    counts = wait_times.groupBy("year").agg(
        F.count("*").alias("newcomers"),
        F.count("value").alias("reached"),
        F.expr("count_if(value < 365) AS within_year"),
    )
    medians = summarize(wait_times, ["year"], [50]).selectExpr(
        "year", "double(p50) AS median_days"
    )
    return counts.join(medians, "year", "left")


def cohort_retention(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Compute retention of each year's new voters, measured yearly on ``as_of``'s month and day."""
    end_date = to_utc_date(as_of)
    retention_counts = (
        explode_recurring_dates(
            daily_periods(log, as_of, policy), end_date, every_months=12
        )
        .selectExpr("user_id", "bigint(year(date)) AS year")
        .withColumn("entry_year", F.min("year").over(Window.partitionBy("user_id")))
        .groupBy("entry_year", "year")
        .count()
        .groupBy("entry_year")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", "count"))).alias(
                "by_year"
            )
        )
    )
    return (
        retention_counts.withColumn(
            "year", F.expr(f"explode(sequence(entry_year, {end_date.year}))")
        )
        .selectExpr(
            "entry_year",
            "year",
            "by_year[entry_year] AS entered",
            "coalesce(by_year[year], 0) AS retained",
        )
        .withColumn("share", F.expr("retained / entered"))
    )


def eligibility_expiry(
    log: EditLog, as_of: datetime, policy: Policy, horizon_days: int = 90
) -> DataFrame:
    """Return when each voter's eligibility expires, assuming no further edits.

    ``edits_needed`` is the number of edits required to stay eligible for ``horizon_days``.
    Edits after ``as_of`` are ignored.
    """
    required_edits = policy.min_recent_edits
    if required_edits == 0:
        raise ValueError("Nobody lapses under a policy that asks for no recent edits")
    as_of_seconds = epoch_seconds(as_of)
    edits = filter_article_revisions(
        get_account_edits(voter_rolls(log, [as_of], policy), log), log, policy
    )
    # Null out later edits: a filter would be pushed down to the scan and reparse every timestamp.
    edits = edits.selectExpr("user_id", f"IF(at <= {as_of_seconds}, at, NULL) AS at")
    horizon_cutoff = policy.recent_window.before(
        seconds_literal(as_of) + horizon_days * SECONDS_PER_DAY
    )
    return (
        top_n_per_group(edits, ["user_id"], [F.desc_nulls_last("at")], required_edits)
        .groupBy("user_id")
        .agg(
            policy.recent_window.after(F.min("at")).alias("lapse"),
            F.count_if(F.col("at") <= horizon_cutoff).alias("edits_needed"),
        )
        .selectExpr(
            "user_id",
            "timestamp_seconds(lapse) AS lapses_at",
            f"(lapse - {as_of_seconds}) DIV {SECONDS_PER_DAY} AS days_left",
            "edits_needed",
        )
    )


def upcoming_voters(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return accounts that lack only tenure, and when they are eligible given no further edits."""
    as_of_seconds = epoch_seconds(as_of)
    pending_accounts = first_edits(log).filter(
        policy.tenure.after(F.unix_seconds("first_edit")) > as_of_seconds
    )
    account_revisions = materialize(
        get_account_edits(pending_accounts, log).select(log.revisions.columns)
    )
    periods = exact_periods(log.with_revisions(account_revisions).until(as_of), policy)
    return merge_periods(periods).selectExpr(
        "user_id",
        "timestamp_seconds(starts) AS starts_at",
        "timestamp_seconds(ends) AS lapses_at",
    )


def last_minute_voters(
    log: EditLog, opening_times: Sequence[datetime], policy: Policy, lead_days: int = 14
) -> DataFrame:
    """Return the accounts that were eligible when each vote opened but not ``lead_days`` earlier.

    ``since`` is the start of the current eligibility period, and ``is_debut`` is true if that
    period is the account's first.
    """
    lead_seconds = lead_days * SECONDS_PER_DAY
    periods = merge_periods(exact_periods(log, policy)).withColumn(
        "opening", F.explode(long_array(set(map(epoch_seconds, opening_times))))
    )
    # Of the periods overlapping the lead interval, none may cover its start, and the latest must
    # end after the vote opens.
    latest_period_aggs = (
        F.max(name).alias(name) for name in ("spell_no", "starts", "ends")
    )
    return (
        periods.filter(f"starts <= opening AND ends > opening - {lead_seconds}")
        .groupBy("user_id", "opening")
        .agg(F.min("starts").alias("earliest"), *latest_period_aggs)
        .filter(f"earliest > opening - {lead_seconds} AND ends > opening")
        .selectExpr(
            "timestamp_seconds(opening) AS as_of",
            "user_id",
            "timestamp_seconds(starts) AS since",
            "spell_no = 1 AS is_debut",
        )
    )
