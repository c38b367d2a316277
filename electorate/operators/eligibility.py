"""Voting eligibility as evaluated by a daily run. Edits made after the run starts also count."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import seconds_literal
from electorate.functions.packed_time import unpack_time
from electorate.operators.activity import (
    account_actors,
    activity_at,
    edit_totals,
    filter_article_revisions,
)
from electorate.operators.skew import filter_by_keys
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.sources.extract import EditLog

COUNTER = "user_editcount"
ALL_TIME = "user_editcount_ns0_all_time"
LAST_YEAR = "user_editcount_ns0_last_year"
EDIT_COUNTS = (COUNTER, ALL_TIME, LAST_YEAR)

COHORT_SCHEMA = (
    f"user_id BIGINT, user_name STRING, {COUNTER} BIGINT, user_registration STRING, "
    f"{LAST_YEAR} BIGINT, {ALL_TIME} BIGINT, registration TIMESTAMP, pseudo_registration TIMESTAMP"
)

ELIGIBILITY_CHECKS = ("counter_ok", "recent_ok", "not_bot", "tenure_ok", "lifetime_ok")

_ACCOUNT_COLUMNS = ("user_id", "user_name", COUNTER, "user_registration")


def bot_memberships(log: EditLog, policy: Policy) -> DataFrame:
    """Return the ``memberships`` rows for excluded groups, including duplicate and null users."""
    return log.memberships.filter(F.col("ug_group").isin(*policy.excluded_groups))


def bots(log: EditLog, policy: Policy) -> DataFrame:
    """Return the distinct ``user_id`` values in any excluded group."""
    return (
        bot_memberships(log, policy)
        .selectExpr("ug_user AS user_id")
        .dropna()
        .distinct()
    )


def with_bot_flag(df: DataFrame, log: EditLog, policy: Policy) -> DataFrame:
    """Add ``is_bot`` for each row's ``user_id``."""
    bot_flags = bots(log, policy).withColumn("is_bot", F.lit(True))
    return df.join(bot_flags, "user_id", "left").fillna({"is_bot": False})


def meets_counter_threshold(policy: Policy) -> Column:
    """Check the stored edit counter against the minimum. It is never recomputed, and null fails."""
    return F.isnotnull(COUNTER) & (F.col(COUNTER) >= policy.min_total_edits)


def meets_tenure_cutoff(
    edited_at: Column, as_of_seconds: Column, policy: Policy
) -> Column:
    """Check whether an edit was made at or before the tenure cutoff for ``as_of_seconds``."""
    return edited_at <= policy.tenure.before(as_of_seconds)


def candidate_accounts(log: EditLog, policy: Policy) -> DataFrame:
    """Return accounts that pass the counter and bot checks, which do not depend on revisions."""
    counter_qualified = log.accounts.filter(meets_counter_threshold(policy)).select(
        "user_id"
    )
    return counter_qualified.join(bots(log, policy), "user_id", "left_anti")


def evaluate_eligibility(
    activity: DataFrame, log: EditLog, as_of_seconds: Column, policy: Policy
) -> DataFrame:
    """Return every account with its activity, a flag per eligibility check, and ``eligible``."""
    checks = {
        "counter_ok": meets_counter_threshold(policy),
        "recent_ok": F.col("recent_edits") >= policy.min_recent_edits,
        "not_bot": ~F.col("is_bot"),
        "tenure_ok": F.isnotnull("first_at")
        & meets_tenure_cutoff(F.col("first_at"), as_of_seconds, policy),
        "lifetime_ok": F.col("article_edits") >= policy.min_total_edits,
    }
    accounts = log.accounts.join(activity, "user_id", "left")
    return (
        with_bot_flag(accounts, log, policy)
        .fillna(0, [name for name in activity.columns if name.endswith("edits")])
        .withColumns(checks)
        .withColumn("eligible", F.expr(" AND ".join(ELIGIBILITY_CHECKS)))
    )


def evaluate_eligibility_at(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Evaluate every account's eligibility for the run at ``as_of``."""
    return evaluate_eligibility(
        activity_at(log, as_of, policy), log, seconds_literal(as_of), policy
    )


def select_cohort(eligibility: DataFrame) -> DataFrame:
    """Return the eligible accounts with the columns of ``COHORT_SCHEMA``.

    ``pseudo_registration`` falls back to the first edit when no registration is recorded.
    A malformed registration fails the job, but only if its account is eligible.
    """
    # Recheck ``eligible`` so that predicate pushdown of a caller's filter cannot parse the
    # registrations of ineligible accounts.
    should_parse = F.expr("eligible AND user_registration != ''")
    return (
        eligibility.filter("eligible")
        .withColumn(
            "registration", F.when(should_parse, unpack_time("user_registration"))
        )
        .selectExpr(
            *_ACCOUNT_COLUMNS,
            f"recent_edits AS {LAST_YEAR}",
            f"article_edits AS {ALL_TIME}",
            "registration",
            "coalesce(registration, timestamp_seconds(first_at)) AS pseudo_registration",
        )
    )


def cohort(log: EditLog, as_of: datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the accounts eligible to vote according to the run at ``as_of``."""
    return select_cohort(evaluate_eligibility_at(log, as_of, policy))


def eligibility_report(eligibility: DataFrame, policy: Policy) -> DataFrame:
    """Return each account's check results and the number of article edits it still needs."""
    return eligibility.selectExpr(
        "user_id",
        *ELIGIBILITY_CHECKS,
        "eligible",
        f"greatest({policy.min_recent_edits} - recent_edits, 0) AS recent_short",
        f"greatest({policy.min_total_edits} - article_edits, 0) AS lifetime_short",
    )


def recent_edit_counts(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Count recent article edits for accounts that pass the counter and recent-edit checks.

    Bots are included. Edits before the recent window are not read.
    """
    recent_log = log.after(policy.recent_window.before(seconds_literal(as_of)))
    counts = (
        filter_article_revisions(recent_log.revisions, recent_log, policy)
        .groupBy("rev_actor")
        .count()
        .join(account_actors(log), "rev_actor")
        .groupBy("user_id")
        .agg(F.sum("count").alias(LAST_YEAR))
    )
    counter_qualified = log.accounts.filter(meets_counter_threshold(policy)).join(
        counts, "user_id", "left"
    )
    return counter_qualified.fillna({LAST_YEAR: 0}).filter(
        F.col(LAST_YEAR) >= policy.min_recent_edits
    )


def lifetime_edit_counts(log: EditLog, policy: Policy) -> DataFrame:
    """Return the nonzero lifetime article edit counts of accounts that pass the counter check."""
    return (
        edit_totals(log, policy)
        .filter("article_edits > 0")
        .join(
            log.accounts.filter(meets_counter_threshold(policy)), "user_id", "left_semi"
        )
        .selectExpr("user_id", f"article_edits AS {ALL_TIME}")
    )


def tenured_accounts(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return the accounts that pass the counter and tenure checks. The page table is not read."""
    tenure_revisions = log.through(
        policy.tenure.before(seconds_literal(as_of))
    ).revisions
    tenured_actors = filter_by_keys(account_actors(log), tenure_revisions, "rev_actor")
    counter_qualified = log.accounts.filter(meets_counter_threshold(policy)).select(
        "user_id"
    )
    return filter_by_keys(counter_qualified, tenured_actors, "user_id")


def funnel(eligibility: DataFrame, log: EditLog, policy: Policy) -> DataFrame:
    """Count the rows (``cnt``) for each ``stage`` applied independently, and the final result."""
    stages = {
        "recent": "recent_ok",
        "tenured": "tenure_ok",
        "any_article_edit": "article_edits > 0",
        "lifetime": "lifetime_ok",
        "eligible": "eligible",
    }
    counts = eligibility.filter("counter_ok").selectExpr(
        *(f"count_if({condition}) AS {stage}" for stage, condition in stages.items())
    )
    bot_row_count = bot_memberships(log, policy).selectExpr(
        "'bot_rows' AS stage", "count(*) AS cnt"
    )
    return counts.unpivot([], list(stages), "stage", "cnt").unionByName(bot_row_count)


def group_eligibility(eligibility: DataFrame, log: EditLog) -> DataFrame:
    """Count known accounts, voters and accounts failing only the bot check, per user group."""
    other_checks_sql = " AND ".join(
        check for check in ELIGIBILITY_CHECKS if check != "not_bot"
    )
    return (
        log.memberships.selectExpr("ug_user", "ug_group")
        .distinct()
        .join(eligibility, F.expr("ug_user = user_id"), "left")
        .groupBy("ug_group")
        .agg(
            F.count("user_id").alias("group_size"),
            F.count_if("eligible").alias("eligible"),
            F.expr(f"count_if(is_bot AND {other_checks_sql})").alias("barred_as_bot"),
        )
        .withColumn("share", F.try_divide("eligible", "group_size"))
    )
