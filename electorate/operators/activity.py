"""Aggregate revisions into per-account activity.

A *ledger* is the intermediate aggregate, with columns ``user_id, at, last_at, edits,
article_edits``. Each row summarises edits that fall on the same side of every relevant cutoff;
``at`` and ``last_at`` are the first and last edit times in epoch seconds. Revisions are
pre-aggregated map-side before the shuffle, so a high-volume author contributes only one row per
time bucket and task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import next_run_date, seconds_literal, utc_date
from electorate.operators.skew import prepare_skew_join_lookup, without_broadcast
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog


def revisions_with_epoch_seconds(log: EditLog) -> DataFrame:
    """Return the revisions with their timestamp in epoch seconds as ``at``."""
    return log.revisions.withColumn("at", F.unix_seconds("rev_timestamp"))


def with_namespace(revisions: DataFrame, log: EditLog) -> DataFrame:
    """Add ``page_namespace``, which is null for revisions with no matching page."""
    pages = log.wiki_pages.selectExpr("page_id AS rev_page", "page_namespace")
    return log.hot_keys.join(revisions, pages, "rev_page", "left")


def article_pages(log: EditLog, policy: Policy) -> DataFrame:
    """Return the ``rev_page`` values that count as articles."""
    is_article = F.col("page_namespace").isin(*policy.namespaces)
    return log.wiki_pages.filter(is_article).selectExpr("page_id AS rev_page")


def filter_article_revisions(
    revisions: DataFrame, log: EditLog, policy: Policy
) -> DataFrame:
    """Keep only revisions of article pages."""
    return log.hot_keys.join(revisions, article_pages(log, policy), "rev_page")


def with_article_flag(
    revisions: DataFrame,
    log: EditLog,
    policy: Policy,
    small_tasks: bool = False,
    busy_in_place: bool = False,
) -> DataFrame:
    """Add ``is_article``, keeping non-article and orphaned revisions as they count towards tenure.

    With ``busy_in_place`` the revisions are scanned twice, and those of hot pages are not shuffled.
    """
    articles = article_pages(log, policy).withColumn("is_article", F.lit(True))
    hot_keys = log.hot_keys
    if busy_in_place:
        flagged = hot_keys.join_busy_in_place(revisions, articles, "rev_page", "left")
    else:
        flagged = hot_keys.join(
            revisions, articles, "rev_page", "left", small_tasks=small_tasks
        )
    return flagged.fillna({"is_article": False})


def account_actors(log: EditLog) -> DataFrame:
    """Map each non-anonymous ``rev_actor`` to its ``user_id``."""
    registered_actors = log.actors.filter("actor_user IS NOT NULL")
    return registered_actors.selectExpr(
        "actor_id AS rev_actor", "actor_user AS user_id"
    )


def join_actors(accounts: DataFrame, log: EditLog) -> DataFrame:
    """Join ``accounts`` to their actors, repeating each row once per matching ``rev_actor``."""
    actors = account_actors(log)
    if not log.hot_keys.may_broadcast(actors):
        actors = without_broadcast(actors)
    return actors.join(prepare_skew_join_lookup(accounts), "user_id")


def get_account_edits(accounts: DataFrame, log: EditLog) -> DataFrame:
    """Return the revisions made by ``accounts``, with ``at`` and ``user_id`` added.

    Their actors are materialized first so that a small set can filter the log without a shuffle.
    Otherwise the join sorts every revision, so its task count scales with the size of the log.
    """
    actors = materialize(join_actors(accounts.select("user_id"), log))
    return log.hot_keys.join(
        revisions_with_epoch_seconds(log), actors, "rev_actor", small_tasks=True
    )


def is_hot_account(log: EditLog) -> Column:
    """Check whether ``user_id`` is a hot key whose edits need pre-aggregating before a shuffle."""
    hot_user_ids = log.hot_keys.busy_owners(account_actors(log), "rev_actor", "user_id")
    return F.col("user_id").isin(hot_user_ids) if hot_user_ids else F.lit(False)


def to_ledger_entries(edits: DataFrame) -> DataFrame:
    """Convert ``edits`` to the ledger schema, with one row per edit."""
    return edits.selectExpr(
        "user_id",
        "at",
        "at AS last_at",
        "1L AS edits",
        "bigint(is_article) AS article_edits",
    )


def aggregate_edits(edits: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate revisions with ``at`` and ``is_article`` into ledger rows, grouped by ``keys``."""
    return edits.groupBy(*keys).agg(
        F.min("at").alias("at"),
        F.max("at").alias("last_at"),
        F.count("*").alias("edits"),
        F.count_if("is_article").alias("article_edits"),
    )


def merge_entries(ledger: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up a ledger to one row per combination of ``keys``."""
    sums = (F.sum(name).alias(name) for name in ("edits", "article_edits"))
    time_bounds = F.min("at").alias("at"), F.max("last_at").alias("last_at")
    return ledger.groupBy(*keys).agg(*time_bounds, *sums)


def build_bucketed_ledger(log: EditLog, policy: Policy, *buckets: Column) -> DataFrame:
    """Build a ledger grouped by actor and a small number of time ``buckets``.

    Accounts are joined after aggregation, once each hot actor has been reduced to a few rows.
    """
    flagged = with_article_flag(revisions_with_epoch_seconds(log), log, policy)
    return aggregate_edits(flagged, "rev_actor", *buckets).join(
        account_actors(log), "rev_actor"
    )


def daily_time_buckets(as_of: datetime) -> tuple[Column, Column]:
    """Return time bucket columns aligned with the cutoffs of every daily run.

    Buckets end at the run's time of day and at midnight, where calendar cutoffs can fall.
    """
    return next_run_date(F.col("at"), as_of).alias("run_day"), utc_date(
        F.col("at")
    ).alias("day")


def is_recent(instant: Column, policy: Policy) -> Column:
    """Check whether ``at`` is strictly after the start of the recent window.

    There is no upper bound, so edits after ``instant`` also match.
    """
    return F.col("at") > policy.recent_window.before(instant)


def sum_activity(
    ledger: DataFrame, instant: Column, policy: Policy, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``edits, article_edits, recent_edits, first_at, last_at`` per account and ``keys``."""
    recent_edits = F.when(is_recent(instant, policy), F.col("article_edits")).otherwise(
        0
    )
    return ledger.groupBy("user_id", *keys).agg(
        F.sum("edits").alias("edits"),
        F.sum("article_edits").alias("article_edits"),
        F.sum(recent_edits).alias("recent_edits"),
        F.min("at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def activity_at(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Compute the activity of every ``user_id`` with an edit in a single pass over the log."""
    instant = seconds_literal(as_of)
    ledger = build_bucketed_ledger(log, policy, is_recent(instant, policy))
    return sum_activity(ledger, instant, policy)


def edit_totals(log: EditLog, policy: Policy) -> DataFrame:
    """Return all-time ``edits`` and ``article_edits`` for every ``user_id`` with an edit."""
    return (
        with_article_flag(log.revisions, log, policy)
        .groupBy("rev_actor")
        .agg(
            F.count("*").alias("edits"), F.count_if("is_article").alias("article_edits")
        )
        .join(account_actors(log), "rev_actor")
        .groupBy("user_id")
        .agg(
            F.sum("edits").alias("edits"), F.sum("article_edits").alias("article_edits")
        )
    )


def account_activity(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return edit counts and first and last edit times for every known account with an edit."""
    return (
        activity_at(log, as_of, policy)
        .join(log.accounts, "user_id", "left_semi")
        .selectExpr(
            "user_id",
            "edits",
            "article_edits",
            "recent_edits AS recent_article_edits",
            "timestamp_seconds(first_at) AS first_edit",
            "timestamp_seconds(last_at) AS last_edit",
        )
    )


def first_edits(log: EditLog) -> DataFrame:
    """Return the ``first_edit`` time on any page per ``user_id`` in the actors table."""
    return (
        log.revisions.groupBy("rev_actor")
        .agg(F.min("rev_timestamp").alias("first_edit"))
        .join(account_actors(log), "rev_actor")
        .groupBy("user_id")
        .agg(F.min("first_edit").alias("first_edit"))
    )
