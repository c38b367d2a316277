"""Incrementally refresh a stored cohort from the change feeds, without re-attributing the full log.

The extract's edits are aggregated into a ledger once. A refresh subtracts the old contributions of
the revisions affected by the feeds and adds their new contributions. Unaffected revisions are only
scanned to find each author's earliest timestamp.
"""

import hashlib
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.functions.instants import (
    SECONDS_PER_DAY,
    epoch_seconds,
    seconds_literal,
)
from electorate.jobs.merges import newest_changes
from electorate.operators.activity import (
    account_actors,
    article_pages,
    build_bucketed_ledger,
    daily_time_buckets,
    is_recent,
    revisions_with_epoch_seconds,
)
from electorate.operators.eligibility import (
    ALL_TIME,
    COHORT_SCHEMA,
    LAST_YEAR,
    select_cohort,
)
from electorate.operators.pruning import perhaps_among
from electorate.operators.skew import prepare_skew_join_lookup
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sinks.outputs import publish_table
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.extract import EditLog
from electorate.sources.feeds import check_revision_feed, sound_revisions

LEDGER_SCHEMA = (
    "user_id BIGINT, at BIGINT, last_at BIGINT, edits BIGINT, article_edits BIGINT"
)


def cohort_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned cohort table, keyed by ``user_id``."""
    return VersionedTable(spark, f"{output_dir}/cohort", COHORT_SCHEMA, ["user_id"])


def get_or_build_ledger(
    log: EditLog,
    output_dir: str,
    extracted_at: datetime,
    as_of: datetime,
    policy: Policy,
) -> DataFrame:
    """Load or build the extract's ledger, valid for ``extracted_at``, ``as_of`` and later runs.

    The cache key is a hash of the input files and settings, so no other extract can reuse it.
    """
    earliest = min(extracted_at, as_of, key=epoch_seconds)
    tables = (log.stored_revisions, log.wiki_pages, log.actors)
    input_files = [sorted(table.inputFiles()) for table in tables]
    time_params = (
        epoch_seconds(extracted_at),
        epoch_seconds(earliest),
        epoch_seconds(as_of) % SECONDS_PER_DAY,
    )
    cache_key = hashlib.sha256(
        repr((input_files, time_params, policy)).encode()
    ).hexdigest()[:16]
    table = VersionedTable(
        log.accounts.sparkSession, f"{output_dir}/ledgers/{cache_key}", LEDGER_SCHEMA
    )
    if not table.exists():
        needs_daily_grain = is_recent(seconds_literal(earliest), policy)
        buckets = [
            F.when(needs_daily_grain, bucket) for bucket in daily_time_buckets(as_of)
        ]
        buckets.append(is_recent(seconds_literal(extracted_at), policy))
        table.replace(build_bucketed_ledger(log, policy, *buckets))
    return table.read()


def activity_with_feeds(
    log: EditLog,
    ledger: DataFrame,
    revision_feed: DataFrame,
    page_feed: DataFrame,
    as_of: datetime,
    policy: Policy,
) -> DataFrame:
    """Return ``user_id, article_edits, recent_edits, first_at`` with both feeds applied to ``log``.

    ``ledger`` must be built from ``log``, and the feeds must cover all changes since its extraction.
    """
    valid_revisions = materialize(
        sound_revisions(check_revision_feed(revision_feed)).drop("logged_at")
    )
    page_changes = materialize(newest_changes(page_feed).drop("change_id"))
    is_affected = _is_possibly_affected(log, valid_revisions, page_changes, policy)
    log_before = log.with_revisions(materialize(log.revisions.filter(is_affected)))
    unchanged_pages = log.wiki_pages.join(page_changes, "page_id", "left_anti")
    pages = unchanged_pages.unionByName(
        page_changes.filter("page_namespace IS NOT NULL")
    )
    revisions = log_before.revisions.join(
        valid_revisions, "rev_id", "left_anti"
    ).unionByName(valid_revisions)
    log_after = replace(log, wiki_pages=prepare_skew_join_lookup(pages)).with_revisions(
        materialize(revisions)
    )

    recent = is_recent(seconds_literal(as_of), policy)
    retractions, additions = (
        build_bucketed_ledger(subset, policy, recent)
        for subset in (log_before, log_after)
    )
    unaffected_first_edits = (
        revisions_with_epoch_seconds(log)
        .filter(~is_affected)
        .groupBy("rev_actor")
        .agg(F.min("at").alias("at"))
        .join(account_actors(log), "rev_actor")
    )
    # Counts can be retracted but a minimum can't, so recompute first_at from the remaining revisions.
    contributions = (
        ledger.selectExpr("user_id", "at", "article_edits", "bigint(NULL) AS first_at")
        .union(retractions.selectExpr("user_id", "at", "-article_edits", "NULL"))
        .union(additions.selectExpr("user_id", "at", "article_edits", "at"))
        .union(unaffected_first_edits.selectExpr("user_id", "at", "0", "at"))
    )
    return contributions.groupBy("user_id").agg(
        F.sum("article_edits").alias("article_edits"),
        F.sum(F.when(recent, F.col("article_edits"))).alias("recent_edits"),
        F.min("first_at").alias("first_at"),
    )


def refresh_cohort(
    eligibility: DataFrame, output_dir: str, as_of: datetime
) -> DataFrame:
    """Update the stored cohort to match ``eligibility`` at ``as_of``, merging only changed rows.

    Publishes and returns the users who ``joined``, ``left`` or ``stayed``, with their article edit
    counts. The first attempt snapshots the previous membership, so reruns report the same changes.
    """
    spark = eligibility.sparkSession
    run_id = epoch_seconds(as_of)
    table = cohort_table(spark, output_dir)
    stored_cohort = table.read()
    previous_members = VersionedTable(
        spark, f"{output_dir}/members_before/{run_id}", "user_id BIGINT"
    )
    if not previous_members.exists():
        previous_members.replace(stored_cohort)
    affected_users = materialize(
        eligibility.join(
            previous_members.read().withColumn("was_member", F.lit(True)),
            "user_id",
            "full",
        )
        .fillna(False, ["eligible", "was_member"])
        .filter("eligible OR was_member")
    )
    changes = affected_users.selectExpr(
        "user_id",
        "IF(eligible, IF(was_member, 'stayed', 'joined'), 'left') AS change",
        f"zeroifnull(article_edits) AS {ALL_TIME}",
        f"zeroifnull(recent_edits) AS {LAST_YEAR}",
    )
    published_changes = publish_table(changes, output_dir, f"cohort_changes/{run_id}")
    removed_members = stored_cohort.join(
        affected_users.filter("eligible"), "user_id", "left_anti"
    )
    table.merge(
        select_cohort(affected_users)
        .subtract(stored_cohort)
        .unionByName(
            removed_members.withColumn("has_left", F.lit(True)),
            allowMissingColumns=True,
        ),
        delete_where=F.col("has_left"),
    )
    return published_changes


def _is_possibly_affected(
    log: EditLog, valid_revisions: DataFrame, page_changes: DataFrame, policy: Policy
) -> Column:
    """Build a predicate for revisions that were redelivered or whose page changed article status.

    It matches all such revisions but may include false positives.
    """
    max_rev_id = log.stored_revisions.agg(F.max("rev_id")).scalar()
    redelivered_ids = materialize(
        valid_revisions.select("rev_id").filter(F.col("rev_id") <= max_rev_id)
    )
    is_article = F.col("page_namespace").isin(*policy.namespaces).eqNullSafe(True)
    reclassified_pages = materialize(
        page_changes.join(
            article_pages(log, policy), F.expr("page_id = rev_page"), "left"
        )
        .filter(is_article != F.isnotnull("rev_page"))
        .selectExpr("page_id AS rev_page")
    )
    return perhaps_among(redelivered_ids, "rev_id") | perhaps_among(
        reclassified_pages, "rev_page"
    )
