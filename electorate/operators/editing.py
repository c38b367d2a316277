"""Edit-level analysis: author attribution, activity by namespace and burst detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import (
    SECONDS_PER_DAY,
    seconds_literal,
    utc_month,
    utc_year,
)
from electorate.operators.activity import (
    join_actors,
    get_account_edits,
    is_recent,
    revisions_with_epoch_seconds,
    with_article_flag,
    with_namespace,
)
from electorate.operators.eligibility import meets_tenure_cutoff, with_bot_flag
from electorate.operators.spells import exact_periods, merge_periods
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog


def attribute_edits(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return each revision by a known account with its namespace and recency and tenure flags."""
    as_of_seconds = seconds_literal(as_of)
    is_article = F.isnotnull("page_namespace") & F.col("page_namespace").isin(
        *policy.namespaces
    )
    authors = _known_authors(log, policy)
    edits = log.hot_keys.join_busy_in_place(
        revisions_with_epoch_seconds(log), authors, "rev_actor"
    )
    return with_namespace(edits, log).select(
        "rev_id",
        "user_id",
        F.col("rev_page").alias("page_id"),
        "page_namespace",
        F.timestamp_seconds("at").alias("edited_at"),
        is_article.alias("is_article"),
        is_recent(as_of_seconds, policy).alias("is_recent"),
        meets_tenure_cutoff(F.col("at"), as_of_seconds, policy).alias("gives_tenure"),
        "is_bot",
    )


def edits_by_author_status(log: EditLog, policy: Policy) -> DataFrame:
    """Count revisions per month and author status at the time of the edit.

    The status is ``no_account``, ``bot``, ``eligible`` or ``not_eligible``.
    """
    periods = join_actors(merge_periods(exact_periods(log, policy)), log)
    periods = materialize(periods.select("rev_actor", "starts", "ends"))
    authors = _known_authors(log, policy)
    revisions = log.hot_keys.join_busy_in_place(
        revisions_with_epoch_seconds(log), authors, "rev_actor", "left"
    )
    # An account's periods are disjoint, and at most ``min_recent_edits`` end per recent window.
    revisions = log.hot_keys.join(
        revisions, periods, "rev_actor", "left", also="starts <= at AND at < ends"
    )
    status = F.expr("""CASE
        WHEN user_id IS NULL THEN 'no_account'
        WHEN is_bot THEN 'bot'
        WHEN starts IS NOT NULL THEN 'eligible'
        ELSE 'not_eligible' END""")
    classified = revisions.withColumns(
        {"month": utc_month(F.col("at")), "status": status}
    )
    # Count article edits separately: shuffling by page would spread each actor's edits across
    # partitions and weaken the partial aggregation by actor.
    article_counts = materialize(
        with_article_flag(classified, log, policy, small_tasks=True)
        .groupBy("month", "status")
        .agg(F.count_if("is_article").alias("article_revisions"))
    )
    return (
        classified.groupBy("rev_actor", "month", "status")
        .count()
        .groupBy("month", "status")
        .agg(F.sum("count").alias("revision_count"), F.count("*").alias("actor_count"))
        # An inner join would push a not-null filter down to the scan and reparse every timestamp.
        .join(article_counts, ["month", "status"], "left")
        .select("month", "status", "revision_count", "article_revisions", "actor_count")
    )


def namespace_activity(cohort: DataFrame, log: EditLog) -> DataFrame:
    """Return the cohort's edit count and exact member and page counts by year and namespace.

    Totals are labelled ``all``. Pages absent from the page table get the namespace ``missing``.
    """
    edits = get_account_edits(cohort, log).withColumn("year", utc_year(F.col("at")))
    year_and_total = F.expr("explode(array(string(year), 'all'))")
    namespace_and_total = F.expr(
        "explode(array(ifnull(string(page_namespace), 'missing'), 'all'))"
    )
    member_counts = (
        with_namespace(edits, log)
        .groupBy("year", "page_namespace", "user_id")
        .count()
        .withColumn("year", year_and_total)
        .withColumn("namespace", namespace_and_total)
        .groupBy("year", "namespace")
        .agg(
            F.sum("count").alias("edits"), F.count_distinct("user_id").alias("members")
        )
    )
    yearly_pages = (
        edits.select("year", "rev_page").withColumn("year", year_and_total).distinct()
    )
    # Each page belongs to one namespace, so distinct page counts are additive across namespaces.
    page_counts = (
        with_namespace(yearly_pages, log)
        .groupBy("year", "page_namespace")
        .count()
        .withColumn("namespace", namespace_and_total)
        .groupBy("year", "namespace")
        .agg(F.sum("count").alias("page_count"))
    )
    return member_counts.join(page_counts, ["year", "namespace"])


def find_suspected_bots(
    cohort: DataFrame, log: EditLog, burst_seconds: int = 600, min_burst_edits: int = 50
) -> DataFrame:
    """Return the peak burst of members with at least ``min_burst_edits`` in ``burst_seconds``."""
    members = materialize(cohort.select("user_id", "user_name"))
    edits_per_second = (
        get_account_edits(members, log)
        .groupBy("user_id", "at")
        .agg(F.count("*").alias("edits"))
    )
    # Partition by account and day. Each partition overlaps the start of the next day to catch
    # bursts that cross the boundary.
    bucket_seconds = max(SECONDS_PER_DAY, burst_seconds)
    edit_day_sql = f"floor(at / {bucket_seconds})"
    day_buckets = F.expr(
        f"explode(sequence(floor((at - {burst_seconds - 1}) / {bucket_seconds}), {edit_day_sql}))"
    )
    user_day_window = Window.partitionBy("user_id", "day").orderBy("at")

    def cumulative_edits(offset: int) -> Column:
        return F.sum("edits").over(
            user_day_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        edits_per_second.withColumn("day", day_buckets)
        .withColumn(
            "burst",
            cumulative_edits(burst_seconds - 1) - cumulative_edits(0) + F.col("edits"),
        )
        .filter(f"day = {edit_day_sql} AND burst >= {min_burst_edits}")
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_edits"),
            F.expr("timestamp_seconds(max_by(at, struct(burst, -at))) AS peak_start"),
        )
        .join(members, "user_id")
        .select("user_id", "user_name", "peak_edits", "peak_start")
    )


def _known_authors(log: EditLog, policy: Policy) -> DataFrame:
    """Return each ``rev_actor`` that maps to an account, with ``user_id`` and ``is_bot``."""
    return materialize(
        join_actors(with_bot_flag(log.accounts.select("user_id"), log, policy), log)
    )
