"""Resolve each revision's page namespace as of the time the revision was logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.operators.ordering import with_range_blocks, with_running_max
from electorate.operators.skew import prepare_skew_join_lookup
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.feeds import check_revision_feed, page_changes, sound_revisions
from electorate.streaming.batches import process_available_batches

_PAGES_SCHEMA = "page_id BIGINT, page_namespace INT"
_CHANGES_SCHEMA = f"change_id BIGINT, {_PAGES_SCHEMA}, logged_at TIMESTAMP"
_MATCHES_SCHEMA = "rev_id BIGINT, rev_page BIGINT, logged_at TIMESTAMP, namespace_then INT, namespace_now INT"


def match_namespaces(
    revisions: DataFrame, changes: DataFrame, pages: DataFrame
) -> DataFrame:
    """Add ``namespace_then`` and ``namespace_now`` to rows with ``rev_page`` and ``logged_at``.

    This as-of join uses the page's highest ``change_id`` at or before ``logged_at``, falling back
    to ``pages``. Changes and revisions share one timeline per page, sorted in range blocks, so
    a hot page causes neither a straggler task nor a cross product of its revisions and changes.
    """
    events_df = materialize(
        changes.withColumnRenamed("page_id", "rev_page")
        .selectExpr(
            "rev_page", "logged_at", "struct(change_id, page_namespace) AS change"
        )
        .unionByName(
            revisions.select("rev_page", "logged_at"), allowMissingColumns=True
        )
        .groupBy("rev_page", "logged_at")
        .agg(F.max("change").alias("change"))
        .withColumn("micros", F.unix_micros("logged_at"))
    )
    blocks_df = with_range_blocks(events_df, "micros")
    timeline_df = with_running_max(blocks_df, ["rev_page"], "micros", "change")
    snapshot_df = pages.withColumnRenamed("page_id", "rev_page")

    def build_namespace_expr(change_col: str) -> str:
        return f"IF({change_col} IS NULL, page_namespace, {change_col}.page_namespace)"

    return (
        revisions.join(timeline_df, ["rev_page", "logged_at"])
        .join(prepare_skew_join_lookup(snapshot_df), "rev_page", "left")
        .selectExpr(
            *revisions.columns,
            f"{build_namespace_expr('change_so_far')} AS namespace_then",
            f"{build_namespace_expr('change_overall')} AS namespace_now",
        )
    )


def update_namespaces(
    revision_feed: DataFrame,
    page_feed: DataFrame,
    pages: DataFrame,
    state_dir: str,
    policy: Policy,
) -> DataFrame:
    """Update each valid revision's as-of and current namespace from the two raw feed streams.

    Each batch resolves its own revisions and recomputes the stored revisions of changed pages.
    All state, including a snapshot of ``pages``, is sorted by page so that lookups can skip
    unrelated data. ``reclassified`` is true if the page was an article at exactly one of the two
    times.
    """
    spark = pages.sparkSession
    changes_table = VersionedTable(
        spark, f"{state_dir}/page_changes", _CHANGES_SCHEMA, sorted_by="page_id"
    )
    pages_table = VersionedTable(
        spark, f"{state_dir}/pages", _PAGES_SCHEMA, sorted_by="page_id"
    )
    matches_table = VersionedTable(
        spark,
        f"{state_dir}/namespaces",
        _MATCHES_SCHEMA,
        ["rev_id"],
        sorted_by="rev_page",
    )
    revision_cols = ["rev_id", "rev_page", "logged_at"]

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        new_changes_df = changes_table.merge(
            page_changes(batch_df.filter("change_id IS NOT NULL")), label
        )
        incoming_df = sound_revisions(
            check_revision_feed(batch_df.filter("rev_id IS NOT NULL"))
        )
        stale_df = matches_table.lookup(
            new_changes_df.selectExpr("page_id AS rev_page")
        )
        affected_df = materialize(
            incoming_df.select(revision_cols)
            .union(stale_df.select(revision_cols))
            .distinct()
        )
        page_ids_df = affected_df.selectExpr("rev_page AS page_id")
        matched_df = match_namespaces(
            affected_df,
            changes_table.lookup(page_ids_df),
            pages_table.lookup(page_ids_df),
        )
        matches_table.merge(matched_df, label)

    if not pages_table.exists():
        pages_table.replace(pages)
    combined_feed = revision_feed.unionByName(page_feed, allowMissingColumns=True)
    process_available_batches(combined_feed, state_dir, apply_batch)
    was_article, is_article = (
        F.isnotnull(name) & F.col(name).isin(*policy.namespaces)
        for name in ("namespace_then", "namespace_now")
    )
    return (
        matches_table.read()
        .drop("logged_at")
        .withColumn("reclassified", was_article != is_article)
    )
