"""Track when each account met the two voting criteria that never expire: total edits and tenure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.operators.skew import top_n_per_group
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.extract import EditLog
from electorate.streaming.batches import process_edits

_STATE_SCHEMA = (
    "user_id BIGINT, first_edit TIMESTAMP, milestone_at TIMESTAMP, qualified_at TIMESTAMP, "
    "earliest ARRAY<BIGINT>"
)


def update_milestones(
    revisions: DataFrame, log: EditLog, state_dir: str, policy: Policy
) -> DataFrame:
    """Track when accounts reach the lifetime article edit threshold, from a raw revision stream.

    Each account's state holds the times of its first edit and its earliest article edits, up to
    the threshold. Late revisions can only affect these values, so state size is bounded regardless
    of activity. Returns the accounts with a ``milestone_at``; ``qualified_at`` is the time from
    which they also meet the tenure requirement.
    """
    threshold = max(policy.min_total_edits, 1)
    path = f"{state_dir}/milestones"
    table = VersionedTable(
        revisions.sparkSession, path, _STATE_SCHEMA, ["user_id"], sorted_by="user_id"
    )

    def apply_batch(edits_df: DataFrame, label: str) -> None:
        updates_df = materialize(
            top_n_per_group(edits_df, ["user_id", "is_article"], ["at"], threshold)
            .groupBy("user_id")
            .agg(
                F.timestamp_seconds(F.min("at")).alias("first_edit"),
                F.expr("collect_list(IF(is_article, at, NULL)) AS earliest"),
            )
        )
        stored_df = table.lookup(updates_df).select(updates_df.columns)
        table.merge(
            _merge_states(stored_df.union(updates_df), threshold, policy), label
        )

    process_edits(revisions, log, policy, state_dir, apply_batch)
    return table.read().filter("milestone_at IS NOT NULL").drop("earliest")


def _merge_states(states_df: DataFrame, threshold: int, policy: Policy) -> DataFrame:
    """Merge each account's stored and incoming state, and recompute its milestone."""
    earliest_edits = F.slice(
        F.sort_array(F.flatten(F.collect_list("earliest"))), 1, threshold
    )
    milestone_at = F.get("earliest", threshold - 1)
    tenure_met_at = policy.tenure.after(F.unix_seconds("first_edit"))
    qualified_at = F.when(
        milestone_at.isNotNull(), F.greatest(milestone_at, tenure_met_at)
    )
    return (
        states_df.groupBy("user_id")
        .agg(F.min("first_edit").alias("first_edit"), earliest_edits.alias("earliest"))
        .withColumn("milestone_at", F.timestamp_seconds(milestone_at))
        .withColumn("qualified_at", F.timestamp_seconds(qualified_at))
    )
