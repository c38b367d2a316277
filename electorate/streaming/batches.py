"""Helpers for processing a stream in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from electorate.operators.activity import (
    join_actors,
    revisions_with_epoch_seconds,
    with_article_flag,
)
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog

ApplyBatch = Callable[[DataFrame, str], None]


def process_available_batches(
    stream: DataFrame, state_dir: str, apply_batch: ApplyBatch
) -> None:
    """Call ``apply_batch(df, label)`` on each micro-batch available since the last checkpoint.

    An interrupted batch is replayed with the same rows and label. Passing the label to
    ``VersionedTable.merge`` gives exactly-once writes.
    """
    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: apply_batch(df, f"batch{batch_id}")
        )
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_edits(
    revisions: DataFrame,
    log: EditLog,
    policy: Policy,
    state_dir: str,
    apply_batch: ApplyBatch,
) -> None:
    """Process a stream of raw revisions as edits with ``user_id``, ``at`` and ``is_article``.

    Revisions with no matching account are dropped. Each revision must be delivered exactly once,
    and only after its actor and page are in ``log``; ``streaming.authors`` buffers early arrivals.
    """
    actors = materialize_known_actors(log)

    def enrich_and_apply(batch_df: DataFrame, label: str) -> None:
        batch_log = log.with_revisions(batch_df)
        edits_df = join_revisions_to_actors(actors, batch_log)
        apply_batch(
            with_article_flag(edits_df, batch_log, policy, busy_in_place=True), label
        )

    process_available_batches(revisions, state_dir, enrich_and_apply)


def materialize_known_actors(log: EditLog) -> DataFrame:
    """Materialize ``rev_actor`` and ``user_id`` of actors with an account, for reuse by batches."""
    return materialize(join_actors(log.accounts.select("user_id"), log))


def join_revisions_to_actors(actors: DataFrame, batch_log: EditLog) -> DataFrame:
    """Join timestamped revisions to ``actors`` to add ``user_id``, without shuffling hot keys."""
    return batch_log.hot_keys.join_busy_in_place(
        revisions_with_epoch_seconds(batch_log), actors, "rev_actor"
    )
