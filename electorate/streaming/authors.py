"""Buffer revisions until their actor and its account have arrived."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.folders import exists
from electorate.functions.packed_time import unpack_time
from electorate.operators.skew import SkewJoiner, prepare_skew_join_lookup
from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable
from electorate.streaming.batches import process_available_batches

_REVISION_SCHEMA = (
    "rev_id BIGINT, rev_page BIGINT, rev_actor BIGINT, edited_at TIMESTAMP"
)
_ATTRIBUTED_SCHEMA = f"{_REVISION_SCHEMA}, user_id BIGINT, status STRING"
_ACTOR_SCHEMA = "rev_actor BIGINT, user_id BIGINT"


@dataclass(frozen=True)
class _JoinBuffer:
    """Buffers rows in ``held`` until their join ``key`` appears in the ``known`` lookup table.

    Rows are released only in the batch that delivers their key. Releasing does not delete them:
    a buffered row whose key is known is obsolete and is dropped by the next compaction.
    """

    key: str
    known: VersionedTable
    folder: str
    schema: str

    @property
    def held(self) -> VersionedTable:
        spark = self.known.spark
        drop_released = self.still_waiting
        return VersionedTable(
            spark, self.folder, self.schema, fold=drop_released, sorted_by=self.key
        )

    def known_for(self, df: DataFrame) -> DataFrame:
        """Return the distinct join keys of ``df`` with their lookup columns and ``is_known``."""
        keys_df = materialize(df.select(self.key).distinct())
        lookup_df = self.known.near(keys_df).withColumn("is_known", F.lit(True))
        return keys_df.join(lookup_df, self.key, "left").fillna({"is_known": False})

    def divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched rows, enriched with lookup columns, and unmatched rows."""
        keys_df = materialize(self.known_for(df))
        joiner = self.hot_keys(df)
        known_keys_df = keys_df.filter("is_known").drop("is_known")
        unknown_keys_df = materialize(keys_df.filter("NOT is_known").select(self.key))
        matched_df = joiner.join_busy_in_place(df, known_keys_df, self.key)
        unmatched_df = joiner.join_busy_in_place(df, unknown_keys_df, self.key)
        return matched_df, unmatched_df.unionByName(df.filter(F.isnull(self.key)))

    def still_waiting(self, buffered_df: DataFrame) -> DataFrame:
        """Return the rows of ``buffered_df`` that are still unmatched."""
        return self.divide(buffered_df)[1]

    def released_by(self, new_keys_df: DataFrame) -> DataFrame:
        """Join the buffered rows with the newly arrived lookup rows in ``new_keys_df``."""
        candidates_df = self.held.near(new_keys_df)
        return self.hot_keys(candidates_df).join_busy_in_place(
            candidates_df, new_keys_df, self.key
        )

    def hot_keys(self, df: DataFrame) -> SkewJoiner:
        """Build a skew joiner for ``df`` on ``key``, using the first buffer column as row ID."""
        return SkewJoiner(df, self.schema.split()[0], [self.key])


def attribute_revision_stream(
    revisions: DataFrame, actors: DataFrame, accounts: DataFrame, state_dir: str
) -> DataFrame:
    """Join a raw revision stream to the actor and account streams, regardless of arrival order.

    Each row must be delivered exactly once. Returns all revisions with ``user_id`` and ``status``.
    ``released`` and ``anonymous`` revisions are stored in the ``settled`` table; the rest are
    buffered with no timeout, as ``awaits_actor`` or ``awaits_account``.

    An actor is *ready* once its account has arrived, or immediately if it has none. A revision is
    buffered only until its actor is ready, so it is written at most twice.

    Raises:
        ValueError: ``state_dir`` uses the legacy layout, which also buffers revisions by account.
    """
    spark = revisions.sparkSession
    if exists(spark, f"{state_dir}/known_actors"):
        raise ValueError(
            f"The state in {state_dir} has an older layout; start in a new folder"
        )
    revision_buffer = _create_join_buffer(
        spark,
        state_dir,
        "ready_actors",
        _ACTOR_SCHEMA,
        "awaiting_actor",
        _REVISION_SCHEMA,
    )
    actor_buffer = _create_join_buffer(
        spark,
        state_dir,
        "known_accounts",
        "user_id BIGINT",
        "pending_actors",
        _ACTOR_SCHEMA,
    )
    settled_table = VersionedTable(spark, f"{state_dir}/settled", _ATTRIBUTED_SCHEMA)

    def update_author_state(batch_df: DataFrame, label: str) -> DataFrame:
        """Store the actors and accounts of a batch and return the newly ready actors."""
        new_accounts_df = actor_buffer.known.merge(
            batch_df.filter("user_id IS NOT NULL"), label
        )
        new_actors_df = batch_df.selectExpr(
            "actor_id AS rev_actor", "actor_user AS user_id"
        )
        new_actors_df = materialize(new_actors_df.filter("rev_actor IS NOT NULL"))
        registered_df = new_actors_df.filter("user_id IS NOT NULL")
        registered_df = materialize(
            registered_df.join(
                prepare_skew_join_lookup(actor_buffer.known_for(registered_df)),
                "user_id",
            )
        )
        anonymous_df = new_actors_df.filter("user_id IS NULL")
        ready_df = _union_by_name(
            anonymous_df,
            registered_df.filter("is_known"),
            actor_buffer.released_by(new_accounts_df),
        )
        # Write released rows to their destination before compaction can drop them from the buffer.
        stored_df = revision_buffer.known.merge(ready_df, label)
        actor_buffer.held.merge(registered_df.filter("NOT is_known"), label)
        return stored_df

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        released_df = revision_buffer.released_by(update_author_state(batch_df, label))
        edits_df = batch_df.filter("rev_id IS NOT NULL").select(
            "rev_id",
            "rev_page",
            "rev_actor",
            unpack_time("rev_timestamp").alias("edited_at"),
        )
        matched_df, unmatched_df = revision_buffer.divide(edits_df)
        status = F.expr("IF(user_id IS NULL, 'anonymous', 'released')")
        settled_table.merge(
            matched_df.unionByName(released_df).withColumn("status", status), label
        )
        revision_buffer.held.merge(unmatched_df, label)

    process_available_batches(
        _union_by_name(revisions, actors, accounts.select("user_id")),
        state_dir,
        apply_batch,
    )
    buffered_df = revision_buffer.held.read()
    pending_actors_df = materialize(
        actor_buffer.still_waiting(actor_buffer.held.read())
    )
    pending_revisions_df = revision_buffer.hot_keys(buffered_df).join_busy_in_place(
        revision_buffer.still_waiting(buffered_df),
        pending_actors_df,
        "rev_actor",
        "left",
    )
    pending_status = F.expr("IF(user_id IS NULL, 'awaits_actor', 'awaits_account')")
    return _union_by_name(
        settled_table.read(), pending_revisions_df.withColumn("status", pending_status)
    )


def _create_join_buffer(
    spark: SparkSession,
    state_dir: str,
    lookup_name: str,
    lookup_schema: str,
    buffer_name: str,
    buffer_schema: str,
) -> _JoinBuffer:
    join_key = lookup_schema.split()[0]
    lookup_table = VersionedTable(
        spark, f"{state_dir}/{lookup_name}", lookup_schema, sorted_by=join_key
    )
    return _JoinBuffer(
        join_key, lookup_table, f"{state_dir}/{buffer_name}", buffer_schema
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
