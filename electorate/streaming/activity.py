"""Running totals of edit activity between consecutive daily runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import next_run_date
from electorate.operators.activity import aggregate_edits, with_article_flag
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.extract import EditLog
from electorate.streaming.batches import (
    join_revisions_to_actors,
    materialize_known_actors,
    process_available_batches,
)

_TOTALS_SCHEMA = "run_day DATE, edits BIGINT, article_edits BIGINT, editors BIGINT"
_EDITORS_SCHEMA = "run_day DATE, user_id BIGINT"
_EDITOR_DAY_KEYS = ["run_day", "user_id"]


def update_daily_totals(
    revisions: DataFrame, log: EditLog, state_dir: str, as_of: datetime, policy: Policy
) -> DataFrame:
    """Update daily edit counts and exact distinct editor counts from a stream of raw revisions.

    Days end at the time of day of ``as_of``. Each batch increments the days it has edits for,
    however old they are. A table of (day, editor) pairs deduplicates editors across batches.
    """
    spark = revisions.sparkSession
    totals_table = VersionedTable(
        spark, f"{state_dir}/daily_totals", _TOTALS_SCHEMA, ["run_day"]
    )
    editors_table = VersionedTable(
        spark, f"{state_dir}/editor_days", _EDITORS_SCHEMA, sorted_by="run_day"
    )
    run_day = next_run_date(F.col("at"), as_of).alias("run_day")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("edits", "article_edits", "editors")
    ]
    actors = materialize_known_actors(log)

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        batch_log = log.with_revisions(batch_df)
        edits_df = join_revisions_to_actors(actors, batch_log)
        daily_df = materialize(
            aggregate_edits(with_article_flag(edits_df, batch_log, policy), run_day)
        )
        # Skip the page join here: shuffling by page spreads an editor's day across partitions.
        editors_df = edits_df.select(run_day, "user_id").distinct()
        new_editors_df = materialize(
            editors_df.join(
                editors_table.lookup(daily_df), _EDITOR_DAY_KEYS, "left_anti"
            )
        )
        editor_counts_df = new_editors_df.groupBy("run_day").agg(
            F.count("*").alias("editors")
        )
        increments_df = daily_df.join(editor_counts_df, "run_day", "left").fillna(
            {"editors": 0}
        )
        stored_df = totals_table.lookup(daily_df)
        combined_df = increments_df.select(stored_df.columns).union(stored_df)
        totals_table.merge(combined_df.groupBy("run_day").agg(*sum_exprs), label)
        # Write editors last, so a retry after a failure between writes finds the same new editors.
        editors_table.merge(new_editors_df, label)

    process_available_batches(revisions, state_dir, apply_batch)
    return totals_table.read()
