"""Analyses of dumps from previous runs. Operators take the entries returned by ``parse_dumps``.

Dump file names start with a fixed-width timestamp, so they sort chronologically.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import format_instant, utc_date
from electorate.operators.activity import first_edits
from electorate.operators.distribution import summarize, whole_percentile
from electorate.operators.eligibility import ALL_TIME, COUNTER, EDIT_COUNTS, LAST_YEAR
from electorate.operators.ordering import running_frame
from electorate.operators.profile import registration_count_aggs, unpivot_series
from electorate.operators.skew import prepare_skew_join_lookup
from electorate.operators.voter_rolls import voter_rolls
from electorate.policy import Policy
from electorate.sources.dumps import dump_time
from electorate.sources.extract import EditLog


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by dump and account, keeping the last line."""
    last_entry = F.max_by(F.struct("user_name", ALL_TIME), "line_no").alias("last")
    keys = ["file_name", "dumped_at", "user_id"]
    return entries.groupBy(*keys).agg(last_entry).select(*keys, "last.*")


def dump_sequence(entries: DataFrame) -> DataFrame:
    """Return one row per dump with its ``previous_file``, ``next_file`` and ``next_dumped_at``."""
    # The unpartitioned window only processes one row per dump.
    dump_window = Window.orderBy("file_name")
    adjacent_dump_columns = {
        "previous_file": F.lag("file_name").over(dump_window),
        "next_file": F.lead("file_name").over(dump_window),
        "next_dumped_at": F.lead("dumped_at").over(dump_window),
    }
    return (
        entries.select("file_name", "dumped_at")
        .distinct()
        .withColumns(adjacent_dump_columns)
    )


def with_pseudo_registration(entries: DataFrame, log: EditLog) -> DataFrame:
    """Add ``pseudo_registration``: the dumped registration, or if null the first logged edit."""
    joined = entries.join(prepare_skew_join_lookup(first_edits(log)), "user_id", "left")
    return joined.withColumn(
        "pseudo_registration", F.coalesce("registration", "first_edit")
    )


def report_summaries(entries: DataFrame, dumps: DataFrame) -> DataFrame:
    """Return the report summary for each ``file_name`` in ``dumps``, including empty dumps."""
    counts = entries.groupBy("file_name").agg(
        F.count("*").alias("cnt"), *registration_count_aggs()
    )
    instant = F.unix_seconds(dump_time())
    return (
        dumps.join(counts, "file_name", "left")
        .fillna(0)
        .withColumns(
            {"timestamp": instant, "timestamp_formatted": format_instant(instant)}
        )
    )


def replay_reports(entries: DataFrame, log: EditLog) -> DataFrame:
    """Recompute report metrics per dump. The log is only used to fill missing registrations."""
    values = unpivot_series(
        with_pseudo_registration(entries, log),
        [*EDIT_COUNTS, "registered_at"],
        ["file_name"],
    )

    def pivot_metric(series: str, metric: Column) -> Column:
        return F.max(F.when(F.col("series") == series, metric))

    median = whole_percentile(50)
    medians = (
        summarize(values, ["file_name", "series"], [50])
        .groupBy("file_name")
        .agg(
            pivot_metric(COUNTER, median).alias("median_editcount"),
            pivot_metric(ALL_TIME, median).alias("median_all_time"),
            pivot_metric(LAST_YEAR, median).alias("median_last_year"),
            utc_date(pivot_metric("registered_at", F.col("min_value"))).alias(
                "min_registration"
            ),
            utc_date(pivot_metric("registered_at", median)).alias(
                "median_registration"
            ),
        )
    )
    counts = entries.groupBy("file_name").agg(
        F.count("*").alias("cnt"), *registration_count_aggs()
    )
    return counts.join(medians, "file_name")


def snapshot_changes(entries: DataFrame) -> DataFrame:
    """Return the accounts that ``joined``, ``left`` or were ``renamed`` between adjacent dumps."""
    snapshots = deduplicate_entries(entries).join(dump_sequence(entries), "file_name")
    previous = snapshots.filter("next_file IS NOT NULL").selectExpr(
        "next_file AS file_name", "user_id", "user_name AS old_name"
    )
    current = snapshots.filter("previous_file IS NOT NULL").selectExpr(
        "file_name", "user_id", "user_name AS new_name"
    )
    change_type = F.expr("""CASE
        WHEN old_name IS NULL THEN 'joined'
        WHEN new_name IS NULL THEN 'left'
        ELSE 'renamed' END""")
    return (
        previous.join(current, ["file_name", "user_id"], "full")
        .filter("old_name IS DISTINCT FROM new_name")
        .select(
            "file_name", "user_id", change_type.alias("change"), "old_name", "new_name"
        )
    )


def extend_runs(
    open_runs: DataFrame, entries: DataFrame, sequence: DataFrame
) -> DataFrame:
    """Extend ``open_runs`` with entries from later dumps, starting new runs where needed.

    A run is a series of consecutive dumps that list an account under the same name. ``sequence``
    must cover the dumps in ``entries`` and the dump in which the open runs last appeared.
    """
    single_dump_runs = deduplicate_entries(entries).selectExpr(
        "user_id",
        "user_name",
        "file_name AS first_file",
        "file_name AS last_file",
        "dumped_at AS valid_from",
        "1L AS dumps",
        f"{ALL_TIME} AS last_all_time",
    )
    # Each account's window partition has at most one row per dump.
    user_window = Window.partitionBy("user_id").orderBy("first_file")
    expected_key = F.lag(F.array("next_file", "user_name")).over(user_window)
    is_run_start = F.when(
        F.array("first_file", "user_name") == expected_key, 0
    ).otherwise(1)
    return (
        single_dump_runs.unionByName(open_runs.select(*single_dump_runs.columns))
        .join(sequence, F.expr("last_file = file_name"))
        .withColumn("opens", is_run_start)
        .withColumn("run_no", F.sum("opens").over(running_frame(user_window)))
        .groupBy("user_id", "user_name", "run_no")
        .agg(
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_dumped_at", "last_file").alias("valid_to"),
            F.sum("dumps").alias("dumps"),
            F.max_by("last_all_time", "last_file").alias("last_all_time"),
        )
        .drop("run_no")
    )


def snapshot_drift(entries: DataFrame, log: EditLog, policy: Policy) -> DataFrame:
    """Compare each dump with the cohort recomputed from the current log as of the dump time."""
    dumps = entries.select("file_name", "dumped_at").distinct()
    # Collect one timestamp per dump to use as cutoffs when scanning the log.
    timestamp_rows = dumps.select(F.unix_seconds("dumped_at")).collect()
    instants = [datetime.fromtimestamp(seconds, UTC) for (seconds,) in timestamp_rows]
    recomputed = (
        voter_rolls(log, instants, policy)
        .join(dumps, F.expr("as_of = dumped_at"))
        .selectExpr("file_name", "user_id", f"{ALL_TIME} AS found")
    )
    snapshots = deduplicate_entries(entries).selectExpr(
        "file_name", "user_id", f"{ALL_TIME} AS dumped"
    )
    return (
        snapshots.join(recomputed, ["file_name", "user_id"], "full")
        .groupBy("file_name")
        .agg(
            F.expr("count(dumped) AS listed"),
            F.expr("count(found) AS recomputed"),
            F.expr("count_if(found IS NULL) AS only_listed"),
            F.expr("count_if(dumped IS NULL) AS only_recomputed"),
            F.expr("count_if(dumped != found) AS count_changed"),
        )
    )
