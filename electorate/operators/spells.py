"""Voting eligibility periods per account, based on the edits made up to each point in time.

Eligibility changes only when an edit is made, when an edit leaves the recent window or when tenure
is reached. A single sweep over these events yields an account's full history without joining edits
to dates. The inputs hold only current counters, groups and namespaces, which are applied to all
dates, so the result can differ from what a run published at the time.

A *period* is a row of ``user_id, starts, ends``, with an inclusive start and an exclusive end.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import date_literal, epoch_seconds, next_run_date
from electorate.operators.activity import (
    is_hot_account,
    daily_time_buckets,
    get_account_edits,
    merge_entries,
    to_ledger_entries,
    aggregate_edits,
    with_article_flag,
)
from electorate.operators.eligibility import candidate_accounts
from electorate.operators.ordering import before, running_frame
from electorate.operators.skew import top_n_per_group, repartition_by_keys
from electorate.policy import Policy
from electorate.sources.extract import EditLog

# Sentinel end time for open-ended periods.
_END_OF_TIME = epoch_seconds(datetime(9999, 1, 1))


def eligible_periods(
    ledger: DataFrame,
    policy: Policy,
    known_at_col: str = "at",
    tasks: int | None = None,
) -> DataFrame:
    """Return the periods in which accounts meet all three edit criteria, split at count changes.

    ``article_edits`` and ``recent_edits`` are constant within each period. A ledger row takes
    effect at the time in ``known_at_col``. Each account is sorted in a single task, so the ledger
    must bound its rows per account, as this module's ledgers do. ``tasks`` is the partition count.
    """
    return eligible_periods_from_events(
        _running_edit_counts(ledger, policy, known_at_col, tasks), policy
    )


def threshold_crossings(
    ledger: DataFrame, policy: Policy, tasks: int | None = None
) -> DataFrame:
    """Return each account's first event and the events at which a count crosses a threshold.

    ``ends`` is the time of the next returned event. Counts are as of the event's ``moment``.
    """
    min_total = policy.min_total_edits
    min_recent = policy.min_recent_edits
    crossings = _running_edit_counts(ledger, policy, "at", tasks).filter(
        f"""event_no = 1
        OR (article_edits >= {min_total}) != (article_edits - article_change >= {min_total})
        OR (recent_edits >= {min_recent}) != (recent_edits - recent_change >= {min_recent})"""
    )
    window = Window.partitionBy("user_id").orderBy("event_no")
    return crossings.withColumn(
        "ends", F.lead("moment", default=_END_OF_TIME).over(window)
    )


def eligible_periods_from_events(events: DataFrame, policy: Policy) -> DataFrame:
    """Return the periods following ``events`` in which an account meets all three edit criteria."""
    # Events in the same second yield empty periods, except the last, whose counts include them all.
    return events.selectExpr(
        "user_id",
        "greatest(moment, tenured_at) AS starts",
        "ends",
        "article_edits",
        "recent_edits",
    ).filter(
        f"starts < ends AND article_edits >= {policy.min_total_edits} "
        f"AND recent_edits >= {policy.min_recent_edits}"
    )


def _running_edit_counts(
    ledger: DataFrame, policy: Policy, known_at_col: str, tasks: int | None
) -> DataFrame:
    """Return account events numbered by ``moment``, with running counts valid until ``ends``."""
    expires_at = F.greatest(known_at_col, policy.recent_window.after(F.col("at")))
    by_account = repartition_by_keys(ledger, tasks, "user_id").withColumn(
        "expires_at", expires_at
    )
    events = by_account.select(
        "user_id",
        policy.tenure.after(F.col("at")).alias("tenured_at"),
        F.expr(
            f"""stack(2,
            {known_at_col}, article_edits, article_edits,
            expires_at, 0L, -article_edits) AS (moment, article_change, recent_change)"""
        ),
    )
    window = Window.partitionBy("user_id").orderBy("moment")
    return events.withColumns(
        {
            "event_no": F.row_number().over(window),
            "ends": F.lead("moment", default=_END_OF_TIME).over(window),
            "tenured_at": F.min("tenured_at").over(running_frame(window)),
            "article_edits": F.sum("article_change").over(running_frame(window)),
            "recent_edits": F.sum("recent_change").over(running_frame(window)),
        }
    )


def candidate_edits(
    log: EditLog, policy: Policy, small_tasks: bool = False
) -> DataFrame:
    """Return edits, with ``is_article``, by accounts that pass the counter and group checks."""
    return with_article_flag(
        get_account_edits(candidate_accounts(log, policy), log),
        log,
        policy,
        small_tasks,
    )


def build_exact_ledger(log: EditLog, policy: Policy) -> DataFrame:
    """Build a ledger of candidate accounts that gives exact eligibility at every second.

    In a large log only hot accounts are pruned. All other edits pass through unchanged, so they
    are not buffered in memory before the sweep, whose task count scales with the size of the log.
    """
    edits = candidate_edits(log, policy, small_tasks=True)
    if not log.hot_keys.tasks:
        return _prune_edits(edits, policy)
    is_hot = is_hot_account(log)
    pruned = _prune_edits(edits.filter(is_hot), policy, log.hot_keys.tasks)
    return to_ledger_entries(edits.filter(~is_hot)).select(pruned.columns).union(pruned)


def _prune_edits(
    edits: DataFrame, policy: Policy, tasks: int | None = None
) -> DataFrame:
    """Build a ledger of only the ``edits`` that can affect eligibility.

    Time is bucketed into spans no longer than the recent window, so every window consists of a
    suffix of one span and prefixes of later ones. The criteria only check whether a count reaches
    its threshold, so keeping each span's earliest and latest article edits, up to the thresholds,
    gives the same eligibility as keeping all of them. Even the most active account shrinks to a few
    hundred rows per span; counts above the thresholds are not meaningful.
    """
    max_rank = max(policy.min_total_edits, policy.min_recent_edits, 1)
    edits = edits.selectExpr(
        # Keep the id so that salting also spreads otherwise identical edits.
        "rev_id",
        "user_id",
        "at",
        f"floor(at / {policy.recent_window.shortest_seconds}) AS span",
        "is_article",
        "explode(IF(is_article, array(1, -1), array(1))) AS direction",
    )
    group_cols = ["user_id", "span", "is_article", "direction"]
    rank_limit_sql = (
        f"IF(is_article, IF(direction = 1, {max_rank}, {policy.min_recent_edits}), 1)"
    )
    ranked = top_n_per_group(
        edits, group_cols, [F.expr("at * direction")], max_rank, tasks
    )
    return (
        repartition_by_keys(
            ranked.filter(f"place <= {rank_limit_sql}"), tasks, "user_id"
        ).groupBy("user_id", "at")
        # Avoid double-counting edits kept in both sort directions.
        .agg(
            F.expr(
                "greatest(count_if(is_article AND direction = 1), count_if(direction = -1))"
            ).alias("article_edits")
        )
    )


def exact_periods(log: EditLog, policy: Policy) -> DataFrame:
    """Return eligibility periods in epoch seconds."""
    crossings = threshold_crossings(
        build_exact_ledger(log, policy), policy, log.hot_keys.tasks
    )
    return eligible_periods_from_events(crossings, policy).select(
        "user_id", "starts", "ends"
    )


def build_daily_ledger(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Build a ledger that is exact at every daily run, with at most two rows per candidate and day.

    Most accounts have few edits per day, so the aggregates take nearly as much memory as the edits.
    A large log is therefore aggregated in the sweep's tasks; only hot accounts are pre-aggregated.
    """
    edits = candidate_edits(log, policy, small_tasks=True)
    keys = ("user_id", *daily_time_buckets(as_of))
    if not log.hot_keys.tasks:
        return aggregate_edits(edits, *keys)
    is_hot = is_hot_account(log)
    entries = to_ledger_entries(edits.filter(~is_hot))
    pre_aggregated = aggregate_edits(edits.filter(is_hot), *keys).select(
        entries.columns
    )
    return merge_entries(
        repartition_by_keys(
            entries.union(pre_aggregated), log.hot_keys.tasks, "user_id"
        ),
        *keys,
    )


def to_run_date_periods(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Convert periods from epoch seconds to run dates, dropping those that contain no daily run."""
    run_dates = {name: next_run_date(F.col(name), as_of) for name in ("starts", "ends")}
    return periods.withColumns(run_dates).filter("starts < ends")


def daily_periods(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return eligibility periods as run dates, with the edit counts as of those runs."""
    ledger = build_daily_ledger(log, as_of, policy)
    return to_run_date_periods(
        eligible_periods(ledger, policy, tasks=log.hot_keys.tasks), as_of
    )


def merge_periods(periods: DataFrame) -> DataFrame:
    """Merge each account's adjacent or overlapping periods into spells, numbered from 1."""
    window = Window.partitionBy("user_id").orderBy("starts", "ends")
    continues_spell = F.col("starts") <= F.max("ends").over(before(window))
    return (
        periods.withColumn("opens", F.when(continues_spell, 0).otherwise(1))
        .withColumn("spell_no", F.sum("opens").over(window))
        .groupBy("user_id", "spell_no")
        .agg(F.min("starts").alias("starts"), F.max("ends").alias("ends"))
    )


def explode_recurring_dates(
    periods: DataFrame, end_date: date, every_months: int
) -> DataFrame:
    """Explode date periods to one row per ``date``, going back ``every_months`` from ``end_date``."""

    def last_step_before(column: str) -> str:
        previous_day = f"date_sub({column}, 1)"
        month_offset = f"(year({previous_day}) - {end_date.year}) * 12 + month({previous_day}) - {end_date.month}"
        day_reached = f"day({previous_day}) >= least({end_date.day}, day(last_day({previous_day})))"
        return (
            f"int(floor(({month_offset} - IF({day_reached}, 0, 1)) / {every_months}))"
        )

    return (
        periods.selectExpr(
            "*",
            f"{last_step_before('starts')} + 1 AS first_step",
            f"least({last_step_before('ends')}, 0) AS last_step",
        )
        .withColumn(
            "step",
            F.expr(
                "explode(IF(first_step <= last_step, sequence(first_step, last_step), NULL))"
            ),
        )
        .withColumn(
            "date", F.add_months(date_literal(end_date), F.col("step") * every_months)
        )
        .drop("first_step", "last_step", "step")
    )


def eligibility_spells(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Return account spells through ``as_of``, to the second. Ongoing spells have a null end."""
    as_of_seconds = epoch_seconds(as_of)
    return merge_periods(
        exact_periods(log, policy).filter(f"starts <= {as_of_seconds}")
    ).selectExpr(
        "user_id",
        "spell_no",
        "timestamp_seconds(starts) AS starts_at",
        f"IF(ends <= {as_of_seconds}, timestamp_seconds(ends), NULL) AS ends_at",
    )
