"""Point-in-time daily voter counts, with bot flags and namespaces rebuilt from the two change logs.

A flag's value on a past date is the old value of its next change, or the current value if there is
none. Changes are reduced to transitions (``flip``): at most one +1 or -1 per page or account and
run date. Historical state is the current state minus all later transitions, so only pages with
transitions add cost over the current-state history, and each transition adds one row per editor of
the page rather than one per edit.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from electorate.functions.instants import next_run_date, ntz_to_epoch_seconds
from electorate.operators.activity import article_pages, get_account_edits
from electorate.operators.eligibility import bot_memberships, meets_counter_threshold
from electorate.operators.history import (
    count_periods_per_date,
    log_date_range,
    sum_per_date,
)
from electorate.operators.ordering import running_frame, full_partition_frame
from electorate.operators.skew import SkewJoiner
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog

_COUNTS = ("total", "recent")


def point_in_time_history(
    log: EditLog,
    page_log: DataFrame,
    membership_log: DataFrame,
    as_of: datetime,
    policy: Policy,
) -> DataFrame:
    """Count voters per ``date`` under historical flags (``cnt``), current flags, and only one."""
    page_transitions = materialize(_page_flag_transitions(log, page_log, as_of, policy))
    deltas = materialize(_edit_count_deltas(log, page_transitions, as_of, policy))
    article_deltas = (f"{name} * article AS {name}" for name in _COUNTS)
    event_dfs = (
        deltas.selectExpr("user_id", "date", "tenure", *article_deltas),
        _count_corrections(deltas.filter("rev_page IS NOT NULL"), page_transitions),
        _group_flag_transitions(log, membership_log, as_of, policy),
    )
    window = Window.partitionBy("user_id").orderBy("date")

    def running_sum(column: str) -> Column:
        return F.sum(column).over(running_frame(window))

    def is_eligible(total: Column, recent: Column, bot_group_count: Column) -> Column:
        meets_thresholds = (total >= policy.min_total_edits) & (
            recent >= policy.min_recent_edits
        )
        return meets_thresholds & (running_sum("tenure") > 0) & (bot_group_count == 0)

    past_counts = (
        running_sum(name) + running_sum(f"{name}_correction") for name in _COUNTS
    )
    bot_group_count = F.zeroifnull("count")
    periods = materialize(
        sum_per_date(event_dfs, "user_id")
        .join(
            _distinct_bot_memberships(log, policy).groupBy("user_id").count(),
            "user_id",
            "left",
        )
        .select(
            F.col("date").alias("starts"),
            F.coalesce(F.lead("date").over(window), F.expr("DATE '9999-12-31'")).alias(
                "ends"
            ),
            is_eligible(
                *past_counts, bot_group_count - _sum_future_transitions(window)
            ).alias("past"),
            is_eligible(*map(running_sum, _COUNTS), bot_group_count).alias("today"),
        )
        .filter("past OR today")
    )
    series_filters = {
        "cnt": "past",
        "cnt_current": "today",
        "only_past": "NOT today",
        "only_current": "NOT past",
    }
    series_periods = {
        name: periods.filter(condition) for name, condition in series_filters.items()
    }
    return count_periods_per_date(log_date_range(log, as_of), series_periods)


def _page_flag_transitions(
    log: EditLog, page_log: DataFrame, as_of: datetime, policy: Policy
) -> DataFrame:
    was_article = F.col("old_namespace").isin(*policy.namespaces).eqNullSafe(True)
    changes = page_log.withColumnRenamed("page_id", "rev_page")
    return _flag_transitions(changes, was_article, article_pages(log, policy), as_of)


def _group_flag_transitions(
    log: EditLog, membership_log: DataFrame, as_of: datetime, policy: Policy
) -> DataFrame:
    is_excluded = F.isnotnull("ug_user") & F.col("ug_group").isin(
        *policy.excluded_groups
    )
    changes = membership_log.filter(is_excluded).withColumnRenamed("ug_user", "user_id")
    return _flag_transitions(
        changes, ~F.col("granted"), _distinct_bot_memberships(log, policy), as_of
    ).drop("ug_group")


def _distinct_bot_memberships(log: EditLog, policy: Policy) -> DataFrame:
    return (
        bot_memberships(log, policy)
        .selectExpr("ug_user AS user_id", "ug_group")
        .distinct()
    )


def _flag_transitions(
    changes: DataFrame, was_set: Column, currently_flagged: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each transition's key columns, ``flip`` and first affected run ``date``."""
    keys = currently_flagged.columns
    run_date = next_run_date(
        F.ceil(ntz_to_epoch_seconds("changed_at")).cast("long"), as_of
    ).alias("date")
    old_value = F.min_by(was_set.cast("int"), F.struct("changed_at", "log_id")).alias(
        "found"
    )
    new_value = F.lead("found").over(Window.partitionBy(*keys).orderBy("date"))
    return (
        changes.groupBy(*keys, run_date)
        .agg(old_value)
        .join(currently_flagged.withColumn("today", F.lit(1)), keys, "left")
        .withColumn("flip", F.coalesce(new_value, "today", F.lit(0)) - F.col("found"))
        .filter("flip != 0")
        .select(*keys, "date", "flip")
    )


def _edit_count_deltas(
    log: EditLog, transitions: DataFrame, as_of: datetime, policy: Policy
) -> DataFrame:
    """Return edit count deltas per account and run date, split by the current article flag.

    ``rev_page`` is populated only for pages with transitions.
    """
    pages = materialize(
        article_pages(log, policy)
        .withColumn("article", F.lit(1))
        .join(
            transitions.groupBy("rev_page").agg(F.count("*").alias("flips")),
            "rev_page",
            "full",
        )
    )
    edits = get_account_edits(log.accounts.filter(meets_counter_threshold(policy)), log)
    edited_at = F.col("at")
    event_times = {
        "made": edited_at,
        "old": policy.recent_window.after(edited_at),
        "tenured": policy.tenure.after(edited_at),
    }
    return (
        log.hot_keys.join(edits, pages, "rev_page", "left")
        .groupBy(
            "user_id",
            F.expr("IF(flips > 0, rev_page, NULL) AS rev_page"),
            F.zeroifnull("article").alias("article"),
            *(
                next_run_date(event_time, as_of).alias(name)
                for name, event_time in event_times.items()
            ),
        )
        .agg(F.count("*").alias("edits"))
        .selectExpr(
            "user_id",
            "rev_page",
            "article",
            """stack(3, made, edits, edits, 0, old, 0L, -edits, 0, tenured, 0L, 0L, 1)
                AS (date, total, recent, tenure)""",
        )
    )


def _count_corrections(deltas: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return per-run deltas that adjust an account's counts from current to historical flags."""
    keys = ["user_id", "rev_page"]
    editors = materialize(deltas.groupBy(*keys).agg(F.min("date").alias("since")))
    joiner = SkewJoiner(editors, "user_id", ["rev_page"])
    editor_transitions = joiner.join(
        editors, transitions, "rev_page", also="date > since"
    ).drop("since")
    window = Window.partitionBy(*keys).orderBy("date")
    future_transitions = _sum_future_transitions(window)
    corrections = {
        name: -future_transitions * F.sum(name).over(running_frame(window))
        for name in _COUNTS
    }
    correction_deltas = (
        (F.col(name) - F.lag(name, default=0).over(window)).alias(f"{name}_correction")
        for name in _COUNTS
    )
    events = sum_per_date(
        [deltas.select(*keys, "date", *_COUNTS), editor_transitions], *keys
    )
    return events.withColumns(corrections).select("user_id", "date", *correction_deltas)


def _sum_future_transitions(window: WindowSpec) -> Column:
    return F.sum("flip").over(full_partition_frame(window)) - F.sum("flip").over(
        running_frame(window)
    )
