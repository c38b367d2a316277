"""Audit source data quality and measure its impact on voting eligibility."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import SECONDS_PER_DAY, seconds_literal, utc_year
from electorate.functions.packed_time import is_malformed_time
from electorate.operators.activity import (
    account_actors,
    edit_totals,
    get_account_edits,
    is_recent,
    sum_activity,
    aggregate_edits,
    revisions_with_epoch_seconds,
    with_article_flag,
)
from electorate.operators.eligibility import (
    COUNTER,
    meets_counter_threshold,
    evaluate_eligibility,
)
from electorate.operators.ordering import with_range_blocks, with_running_max
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog

# Checks by table. Each counts a row's violations and may use columns added by ``find_violations``.
CHECKS = {
    "revisions": {
        "revision_without_page": "int(rev_page_unknown)",
        "revision_without_actor": "int(rev_actor_unknown)",
        "revision_after_run": "int(rev_timestamp > run_start)",
    },
    "actors": {"actor_without_account": "int(user_id IS NULL)"},
    "accounts": {
        "account_with_several_actors": "int(actors > 1)",
        "counter_missing": "int(user_editcount IS NULL)",
        "registration_invalid": "int(malformed)",
    },
    "memberships": {
        "membership_without_account": "IF(user_id IS NULL, equal_rows, 0)",
        "membership_repeated": "equal_rows - 1",
    },
}


def find_violations(log: EditLog, as_of: datetime) -> DataFrame:
    """Return one row per check and failing JSON ``record``, with the number of such ``copies``."""
    pages = log.wiki_pages.filter("page_namespace IS NOT NULL").selectExpr(
        "page_id AS rev_page"
    )
    actors = log.actors.selectExpr("actor_id AS rev_actor")
    revisions = _flag_orphan_keys(log.revisions, pages, "rev_page", log)
    revisions = _flag_orphan_keys(revisions, actors, "rev_actor", log)
    users = log.accounts.select("user_id")
    actor_counts = (
        account_actors(log).groupBy("user_id").agg(F.count("*").alias("actors"))
    )
    check_inputs = {
        "revisions": revisions.withColumn(
            "run_start", F.timestamp_seconds(seconds_literal(as_of))
        ),
        "actors": log.actors.filter("actor_user IS NOT NULL").join(
            users, F.expr("actor_user = user_id"), "left"
        ),
        "accounts": log.accounts.withColumn(
            "malformed", is_malformed_time("user_registration")
        ).join(actor_counts, "user_id", "left"),
        "memberships": (
            log.memberships.groupBy("ug_user", "ug_group")
            .agg(F.count("*").alias("equal_rows"))
            .join(users, F.expr("ug_user = user_id"), "left")
        ),
    }
    return reduce(
        DataFrame.unionByName,
        (
            _to_violation_records(df, table, getattr(log, table).columns)
            for table, df in check_inputs.items()
        ),
    )


def count_violations(violations: DataFrame, log: EditLog) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` per check, including checks with none."""
    checks = reduce(
        DataFrame.unionByName,
        (
            getattr(log, table)
            .agg(F.lit(table).alias("table_name"), F.count("*").alias("checked"))
            .withColumn("check_name", F.explode(F.lit(list(table_checks))))
            for table, table_checks in CHECKS.items()
        ),
    )
    violation_counts = violations.groupBy("check_name").agg(
        F.sum("copies").alias("violations")
    )
    return checks.join(violation_counts, "check_name", "left").fillna({"violations": 0})


def counter_drift(log: EditLog, policy: Policy) -> DataFrame:
    """Return the accounts whose stored edit counter does not match the log.

    ``held_back`` flags those that have enough article edits but fail the counter threshold.
    """
    blocked_by_counter = (
        F.col("article_edits") >= policy.min_total_edits
    ) & ~meets_counter_threshold(policy)
    return (
        log.accounts.select("user_id", COUNTER)
        .join(edit_totals(log, policy), "user_id", "left")
        .fillna(0, ["edits", "article_edits"])
        .filter(f"{COUNTER} IS DISTINCT FROM edits")
        .withColumns(
            {"drift": F.expr(f"{COUNTER} - edits"), "held_back": blocked_by_counter}
        )
    )


def repeated_edit_impact(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Compare eligibility before and after deduplication for accounts with duplicate edits.

    Duplicates are edits by the same account to the same page in the same second.
    """
    instant = seconds_literal(as_of)
    edits = log.hot_keys.join_busy_in_place(
        revisions_with_epoch_seconds(log), account_actors(log), "rev_actor"
    )
    duplicate_groups = log.hot_keys.repeated(edits, "rev_page", "user_id", "at")
    adjustments = materialize(
        with_article_flag(duplicate_groups, log, policy).selectExpr(
            "user_id",
            "at",
            "at AS last_at",
            "1 - copies AS edits",
            "IF(is_article, 1 - copies, 0) AS article_edits",
            "false AS as_logged",
        )
    )
    affected_account_edits = get_account_edits(
        adjustments.select("user_id").distinct(), log
    )
    flagged = with_article_flag(affected_account_edits, log, policy, small_tasks=True)
    ledger = (
        aggregate_edits(flagged, "user_id", is_recent(instant, policy))
        .withColumn("as_logged", F.explode(F.lit([True, False])))
        .select(adjustments.columns)
        .union(adjustments)
    )

    def count_duplicates(column: str) -> Column:
        return F.expr(f"sum(IF(as_logged, {column}, -{column})) AS surplus_{column}")

    return (
        evaluate_eligibility(
            sum_activity(ledger, instant, policy, ["as_logged"]), log, instant, policy
        )
        .groupBy("user_id")
        .agg(
            count_duplicates("edits"),
            count_duplicates("article_edits"),
            F.expr("bool_or(eligible AND as_logged) AS eligible"),
            F.expr("bool_or(eligible AND NOT as_logged) AS eligible_without"),
        )
        .filter("surplus_edits > 0")
    )


def late_edit_audit(log: EditLog) -> DataFrame:
    """Count revisions by arrival year and lateness band.

    ``rev_id`` gives the arrival order, so the running maximum timestamp over ``rev_id`` is a lower
    bound on a revision's arrival time.
    """
    revisions = with_range_blocks(
        revisions_with_epoch_seconds(log).select("rev_id", "at"), "rev_id"
    )
    lateness_band = F.expr(f"""CASE
        WHEN lateness = 0 THEN 'on_time'
        WHEN lateness < {SECONDS_PER_DAY} THEN 'under_1_day'
        WHEN lateness < {60 * SECONDS_PER_DAY} THEN 'under_60_days'
        WHEN lateness < {365 * SECONDS_PER_DAY} THEN 'under_365_days'
        ELSE '365_days_or_more' END""")
    return (
        with_running_max(revisions, [], "rev_id", "at")
        .withColumn("lateness", F.expr("at_so_far - at"))
        .groupBy(
            utc_year(F.col("at_so_far")).alias("year"), lateness_band.alias("band")
        )
        .agg(F.count("*").alias("cnt"), F.max("lateness").alias("max_lateness"))
    )


def _flag_orphan_keys(
    revisions: DataFrame, valid_keys: DataFrame, key: str, log: EditLog
) -> DataFrame:
    """Add ``<key>_unknown``, true if the revision's ``key`` is null or not in ``valid_keys``.

    The orphan keys are materialized first so that, if there are few, the log is not shuffled.
    """
    flag_col = f"{key}_unknown"
    orphan_keys = (
        log.stored_revisions.select(key).distinct().join(valid_keys, key, "left_anti")
    )
    orphan_keys = materialize(orphan_keys).withColumn(flag_col, F.lit(True))
    flagged = log.hot_keys.join(revisions, orphan_keys, key, "left")
    return flagged.withColumn(flag_col, F.isnull(key) | F.isnotnull(flag_col))


def _to_violation_records(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    stack_rows = [
        f"'{name}', bigint({count_expr})" for name, count_expr in CHECKS[table].items()
    ]
    record = F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return (
        df.selectExpr(
            "*", f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (name, copies)"
        )
        .filter("copies > 0")
        .withColumn("record", record)
        .selectExpr(
            "name AS check_name", f"'{table}' AS table_name", "record", "copies"
        )
    )
