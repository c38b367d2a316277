"""What-if analysis of how changes to the voting rule would affect the cohort."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import (
    SECONDS_PER_DAY,
    epoch_seconds,
    seconds_literal,
)
from electorate.functions.numbers import long_array
from electorate.operators.activity import (
    account_actors,
    is_recent,
    revisions_with_epoch_seconds,
    with_namespace,
)
from electorate.operators.eligibility import COUNTER, evaluate_eligibility
from electorate.policy import Policy
from electorate.sources.extract import EditLog


@dataclass(frozen=True)
class ParameterGrid:
    """The values to try for each parameter of the rule. Every combination is one proposal."""

    min_total_edits: tuple[int, ...] = (100, 200, 500)
    min_recent_edits: tuple[int, ...] = (10, 50, 100)
    recent_days: tuple[int, ...] = (180, 365, 730)
    tenure_days: tuple[int, ...] = (30, 60, 180)
    namespaces: tuple[tuple[int, ...], ...] = ((0,), (0, 6, 10, 14))


DEFAULT_GRID = ParameterGrid()

_PARAMETERS = [
    "min_total_edits",
    "min_recent_edits",
    "recent_days",
    "tenure_days",
    "namespaces",
]


def policy_sweep(
    log: EditLog, as_of: datetime, policy: Policy, grid: ParameterGrid
) -> DataFrame:
    """Count voters per proposal, and those ``gained`` and ``lost`` relative to ``policy``.

    The log is read once for the whole grid.
    """
    min_threshold = min(grid.min_total_edits)
    accounts = evaluate_eligibility(
        _aggregate_grid_activity(log, as_of, policy, grid),
        log,
        seconds_literal(as_of),
        policy,
    )
    candidates = accounts.filter(
        f"eligible OR (not_bot AND {COUNTER} >= {min_threshold} AND array_max(totals) >= {min_threshold})"
    )
    qualifies = F.expr(f"""
        least({COUNTER}, totals[namespaces_no]) >= min_total_edits
        AND recents[namespaces_no][recent_days_no] >= min_recent_edits
        AND first_at <= {epoch_seconds(as_of)} - tenure_days * {SECONDS_PER_DAY}""")
    evaluations = _with_proposals(candidates, grid).select(
        *_PARAMETERS, "eligible", qualifies.alias("qualifies")
    )
    # A placeholder row keeps each proposal in the result when there are no candidates.
    placeholders = _with_proposals(log.accounts.sparkSession.range(1), grid).select(
        *_PARAMETERS
    )
    return (
        evaluations.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_PARAMETERS)
        .agg(
            F.expr("count_if(qualifies) AS cnt"),
            F.expr("count_if(qualifies AND NOT eligible) AS gained"),
            F.expr("count_if(eligible AND NOT qualifies) AS lost"),
        )
    )


def _aggregate_grid_activity(
    log: EditLog, as_of: datetime, policy: Policy, grid: ParameterGrid
) -> DataFrame:
    """Aggregate ``policy`` activity, ``totals[namespaces]`` and ``recents[namespaces][days]``."""
    window_flags = {
        f"within_{days}": F.col("at") > epoch_seconds(as_of) - days * SECONDS_PER_DAY
        for days in grid.recent_days
    }
    recency_flags = {
        "is_recent": is_recent(seconds_literal(as_of), policy),
        **window_flags,
    }

    def count_edits(namespaces: tuple[int, ...], condition: str = "true") -> Column:
        matches = F.col("page_namespace").isin(*namespaces) & F.expr(condition)
        return F.sum(F.when(matches, F.col("edits")).otherwise(0))

    def count_edits_per_window(namespaces: tuple[int, ...]) -> Column:
        return F.array(
            *(count_edits(namespaces, f"within_{days}") for days in grid.recent_days)
        )

    return (
        with_namespace(revisions_with_epoch_seconds(log), log)
        .withColumns(recency_flags)
        .groupBy("rev_actor", "page_namespace", *recency_flags)
        .agg(F.count("*").alias("edits"), F.min("at").alias("at"))
        .join(account_actors(log), "rev_actor")
        .groupBy("user_id")
        .agg(
            F.sum("edits").alias("edits"),
            count_edits(policy.namespaces).alias("article_edits"),
            count_edits(policy.namespaces, "is_recent").alias("recent_edits"),
            F.min("at").alias("first_at"),
            F.array(*map(count_edits, grid.namespaces)).alias("totals"),
            F.array(*map(count_edits_per_window, grid.namespaces)).alias("recents"),
        )
    )


def _with_proposals(df: DataFrame, grid: ParameterGrid) -> DataFrame:
    """Explode each row per proposal, adding every parameter's value and index (``NAME_no``)."""
    param_arrays = {name: long_array(getattr(grid, name)) for name in _PARAMETERS[:-1]}
    param_arrays["namespaces"] = F.lit(
        [",".join(map(str, namespaces)) for namespaces in grid.namespaces]
    )
    for name, values in param_arrays.items():
        df = df.select("*", F.posexplode(values).alias(f"{name}_no", name))
    return df
