"""Project the cohort forward, assuming the last year's state transition rates hold."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import seconds_literal
from electorate.operators.activity import build_bucketed_ledger, is_recent, sum_activity
from electorate.operators.eligibility import evaluate_eligibility
from electorate.policy import Policy
from electorate.sources.extract import EditLog

STATES = ("eligible", "active", "idle")

_NEW = "new"
_YEAR = timedelta(days=365)


def state_transitions(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Count accounts by their state a year before ``as_of`` (``earlier``) and at it (``later``).

    A non-bot account with at least one edit is ``eligible`` if it qualifies to vote, otherwise
    ``active`` if it has a recent article edit, and otherwise ``idle``. Before its first edit its
    state is ``new``.
    """
    earlier = seconds_literal(as_of - _YEAR)
    later = seconds_literal(as_of)
    buckets = [
        bucket
        for cutoff in (earlier, later)
        for bucket in (F.col("at") <= cutoff, is_recent(cutoff, policy))
    ]
    instant = F.col("instant")
    ledger = (
        build_bucketed_ledger(log, policy, *buckets)
        .withColumn("instant", F.explode(F.array(earlier, later)))
        .filter("at <= instant")
    )
    state = F.expr("IF(eligible, 'eligible', IF(recent_edits > 0, 'active', 'idle'))")
    return (
        evaluate_eligibility(
            sum_activity(ledger, instant, policy, ["instant"]), log, instant, policy
        )
        .filter("not_bot AND edits > 0")
        .groupBy("user_id")
        .agg(
            F.coalesce(F.max(F.when(instant == earlier, state)), F.lit(_NEW)).alias(
                "earlier"
            ),
            F.max(F.when(instant == later, state)).alias("later"),
        )
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("cnt"))
    )


def project_states(transitions: DataFrame, years: int = 10) -> DataFrame:
    """Project ``expected`` accounts per ``state`` and ``years_ahead``.

    Uses a Markov chain with a constant inflow of new accounts.
    """
    sources = (_NEW, *STATES)
    # Pivot the chain into a single row: one column per transition, then one per state and year.
    chain = transitions.selectExpr(
        *(
            f"ifnull(sum(IF(earlier = '{source}' AND later = '{state}', cnt, 0)), 0D) "
            f"AS {source}_to_{state}"
            for source, state in product(sources, STATES)
        )
    )
    chain = chain.withColumns(
        {
            f"{state}_0": _sum(f"{source}_to_{state}" for source in sources)
            for state in STATES
        }
    )
    for year in range(1, years + 1):
        chain = chain.withColumns(
            {f"{state}_{year}": _expected_count(state, year) for state in STATES}
        )

    stack_rows = [
        f"{year}L, '{state}', {state}_{year}"
        for year in range(years + 1)
        for state in STATES
    ]
    return chain.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (years_ahead, state, expected)"
    )


def _expected_count(state: str, year: int) -> Column:
    inflows = (
        f"{source}_{year - 1} * {_transition_probability(source, state)}"
        for source in STATES
    )
    return _sum([f"{_NEW}_to_{state}", *inflows])


def _transition_probability(source: str, target: str) -> str:
    """Return a SQL expression for the transition probability from ``source`` to ``target``.

    A source state with no observed accounts is treated as absorbing.
    """
    source_total = " + ".join(f"{source}_to_{state}" for state in STATES)
    return f"ifnull(try_divide({source}_to_{target}, {source_total}), {int(source == target)})"


def _sum(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(terms))
