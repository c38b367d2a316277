"""Ballot validation, recounts and turnout for past votes.

Eligibility is evaluated at each vote's opening time, using the account's edits up to that time
and the current edit counter, groups and namespaces. The edit log is first aggregated to one row
per account, so it is never joined directly to the ballots.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import utc_year, ntz_to_epoch_seconds
from electorate.functions.packed_time import try_unpack_time
from electorate.operators.distribution import VALUE_BLOCK_BITS
from electorate.operators.eligibility import meets_counter_threshold, with_bot_flag
from electorate.operators.ordering import BLOCK, with_running_sums
from electorate.operators.skew import SkewJoiner, prepare_skew_join_lookup
from electorate.operators.spells import (
    build_exact_ledger,
    merge_periods,
    eligible_periods_from_events,
    threshold_crossings,
)
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog

_ELIGIBLE_AT_OPENING_SQL = (
    "ifnull(exists(spells, s -> s.starts <= opened AND opened < s.ends), false)"
)


def validate_ballots(
    ballots: DataFrame, votes: DataFrame, log: EditLog, policy: Policy
) -> DataFrame:
    """Deduplicate ballots and add a ``verdict``: ``counted`` or the first rejection reason.

    The reasons, in order, are ``no_vote``, ``no_account``, the eligibility checks ``bot``,
    ``counter``, ``tenure``, ``lifetime`` and ``recent``, and ``replaced`` if the account cast a
    later ballot in the same vote.
    """
    distinct_ballots = materialize(
        ballots.distinct().withColumn("pair", F.xxhash64("vote_id", "user_id"))
    )
    skew_joiner = SkewJoiner(
        distinct_ballots, "ballot_id", ["vote_id", "user_id", "pair"]
    )
    accounts = with_bot_flag(log.accounts, log, policy).select(
        "user_id", "is_bot", meets_counter_threshold(policy).alias("counter_ok")
    )
    account_eligibility = materialize(
        accounts.join(_eligibility_histories(log, policy), "user_id", "left")
    )
    repeat_voters = materialize(
        distinct_ballots.groupBy(
            "pair", F.array("vote_id", "user_id").alias("repeater")
        )
        .agg(F.max("ballot_id").alias("last_ballot"), F.count("*").alias("ballots"))
        .filter("ballots > 1")
    )
    enriched = skew_joiner.join(
        distinct_ballots, _vote_opening_times(votes), "vote_id", "left"
    )
    enriched = skew_joiner.join(
        enriched, repeat_voters, "pair", "left", "array(vote_id, user_id) = repeater"
    )
    verdict_sql = f"""CASE
        WHEN opened IS NULL THEN 'no_vote'
        WHEN is_bot IS NULL THEN 'no_account'
        WHEN is_bot THEN 'bot'
        WHEN NOT counter_ok THEN 'counter'
        WHEN tenured_at IS NULL OR opened < tenured_at THEN 'tenure'
        WHEN lifetime_at IS NULL OR opened < lifetime_at THEN 'lifetime'
        WHEN NOT {_ELIGIBLE_AT_OPENING_SQL} THEN 'recent'
        WHEN ballot_id < last_ballot THEN 'replaced'
        ELSE 'counted' END"""
    with_eligibility = skew_joiner.join(
        enriched, account_eligibility, "user_id", "left"
    )
    return with_eligibility.selectExpr(*ballots.columns, f"{verdict_sql} AS verdict")


def recount(verdicts: DataFrame) -> DataFrame:
    """Return ``choice_cast``, ``choice_counted`` and ``vote_counted`` per vote and exact choice."""
    choice_counts = verdicts.groupBy("vote_id", "choice").agg(
        F.count("*").alias("choice_cast"),
        F.expr("count_if(verdict = 'counted') AS choice_counted"),
    )
    vote_totals = choice_counts.groupBy("vote_id").agg(
        F.sum("choice_counted").alias("vote_counted")
    )
    return choice_counts.join(prepare_skew_join_lookup(vote_totals), "vote_id")


def with_recount(verdicts: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each validated ballot to the ``counts`` for its vote and choice."""
    join_key = F.xxhash64("vote_id", "choice")
    keyed_verdicts = verdicts.withColumn("pair", join_key)
    renames = {"vote_id": "counted_vote", "choice": "counted_choice"}
    lookup = counts.withColumn("pair", join_key).withColumnsRenamed(renames)
    join_condition = "vote_id = counted_vote AND choice <=> counted_choice"
    joined = SkewJoiner(keyed_verdicts, "ballot_id", ["pair"]).join(
        keyed_verdicts, lookup, "pair", also=join_condition
    )
    return joined.drop("pair", *renames.values())


def turnout(
    ballots: DataFrame, votes: DataFrame, log: EditLog, policy: Policy
) -> DataFrame:
    """Return ``electorate``, ``voted`` and their ratio per vote and registration year."""
    registered_at = F.coalesce(
        F.unix_seconds(try_unpack_time("user_registration")), "first_at"
    )
    voters = materialize(
        _eligibility_histories(log, policy)
        .filter("spells IS NOT NULL")
        .join(log.accounts, "user_id")
        .select("user_id", utc_year(registered_at).alias("year"), "spells")
    )
    opening_times = _vote_opening_times(votes)
    participants = materialize(ballots.select("vote_id", "user_id").distinct())
    skew_joiner = SkewJoiner(participants, "ballot_id", ["vote_id", "user_id"])
    voted_counts = (
        skew_joiner.join(
            skew_joiner.join(participants, opening_times, "vote_id"), voters, "user_id"
        )
        .filter(_ELIGIBLE_AT_OPENING_SQL)
        .groupBy("vote_id", "year")
        .agg(F.count("*").alias("voted"))
    )
    return (
        opening_times.join(_electorate_sizes(voters, opening_times), "opened")
        .join(voted_counts, ["vote_id", "year"], "left")
        .fillna({"voted": 0})
        .selectExpr(
            "vote_id", "year", "electorate", "voted", "voted / electorate AS turnout"
        )
    )


def _vote_opening_times(votes: DataFrame) -> DataFrame:
    """Return each vote's opening time in whole epoch seconds.

    Edit timestamps have second precision, so dropping the fraction does not affect eligibility.
    """
    opened_at = F.floor(ntz_to_epoch_seconds("opened_at")).cast("long")
    return votes.select("vote_id", opened_at.alias("opened"))


def _eligibility_histories(log: EditLog, policy: Policy) -> DataFrame:
    """Return the eligibility history of each candidate account with edits.

    Each row holds when the account passed the tenure and lifetime checks, and its eligibility
    periods (``spells``), if any. At most ``min_recent_edits`` periods end per recent window, so
    the array stays small.
    """
    crossings = materialize(
        threshold_crossings(build_exact_ledger(log, policy), policy, log.hot_keys.tasks)
    )
    lifetime_met_at = F.when(
        F.col("article_edits") >= policy.min_total_edits, F.col("moment")
    )
    milestones = crossings.groupBy("user_id").agg(
        F.min("moment").alias("first_at"),
        F.min(lifetime_met_at).alias("lifetime_at"),
        F.min("tenured_at").alias("tenured_at"),
    )
    periods = (
        merge_periods(eligible_periods_from_events(crossings, policy))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("starts", "ends")).alias("spells"))
    )
    return milestones.join(periods, "user_id", "left")


def _electorate_sizes(voters: DataFrame, opening_times: DataFrame) -> DataFrame:
    """Compute ``opened, year, electorate`` with a running sum over period starts and ends."""
    years = voters.agg(F.collect_set("year")).scalar()
    vote_events = opening_times.select("opened", years.alias("years")).selectExpr(
        "explode(years) AS year", "opened", "0 AS change", "true AS is_vote"
    )
    deltas = voters.selectExpr("year", "inline(spells)").selectExpr(
        "year", "stack(2, starts, 1, ends, -1)", "false"
    )
    events = materialize(
        vote_events.union(deltas)
        .groupBy("year", "opened")
        .agg(F.sum("change").alias("change"), F.max("is_vote").alias("is_vote"))
    )
    events_with_block = events.withColumn(
        BLOCK, F.shiftright("opened", VALUE_BLOCK_BITS)
    )
    return (
        with_running_sums(events_with_block, ["year"], "opened", ["change"])
        .withColumn("electorate", F.expr("change_before + change"))
        .filter("is_vote AND electorate > 0")
        .select("opened", "year", "electorate")
    )
