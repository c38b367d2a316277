"""Queries on past community votes and the ballots cast in them."""

from pyspark.sql import DataFrame, SparkSession

from electorate.operators import ballots
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.session import resolve_output_folder
from electorate.sinks.outputs import publish_table
from electorate.sources.extract import EditLog, read_table


def ballot_check(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each ballot's validity and a recount of each vote that excludes invalid ballots."""
    folder = resolve_output_folder(spark, output_dir)
    validated_df = ballots.validate_ballots(*_inputs(spark, data_dir), policy)
    published_df = publish_table(validated_df, folder, "ballot_verdicts")
    recount_df = publish_table(ballots.recount(published_df), folder, "recount")
    return ballots.with_recount(published_df, recount_df)


def vote_turnout(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count eligible accounts and how many of them voted, by vote and registration year."""
    return ballots.turnout(*_inputs(spark, data_dir), policy)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, EditLog]:
    ballots_df, votes_df = (
        read_table(spark, data_dir, table) for table in ("ballots", "votes")
    )
    return ballots_df, votes_df, EditLog.read(spark, data_dir)
