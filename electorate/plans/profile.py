"""Queries that profile the members of the cohort."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.operators import editing, profile
from electorate.operators.eligibility import cohort
from electorate.plans.defaults import RUN_INSTANT
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.sources.extract import EditLog


def daily_point(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the cohort size as the run's data point in the daily series, without publishing it."""
    return profile.daily_point(
        cohort(EditLog.read(spark, data_dir), as_of, policy), as_of
    )


def accounts_per_edit_count(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count members per exact value of the stored counter and all-time and recent article edits."""
    members = cohort(EditLog.read(spark, data_dir), as_of, policy)
    return profile.frequency_tables(members).withColumnRenamed("value", "editcount")


def log_binned_distribution(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return histograms of the three heavy-tailed edit counts, using base-2 logarithmic bins."""
    return profile.log_binned_distribution(
        cohort(EditLog.read(spark, data_dir), as_of, policy)
    )


def numeric_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize the three edit counts, including the unrounded mean and standard deviation."""
    return profile.numeric_summary(cohort(EditLog.read(spark, data_dir), as_of, policy))


def timestamp_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize registration times, including the mean date that the report omits."""
    return profile.timestamp_summary(
        cohort(EditLog.read(spark, data_dir), as_of, policy)
    )


def top_members(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    places: int = 10,
) -> DataFrame:
    """Return the most active voters per registration year, with their overall cohort rank."""
    return profile.top_members(
        cohort(EditLog.read(spark, data_dir), as_of, policy), places
    )


def edit_concentration(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Measure edit concentration among voters with the Gini coefficient and top shares."""
    return profile.edit_concentration(
        cohort(EditLog.read(spark, data_dir), as_of, policy)
    )


def namespace_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count voters' edits by year and namespace to show how much activity the rule excludes."""
    log = EditLog.read(spark, data_dir)
    return editing.namespace_activity(cohort(log, as_of, policy), log)


def unflagged_bot_suspects(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find voters whose edit rate suggests automation, as the rule excludes only flagged bots."""
    log = EditLog.read(spark, data_dir)
    return editing.find_suspected_bots(cohort(log, as_of, policy), log)
