"""Queries that ingest an extract and run data quality checks on it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.jobs import landing
from electorate.operators import audits, registration
from electorate.plans.defaults import RUN_INSTANT
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.session import resolve_output_folder
from electorate.sources.extract import EditLog


def scan_edit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the five raw tables as typed tables and return a manifest of the output."""
    folder = resolve_output_folder(spark, output_dir)
    landing.land_extract(spark, data_dir, folder)
    return landing.manifest(landing.read_landed(spark, folder))


def validate_edit_log(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the broken references and invalid values that the rule would drop or fail on."""
    return landing.validate(
        EditLog.read(spark, data_dir), resolve_output_folder(spark, output_dir), as_of
    )


def counter_drift(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find accounts whose stored counter differs from the log, and flag those it disqualifies."""
    return audits.counter_drift(EditLog.read(spark, data_dir), policy)


def repeated_edit_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find accounts with duplicate imported edits, and whether eligibility depends on them."""
    return audits.repeated_edit_impact(EditLog.read(spark, data_dir), as_of, policy)


def late_edit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late revisions arrive, to size the lookback window of a daily refresh."""
    return audits.late_edit_audit(EditLog.read(spark, data_dir))


def impute_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's registration time, falling back to its first edit when missing."""
    return registration.impute_registration(EditLog.read(spark, data_dir))


def registration_proxy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate first edit time as a proxy for registration time, on accounts that have both."""
    return registration.proxy_error(EditLog.read(spark, data_dir))
