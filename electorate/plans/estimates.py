"""Approximate queries based on sketches, samples and fitted models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.models import bins, forecast, lapse, projection, registration, tail
from electorate.operators import estimates
from electorate.operators.eligibility import cohort
from electorate.operators.profile import frequency_tables
from electorate.operators.registration import impute_registration
from electorate.plans.defaults import RUN_INSTANT
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.session import resolve_output_folder
from electorate.sinks.outputs import publish_table
from electorate.sources.extract import EditLog


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate quantiles of yearly article edits per account, to assess the recent-edit minimum."""
    return estimates.activity_quantiles(EditLog.read(spark, data_dir), policy)


def approx_active_editors(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct article editors (the potential voters) per month and trailing year."""
    return estimates.estimate_active_editors(EditLog.read(spark, data_dir), policy)


def approx_heavy_actors(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the heavy hitters among editors and report whether they are flagged as bots."""
    return estimates.find_heavy_hitters(EditLog.read(spark, data_dir), policy)


def sampled_cohort_size(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Estimate the cohort size from a deterministic 10% sample of accounts."""
    return estimates.estimate_cohort_size(
        EditLog.read(spark, data_dir), as_of, policy, seed=seed
    )


def natural_edit_bins(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Bin the three edit counts for charts, since exact frequencies are too granular to publish."""
    members = cohort(EditLog.read(spark, data_dir), as_of, policy)
    return bins.natural_bins(frequency_tables(members))


def edit_tail_fit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fit a power law to the tail of each edit count distribution."""
    return tail.fit_tails(
        frequency_tables(cohort(EditLog.read(spark, data_dir), as_of, policy))
    )


def cohort_projection(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    years: int = 10,
) -> DataFrame:
    """Project voter counts, assuming the last year's inflow, lapses and reactivations continue."""
    transitions = projection.state_transitions(
        EditLog.read(spark, data_dir), as_of, policy
    )
    return projection.project_states(transitions, years)


def cohort_size_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    horizon_days: int = 90,
) -> DataFrame:
    """Backtest the cohort size forecast against actuals for the last ``horizon_days`` days."""
    return forecast.backtest_cohort_size(
        EditLog.read(spark, data_dir), as_of, policy, horizon_days
    )


def lapse_prediction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on earlier years and return lapse risk and outcomes for the voters of a year ago."""
    folder = resolve_output_folder(spark, output_dir)
    return lapse.predict_lapses(
        EditLog.read(spark, data_dir), as_of, policy, folder, years_back=1
    )


def registration_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a registration time for every account with edits.

    Also publishes the holdout error of the model and of the first-edit baseline.
    """
    accounts = impute_registration(EditLog.read(spark, data_dir))
    predictions = registration.estimate_registrations(accounts)
    errors = registration.held_out_error(predictions)
    publish_table(
        errors, resolve_output_folder(spark, output_dir), "registration_error"
    )
    return predictions
