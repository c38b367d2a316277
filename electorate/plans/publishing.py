"""Queries that write the outputs of a daily run, then read them back and return them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from electorate.jobs import daily, series
from electorate.operators import profile
from electorate.operators.eligibility import cohort
from electorate.plans.defaults import RUN_INSTANT
from electorate.policy import DEFAULT_POLICY, Policy
from electorate.session import materialize, resolve_output_folder
from electorate.sinks import charts, snapshot
from electorate.sinks.outputs import publish_table
from electorate.sources.extract import EditLog
from electorate.sources.series import read_series_lines


def daily_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full daily job and return its five outputs as ``dataset, item, value`` rows."""
    folder = resolve_output_folder(spark, output_dir)
    daily.run_daily(spark, data_dir, folder, as_of, policy)
    return daily.read_outputs(spark, folder, as_of)


def write_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cohort as a tab-separated snapshot named after the run."""
    folder = resolve_output_folder(spark, output_dir)
    members = materialize(cohort(EditLog.read(spark, data_dir), as_of, policy))
    snapshot.write_snapshot(members, folder, as_of)
    return snapshot.read_snapshot(spark, folder, as_of)


def report_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the voter count, the run timestamp and the number of missing registration times."""
    summary = profile.report_summary(
        cohort(EditLog.read(spark, data_dir), as_of, policy), as_of
    )
    return publish_table(summary, resolve_output_folder(spark, output_dir), "report")


def statistics_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the min, max, quartiles and mean of the registration dates and edit counts."""
    stats = profile.statistics_table(
        cohort(EditLog.read(spark, data_dir), as_of, policy)
    )
    return publish_table(stats, resolve_output_folder(spark, output_dir), "statistics")


def accounts_per_registration_year(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the chart data for voter counts by registration year."""
    members = cohort(EditLog.read(spark, data_dir), as_of, policy)
    year_counts = materialize(profile.frequency_tables(members, [profile.YEAR_SERIES]))
    charts.publish_charts(
        year_counts,
        resolve_output_folder(spark, output_dir),
        [charts.REGISTRATION_CHART],
    )
    return year_counts.selectExpr("value AS year", "cnt", "series")


def export_chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the cohort's four frequency tables as sorted text files for the charts."""
    folder = resolve_output_folder(spark, output_dir)
    members = cohort(EditLog.read(spark, data_dir), as_of, policy)
    frequencies = profile.frequency_tables(
        members, [chart.series for chart in charts.CHARTS]
    )
    charts.publish_charts(materialize(frequencies), folder)
    return charts.read_charts(spark, folder)


def append_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the cohort size to the daily series text output, leaving existing lines unchanged."""
    point = profile.daily_point(
        cohort(EditLog.read(spark, data_dir), as_of, policy), as_of
    )
    published_lines = read_series_lines(spark, data_dir)
    return series.append_line(
        point, published_lines, resolve_output_folder(spark, output_dir), as_of
    )


def upsert_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = RUN_INSTANT,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the run's data point into the series table, so a same-day rerun overwrites it."""
    published_lines = read_series_lines(spark, data_dir)
    table = series.import_points(
        published_lines, resolve_output_folder(spark, output_dir)
    )
    members = cohort(EditLog.read(spark, data_dir), as_of, policy)
    series.upsert_points(profile.daily_point(members, as_of), table)
    return table.read().drop("source")
