"""Republish outputs from archived dumps and merge the dumps into a history table."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from electorate.functions.text import chart_line
from electorate.jobs.daily import read_profile
from electorate.operators.archive import (
    with_pseudo_registration,
    dump_sequence,
    extend_runs,
    report_summaries,
)
from electorate.operators.distribution import frequencies
from electorate.operators.profile import unpivot_series, statistics_table
from electorate.session import materialize, run_concurrently
from electorate.sinks.charts import REGISTRATION_CHART
from electorate.sinks.outputs import publish_table
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.dumps import find_dumps, read_dumps
from electorate.sources.extract import EditLog


def quarantine_rejected_lines(rejected: DataFrame, output_dir: str) -> None:
    """Overwrite ``dump_quarantine`` with the rejected dump lines."""
    publish_table(rejected, output_dir, "dump_quarantine")


def republish(dump_path: str, log: EditLog, output_dir: str) -> DataFrame:
    """Publish the report, statistics and year chart for a dump, or for each dump in a directory.

    Eligibility is not re-evaluated; ``log`` is only used to impute missing registrations. Each
    dump overwrites its own partition of the outputs in ``republished``. Returns the contents of
    those partitions as ``file_name, dataset, item, value``.
    """
    spark = log.accounts.sparkSession
    chart = REGISTRATION_CHART
    target_dir = f"{output_dir}/republished"
    if not (file_names := list(find_dumps(spark, dump_path))):
        raise FileNotFoundError(f"There is no dump in {dump_path}")
    dumps = spark.range(1).select(F.explode(F.lit(file_names)).alias("file_name"))
    entries, rejected = read_dumps(spark, dump_path)
    cohorts = materialize(with_pseudo_registration(entries, log))
    year_counts = frequencies(
        unpivot_series(cohorts, [chart.series], ["file_name"]), ["file_name"]
    )
    # Each chart has one line per year. The header row has a null value, so it sorts first.
    lines = (
        year_counts.withColumn(
            "line", chart_line(F.col("value"), F.col("cnt"), F.lit(chart.series))
        )
        .unionByName(
            dumps.withColumn("line", F.lit(chart.header)), allowMissingColumns=True
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "value")
        .select("file_name", "line")
    )
    run_concurrently(
        spark,
        lambda: quarantine_rejected_lines(rejected, output_dir),
        lambda: _dump_partition_writer(report_summaries(cohorts, dumps)).parquet(
            f"{target_dir}/report"
        ),
        lambda: _dump_partition_writer(statistics_table(cohorts, dumps)).parquet(
            f"{target_dir}/statistics"
        ),
        lambda: _dump_partition_writer(lines).text(f"{target_dir}/{chart.dataset}"),
    )
    return read_profile(spark, target_dir, ["file_name"]).filter(
        F.col("file_name").isin(file_names)
    )


def _dump_partition_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.partitionBy("file_name").mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")


def history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the SCD Type 2 table of listed users and names. Current rows have a null ``valid_to``."""
    schema = (
        "user_id BIGINT, first_file STRING, user_name STRING, valid_from TIMESTAMP, "
        "valid_to TIMESTAMP, dumps BIGINT, last_all_time BIGINT, last_file STRING"
    )
    return VersionedTable(
        spark, f"{output_dir}/listing_history", schema, ["user_id", "first_file"]
    )


def merge_dumps(entries: DataFrame, output_dir: str) -> None:
    """Incrementally merge new dumps into the history table. Only current rows are rewritten.

    Raises:
        ValueError: A new dump is older than one already merged. A late dump could split closed
            rows, so the history must be rebuilt in another directory.
    """
    spark = entries.sparkSession
    history = history_table(spark, output_dir)
    dumps_table = VersionedTable(
        spark, f"{output_dir}/merged_dumps", "file_name STRING, dumped_at TIMESTAMP"
    )
    current_rows = history.read().filter("valid_to IS NULL")
    # The high-water mark comes from the history table, so a failure between the two writes is safe.
    is_new = F.col("file_name") > (
        current_rows.agg(F.max("last_file")).first()[0] or ""
    )
    merged_dumps = dumps_table.read().filter(~is_new)

    if (
        late_entry := entries.filter(~is_new)
        .join(merged_dumps, "file_name", "left_anti")
        .first()
    ):
        raise ValueError(
            f"{late_entry.file_name} is older than a dump that the history already holds"
        )
    new_entries = entries.filter(is_new)
    if not new_entries.isEmpty():
        dumps_table.replace(
            merged_dumps.union(new_entries.select(merged_dumps.columns)).distinct()
        )
        history.merge(
            extend_runs(current_rows, new_entries, dump_sequence(dumps_table.read()))
        )
