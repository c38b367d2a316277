"""Validate a raw extract and land it as typed tables."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.functions.instants import month_label, utc_date
from electorate.operators.audits import count_violations, find_violations
from electorate.session import run_concurrently
from electorate.sinks.outputs import publish_table
from electorate.sources.extract import EditLog
from electorate.sources.schemas import DECODED_SCHEMAS, EXTRACT_KEYS


def validate(log: EditLog, output_dir: str, as_of: datetime) -> DataFrame:
    """Write rows that fail validation to ``violations`` and return the count per check."""
    violations = publish_table(find_violations(log, as_of), output_dir, "violations")
    return count_violations(violations, log)


def land_extract(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Overwrite the typed copies of the five tables. Revisions are partitioned by ``month``."""
    log = EditLog.read(spark, input_dir)
    month = month_label(F.unix_seconds("rev_timestamp"))
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    revisions = log.revisions.withColumn("month", month).hint("rebalance", "month")
    run_concurrently(
        spark,
        partial(publish_table, revisions, output_dir, "revisions", ["month"]),
        *(
            partial(publish_table, getattr(log, table), output_dir, table)
            for table in EXTRACT_KEYS
            if table != "revisions"
        ),
    )


def read_landed(spark: SparkSession, landing_dir: str) -> EditLog:
    """Read the landed typed tables. Every operator accepts them in place of a raw extract."""
    schemas = DECODED_SCHEMAS | {
        "revisions": f"{DECODED_SCHEMAS['revisions']}, month STRING"
    }
    tables = {
        table: spark.read.schema(schemas[table]).parquet(f"{landing_dir}/{table}")
        for table in EXTRACT_KEYS
    }
    return EditLog.from_decoded(**tables)


def manifest(log: EditLog) -> DataFrame:
    """Compute row counts, null counts and min/max values for each table.

    Revisions are profiled per month; other tables have ``month`` set to ``all``.
    """
    return reduce(
        DataFrame.unionByName, (_profile_table(log, table) for table in EXTRACT_KEYS)
    )


def _profile_table(log: EditLog, table: str) -> DataFrame:
    df = getattr(log, table)
    event_time = F.expr("rev_timestamp" if table == "revisions" else "timestamp(NULL)")
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
    return (
        df.groupBy(
            F.lit(table).alias("table_name"),
            F.trunc(utc_date(F.unix_seconds(event_time)), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"sum({null_count_expr}) AS null_cells"),
            F.min(EXTRACT_KEYS[table]).alias("min_id"),
            F.max(EXTRACT_KEYS[table]).alias("max_id"),
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
        )
        .withColumn("month", F.expr("ifnull(left(string(month), 7), 'all')"))
    )
