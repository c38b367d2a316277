"""Schemas of all input tables, as delivered by the source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RAW_SCHEMAS = {
    "revisions": "rev_id BIGINT, rev_page BIGINT, rev_actor BIGINT, rev_timestamp BINARY",
    "wiki_pages": "page_id BIGINT, page_namespace INT",
    "actors": "actor_id BIGINT, actor_user BIGINT",
    "accounts": "user_id BIGINT, user_name BINARY, user_editcount BIGINT, user_registration BINARY",
    "memberships": "ug_user BIGINT, ug_group STRING",
    "revision_feed": (
        "rev_id BIGINT, rev_page BIGINT, rev_actor BIGINT, rev_timestamp BINARY, "
        "logged_at TIMESTAMP_NTZ"
    ),
    "page_feed": "change_id BIGINT, page_id BIGINT, page_namespace INT, logged_at TIMESTAMP_NTZ",
    "snapshot_lines": "file_name STRING, line_no BIGINT, line STRING",
    "series_lines": "line_no BIGINT, line STRING",
    "votes": "vote_id BIGINT, opened_at TIMESTAMP_NTZ",
    "ballots": "ballot_id BIGINT, vote_id BIGINT, user_id BIGINT, choice STRING",
    "page_log": (
        "log_id BIGINT, page_id BIGINT, old_namespace INT, new_namespace INT, "
        "changed_at TIMESTAMP_NTZ"
    ),
    "membership_log": (
        "log_id BIGINT, ug_user BIGINT, ug_group STRING, granted BOOLEAN, changed_at TIMESTAMP_NTZ"
    ),
}

# Schemas after decoding, which affects only two tables.
DECODED_SCHEMAS = RAW_SCHEMAS | {
    "revisions": "rev_id BIGINT, rev_page BIGINT, rev_actor BIGINT, rev_timestamp TIMESTAMP",
    "accounts": "user_id BIGINT, user_name STRING, user_editcount BIGINT, user_registration STRING",
}

# The five tables of an extract and the range-partitioning column of each.
# Every table is listed before the tables that it references.
EXTRACT_KEYS = {
    "revisions": "rev_id",
    "wiki_pages": "page_id",
    "actors": "actor_id",
    "memberships": "ug_user",
    "accounts": "user_id",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def column_names(table: str) -> list[str]:
    """Return the column names of ``table`` in schema order."""
    return [column.split()[0] for column in RAW_SCHEMAS[table].split(",")]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the DDL ``schema`` that the optimizer can prune."""
    return spark.sql(f"SELECT inline(array(CAST(NULL AS STRUCT<{schema}>))) LIMIT 0")


def check_schema(df: DataFrame, table: str) -> None:
    """Validate ``df`` against the raw schema of ``table``. Extra columns are allowed.

    Raises:
        SchemaMismatchError: A column is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(RAW_SCHEMAS[table])
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
