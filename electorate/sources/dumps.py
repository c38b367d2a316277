"""Read TSV cohort dumps of past runs, from disk or from ``file_name, line_no, line`` rows.

Legacy dumps may be corrupt, so they are parsed line by line to isolate malformed records.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from electorate.folders import list_folder, exists, is_folder
from electorate.functions.packed_time import try_unpack_time
from electorate.functions.text import unquote
from electorate.session import materialize
from electorate.sinks.snapshot import read_snapshots
from electorate.sources.schemas import RAW_SCHEMAS, empty_table
from electorate.sources.text_files import read_lines

# Patterns for the file name, which embeds the time in epoch seconds, and for each field in order.
_FILE_NAME_PATTERN = r"result_([0-9]{10})(\.[0-9]+)?\.tsv"
_NUMBER_PATTERN = "[0-9]{1,18}"
_FIELD_PATTERNS = {
    "row_index": _NUMBER_PATTERN,
    "user_id": _NUMBER_PATTERN,
    "user_name": r"[^\t]*",
    "user_editcount": _NUMBER_PATTERN,
    "user_registration": r"([0-9]{14}(\.0)?)?",
    "user_editcount_ns0_last_year": _NUMBER_PATTERN,
    "user_editcount_ns0_all_time": _NUMBER_PATTERN,
}
_LINE_PATTERN = r"\A" + r"\t".join(_FIELD_PATTERNS.values()) + r"\z"


def is_dump() -> Column:
    """Return whether ``file_name`` matches the dump naming pattern."""
    return F.col("file_name").rlike(rf"\A{_FILE_NAME_PATTERN}\z")


def dump_time() -> Column:
    """Extract the timestamp from a dump's ``file_name``, truncated to seconds."""
    return F.timestamp_seconds(
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1).cast("long")
    )


def find_dumps(spark: SparkSession, location: str) -> dict[str, str]:
    """Map dump names to paths. ``location`` is a single dump or a directory of dumps."""
    if not exists(spark, location := location.rstrip("/")):
        raise FileNotFoundError(location)
    if re.fullmatch(_FILE_NAME_PATTERN, name := location.rpartition("/")[2]):
        return {name: location}
    names = list_folder(spark, location)
    return {
        name: f"{location}/{name}"
        for name in names
        if re.fullmatch(_FILE_NAME_PATTERN, name)
    }


def read_dumps(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Read a dump or a directory of dumps, returning the same outputs as ``parse_dumps``.

    Single files are parsed as legacy dumps. Directories written by daily runs use the lossless
    snapshot reader instead, since their quoted user names may contain tabs and line breaks.
    """
    paths = set(find_dumps(spark, location).values())
    snapshot_paths = {path for path in paths if is_folder(spark, path)}
    empty_df = empty_table(spark, RAW_SCHEMAS["snapshot_lines"])
    legacy_paths = sorted(paths - snapshot_paths)
    valid_df, rejected_df = parse_dumps(
        read_lines(spark, *legacy_paths) if legacy_paths else empty_df
    )
    if snapshot_paths:
        derived_columns = {
            "line_no": F.col("row_index") + 1,
            "dumped_at": dump_time(),
            "registration": try_unpack_time("user_registration"),
        }
        snapshots_df = read_snapshots(spark, sorted(snapshot_paths)).withColumns(
            derived_columns
        )
        valid_df = valid_df.union(materialize(snapshots_df.select(valid_df.columns)))
    return valid_df, rejected_df


def parse_dumps(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse dump lines into typed records and rejected lines.

    Fields are read by position, regardless of the header. Files that are not dumps are ignored
    and input rows are deduplicated.
    """
    body_df = (
        lines_df.filter(is_dump() & (F.col("line_no") != 0))
        .select("file_name", "line_no", "line")
        .distinct()
        .withColumn(
            "fields", F.when(F.col("line").rlike(_LINE_PATTERN), F.split("line", "\t"))
        )
    )
    fields = {
        name: F.get("fields", position).cast(
            "long" if pattern == _NUMBER_PATTERN else "string"
        )
        for position, (name, pattern) in enumerate(_FIELD_PATTERNS.items())
    }
    rejection_reason = F.expr(
        """CASE
        WHEN fields IS NULL THEN 'bad_fields'
        WHEN user_registration IS NOT NULL AND registration IS NULL THEN 'bad_registration' END"""
    )
    parsed_df = materialize(
        body_df.withColumns({"dumped_at": dump_time(), **fields})
        .withColumn("user_name", unquote(F.col("user_name")))
        .withColumn(
            "user_registration", F.expr("nullif(replace(user_registration, '.0'), '')")
        )
        .withColumn("registration", try_unpack_time("user_registration"))
        .withColumn("defect", rejection_reason)
        .drop("fields", "row_index")
    )
    valid_df = parsed_df.filter("defect IS NULL").drop("line", "defect")
    rejected_df = parsed_df.filter("defect IS NOT NULL").select(
        "file_name", "line_no", "line", "defect"
    )
    return valid_df, rejected_df
