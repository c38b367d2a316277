"""Parse and format the wiki database's packed timestamps: 14 ASCII digits, ``yyyyMMddHHmmss``, UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from electorate.functions.instants import SECONDS_PER_DAY, clock_time, utc_date


def try_unpack_time(column: str) -> Column:
    """Parse a packed timestamp from a binary, string, integer or double column; null if invalid.

    The value is cast to an integer and split into fields by division. This is several times faster
    than pattern-based parsing and is independent of the session time zone. Spark's subexpression
    elimination covers the repeated cast in projections but not in filters, so filter large tables
    after aggregating.
    """
    text = f"CAST(`{column}` AS STRING)"
    # Avoid scientific notation for doubles. The type check is constant-folded before execution.
    plain_digits = f"replace(string(TRY_CAST({text} AS DECIMAL(17, 3))), '.000')"
    text = f"IF(typeof(`{column}`) = 'double', {plain_digits}, {text})"
    number = f"TRY_CAST({text} AS BIGINT)"
    year = f"({number} DIV {10**10})"
    month, day, hour, minute, second = (
        f"({number} DIV {10**exponent} % 100)" for exponent in (8, 6, 4, 2, 0)
    )
    # The cast accepts signs and whitespace, but 14 significant digits in 14 bytes rule them out.
    is_all_digits = f"({year} >= 1000 OR {year} >= 1 AND {text} RLIKE '[0-9]{{14}}')"
    days_in_month = f"""CASE
        WHEN {month} IN (4, 6, 9, 11) THEN 30
        WHEN {month} != 2 THEN 31
        WHEN {year} % IF({year} % 100 = 0, 400, 4) = 0 THEN 29
        ELSE 28 END"""
    return F.expr(f"""CASE
        WHEN octet_length({text}) = 14 AND {is_all_digits}
            AND {month} >= 1 AND {month} <= 12 AND {day} >= 1 AND {day} <= {days_in_month}
            AND {hour} < 24 AND {minute} < 60 AND {second} < 60
        THEN timestamp_seconds(
            unix_date(make_date({year}, {month}, {day})) * {SECONDS_PER_DAY}L
            + {hour} * 3600 + {minute} * 60 + {second})
        END""")


def unpack_time(column: str) -> Column:
    """Parse a packed timestamp column, failing the job on null or malformed values."""
    error_message = F.format_string(
        f"Malformed {column}: '%s'", F.col(column).cast("string")
    )
    return F.coalesce(try_unpack_time(column), F.raise_error(error_message))


def is_malformed_time(column: str) -> Column:
    """Return whether a value is non-null, non-empty and not a valid packed timestamp."""
    return (
        F.coalesce(F.length(column) > 0, F.lit(False))
        & try_unpack_time(column).isNull()
    )


def pack_time(seconds: Column) -> Column:
    """Convert epoch seconds to a 14-digit ``yyyyMMddHHmmss`` integer."""
    hour, minute, second = clock_time(seconds)
    day = F.translate(utc_date(seconds).cast("string"), "-", "").cast("long")
    return day * 1_000_000 + hour * 10_000 + minute * 100 + second
