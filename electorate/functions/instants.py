"""UTC calendar arithmetic on epoch seconds.

Operators represent timestamps as integer epoch seconds, so results are independent of the session
and system time zones.
"""

import calendar
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def epoch_seconds(instant: datetime) -> int:
    """Convert ``instant`` to integer epoch seconds. Naive datetimes are treated as UTC."""
    return calendar.timegm(instant.utctimetuple())


def to_utc_date(instant: datetime) -> date:
    """Return the UTC date of ``instant``."""
    return datetime.fromtimestamp(epoch_seconds(instant), UTC).date()


def seconds_literal(instant: datetime) -> Column:
    """Return ``instant`` as a literal column of epoch seconds."""
    return F.lit(epoch_seconds(instant)).cast("long")


def date_literal(day: date) -> Column:
    """Return ``day`` as a literal date column."""
    return F.expr(f"DATE '{day.isoformat()}'")


def ntz_to_epoch_seconds(column: str) -> Column:
    """Convert ``TIMESTAMP_NTZ`` to exact decimal epoch seconds; a cast would use the session zone."""
    return F.expr(f"{column} - TIMESTAMP_NTZ '1970-01-01 00:00:00'").cast(
        "decimal(18, 6)"
    )


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_month(seconds: Column) -> Column:
    """Truncate epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_date(seconds), "month")


def month_label(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM`` in UTC."""
    return F.substring(utc_date(seconds).cast("string"), 1, 7)


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(utc_date(seconds)).cast("long")


def start_of_day(day: Column) -> Column:
    """Return midnight UTC on ``day`` as epoch seconds."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def run_start_time(day: Column, as_of: datetime) -> Column:
    """Return the daily run's start time on ``day``. All runs start at the time of day of ``as_of``."""
    return start_of_day(day) + epoch_seconds(as_of) % SECONDS_PER_DAY


def next_run_date(seconds: Column, as_of: datetime) -> Column:
    """Return the date of the first daily run that starts at or after ``seconds``."""
    return utc_date(
        seconds + (SECONDS_PER_DAY - 1 - epoch_seconds(as_of) % SECONDS_PER_DAY)
    )


def format_instant(seconds: Column) -> Column:
    """An instant as the report prints it, such as ``9. July 2021, 7:05:00 (UTC)``."""
    day = F.dayofmonth(utc_date(seconds))
    month = F.date_format(utc_month(seconds), "MMMM yyyy")
    return F.format_string(
        "%d. %s, %d:%02d:%02d (UTC)", day, month, *clock_time(seconds)
    )


def clock_time(seconds: Column) -> tuple[Column, Column, Column]:
    """Extract the UTC hour, minute and second from epoch seconds."""
    second_of_day = F.pmod(seconds, SECONDS_PER_DAY)
    return (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
