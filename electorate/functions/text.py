"""Text decoding, field quoting and chart data formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for data points in the published daily series.
SERIES_LABEL = "grtv"


def decode_text(column: str) -> Column:
    """Decode a binary column as UTF-8 without altering its content. Invalid bytes fail the job."""
    return F.validate_utf8(F.col(column).cast("string"))


def quote(field: Column) -> Column:
    """Quote a field that contains a quote, tab or line break, doubling any embedded quotes."""
    quoted = F.format_string('"%s"', F.replace(field, F.lit('"'), F.lit('""')))
    return F.when(field.rlike(r'["\t\r\n]'), quoted).otherwise(field)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded ones. Unquoted fields are returned unchanged."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(r'(?s)\A".*"\z'), unquoted).otherwise(field)


def chart_line(value: Column, count: Column, label: Column) -> Column:
    """Format a line of chart data as ``VALUE,COUNT,"LABEL"``, quoting only the label."""
    return F.format_string('%s,%s,"%s"', value, count, label)


def series_date(day: Column) -> Column:
    """Format a date as ``yyyy/MM/dd`` for the daily series."""
    return F.translate(day.cast("string"), "-", "/")
