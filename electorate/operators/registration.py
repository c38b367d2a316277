"""Account registration times, with missing values imputed from the first edit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import utc_year
from electorate.functions.packed_time import is_malformed_time, try_unpack_time
from electorate.operators.activity import first_edits
from electorate.operators.distribution import summarize
from electorate.session import materialize
from electorate.sources.extract import EditLog


def impute_registration(log: EditLog) -> DataFrame:
    """Return each account's registration time and its source, falling back to the first edit.

    A malformed registration is flagged and treated as missing.
    """
    source = F.expr("""CASE
        WHEN registration IS NOT NULL THEN 'recorded'
        WHEN first_edit IS NOT NULL THEN 'first_edit'
        ELSE 'unknown' END""")
    return (
        log.accounts.withColumn("registration", try_unpack_time("user_registration"))
        .join(first_edits(log), "user_id", "left")
        .select(
            "user_id",
            "user_name",
            "registration",
            "first_edit",
            F.coalesce("registration", "first_edit").alias("pseudo_registration"),
            source.alias("source"),
            is_malformed_time("user_registration").alias("malformed"),
        )
    )


def proxy_error(log: EditLog) -> DataFrame:
    """Summarize the lag in seconds from registration to first edit, per registration year."""
    registered_at = F.unix_seconds("registration")
    first_edit_at = F.unix_seconds("first_edit")
    lags = materialize(
        impute_registration(log)
        .filter("first_edit IS NOT NULL")
        .select(
            utc_year(registered_at).alias("year"),
            utc_year(first_edit_at).alias("edit_year"),
            (first_edit_at - registered_at).alias("value"),
        )
    )
    mismatch_counts = lags.groupBy("year").agg(
        F.expr("count_if(value < 0) AS edited_before"),
        F.expr("count_if(edit_year != year) AS other_year"),
    )
    return mismatch_counts.join(summarize(lags, ["year"], [50, 90]), "year").selectExpr(
        "year",
        "cnt",
        "edited_before",
        "other_year",
        "double(p50) AS median_lag",
        "double(p90) AS p90_lag",
    )
