"""Cohort profiling: headline metrics, summary statistics and distributions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import (
    format_instant,
    seconds_literal,
    utc_date,
    utc_year,
)
from electorate.functions.numbers import (
    divide_down,
    divide_half_even,
    divide_up,
    power_of_two_floor,
)
from electorate.functions.text import SERIES_LABEL
from electorate.operators.distribution import (
    QUARTILES,
    frequencies,
    ranked_frequencies,
    summarize,
    whole_percentile,
)
from electorate.operators.eligibility import EDIT_COUNTS, LAST_YEAR
from electorate.operators.skew import top_n_per_group
from electorate.session import materialize

# The year the wiki started recording registrations. The report counts it separately.
FIRST_RECORDED_YEAR = 2005

YEAR_SERIES = "accounts_by_year"
MEASURES = ("min", "25%", "50%", "75%", "max", "mean")


def unpivot_series(
    cohort: DataFrame, series: Sequence[str] = EDIT_COUNTS, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the cohort to one row of ``keys``, ``series`` and ``value`` per member and series.

    A series is an edit count, ``YEAR_SERIES`` for the registration year, or ``registered_at``
    for the registration time in epoch seconds.
    """
    registered_at = F.unix_seconds("pseudo_registration")
    derived_cols = {
        "registered_at": registered_at,
        YEAR_SERIES: utc_year(registered_at),
    }
    return cohort.withColumns(derived_cols).unpivot(
        list(keys), list(series), "series", "value"
    )


def frequency_tables(
    cohort: DataFrame, series: Sequence[str] = EDIT_COUNTS
) -> DataFrame:
    """Count members (``cnt``) per ``series`` and ``value``. Absent values are not zero-filled."""
    return frequencies(unpivot_series(cohort, series), ["series"])


def log_binned_distribution(cohort: DataFrame) -> DataFrame:
    """Return a histogram of members for each edit count, with bins starting at powers of two."""
    return (
        unpivot_series(cohort)
        .groupBy("series", power_of_two_floor(F.col("value")).alias("bin_low"))
        .agg(F.count("*").alias("cnt"))
        .selectExpr(
            "series", "bin_low", "bin_low + greatest(bin_low - 1, 0) AS bin_high", "cnt"
        )
    )


def daily_point(cohort: DataFrame, as_of: datetime) -> DataFrame:
    """Return this run's row of the daily time series: ``date, cnt, series``."""
    return cohort.agg(
        utc_date(seconds_literal(as_of)).alias("date"),
        F.count("*").alias("cnt"),
        F.lit(SERIES_LABEL).alias("series"),
    )


def registration_count_aggs(year: int = FIRST_RECORDED_YEAR) -> list[Column]:
    """Return aggregates that count null registrations and registrations recorded in ``year``."""
    return [
        F.count_if(F.isnull("registration")).alias("registration_unknown"),
        F.count_if(utc_year(F.unix_seconds("registration")) == year).alias(
            "registration_in_year"
        ),
    ]


def report_summary(
    cohort: DataFrame, as_of: datetime, year: int = FIRST_RECORDED_YEAR
) -> DataFrame:
    """Return one summary row with the cohort size, run timestamp and registration counts."""
    run_timestamp = seconds_literal(as_of)
    return cohort.agg(
        F.count("*").alias("cnt"),
        run_timestamp.alias("timestamp"),
        format_instant(run_timestamp).alias("timestamp_formatted"),
        *registration_count_aggs(year),
    )


def numeric_summary(cohort: DataFrame) -> DataFrame:
    """Return count, mean, stddev, min, max and quartiles per edit count, even with no members."""
    series_names = cohort.sparkSession.range(1).select(
        F.explode(F.lit(list(EDIT_COUNTS))).alias("series")
    )
    return series_names.join(
        summarize(unpivot_series(cohort), ["series"]), "series", "left"
    ).select(
        F.col("series").alias("column_name"),
        F.zeroifnull("cnt").alias("cnt"),
        "mean",
        "std",
        "min_value",
        *map(whole_percentile, QUARTILES),
        "max_value",
    )


def timestamp_summary(cohort: DataFrame) -> DataFrame:
    """Return one row with the mean, min, max and quartiles of registration time, as dates."""
    epoch_stats = {
        "mean": divide_down(F.col("total"), F.col("cnt")),
        "min": F.col("min_value"),
        **{f"p{percent}": whole_percentile(percent) for percent in QUARTILES},
        "max": F.col("max_value"),
    }
    return summarize(unpivot_series(cohort, ["registered_at"]), ["series"]).agg(
        F.zeroifnull(F.max("cnt")).alias("cnt"),
        *(
            F.max(utc_date(value)).alias(f"{name}_date")
            for name, value in epoch_stats.items()
        ),
    )


def statistics_table(cohort: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Build the report's table of six statistics for the registration date and each edit count.

    Quartiles are rounded down and means are rounded half to even. The report omits the mean date.
    If ``runs`` is given, statistics are computed per run, and ``cohort`` must have its columns.
    """
    series = ("registered_at", *EDIT_COUNTS)
    measure_values = F.array(
        "min_value",
        *map(whole_percentile, QUARTILES),
        "max_value",
        divide_half_even(F.col("total"), F.col("cnt")),
    )
    keys = [] if runs is None else runs.columns
    pivoted = (
        summarize(unpivot_series(cohort, series, keys), [*keys, "series"])
        .withColumn("cells", measure_values)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max(IF(series = '{name}', cells, NULL)) AS {name}")
                for name in series
            )
        )
    )
    pivoted = runs.join(pivoted, keys, "left") if keys else pivoted
    registered_at = F.expr("IF(measure != 'mean', registered_at[row], NULL)")
    return pivoted.select(
        F.posexplode(F.lit(list(MEASURES))).alias("row", "measure"), "*"
    ).select(
        *keys,
        "measure",
        utc_date(registered_at).alias("registration_date"),
        *(F.get(name, "row").alias(name) for name in EDIT_COUNTS),
    )


def top_members(cohort: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most active members per registration year, with their cohort-wide rank."""
    year = utc_year(F.unix_seconds("pseudo_registration")).alias("year")
    activity = materialize(
        cohort.select(year, "user_id", "user_name", F.col(LAST_YEAR).alias("value"))
    )
    top_per_year = top_n_per_group(
        activity, ["year"], [F.desc("value"), "user_id"], top_n
    )
    return top_per_year.join(ranked_frequencies(activity, []), "value").selectExpr(
        "year",
        "bigint(place) AS place",
        "user_id",
        "user_name",
        f"value AS {LAST_YEAR}",
        "cnt_total - cnt_before - cnt + 1 AS overall_rank",
    )


def edit_concentration(cohort: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and the top members' share for each edit count."""

    def clamp_to_frequency(remaining: Column) -> Column:
        """Clamp ``remaining`` between zero and the number of members with this value."""
        return F.least(F.greatest(remaining, F.lit(0)), "cnt")

    def top_share(percent: int) -> Column:
        remaining = F.expr(
            f"(cnt_total * {percent} + 99) DIV 100 - (cnt_total - cnt_before - cnt)"
        )
        share = clamp_to_frequency(remaining) * F.expr(
            "try_divide(double(value), mass_total)"
        )
        return F.sum(share).alias(f"top_{percent}_share")

    # Differences from all smaller values sum to value * cnt_before - mass_before, which avoids
    # a self-join.
    gini = F.expr(
        """try_divide(
        sum(double(mass * cnt_before - mass_before * cnt)), double(sum(mass)) * sum(cnt))"""
    )
    doubled_shortfall = F.expr("2 * (mass_before + mass) - mass_total")
    members_for_half = divide_up(doubled_shortfall, F.expr("2BD * nullif(value, 0)"))
    return (
        ranked_frequencies(unpivot_series(cohort), ["series"])
        .groupBy("series")
        .agg(
            F.sum("mass").cast("long").alias("total"),
            gini.alias("gini"),
            top_share(1),
            top_share(10),
            F.sum(clamp_to_frequency(members_for_half)).alias("members_for_half"),
        )
    )
