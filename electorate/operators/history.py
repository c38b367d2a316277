"""The daily voter count series recomputed from the edit log, with breakdowns and audits."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from electorate.functions.instants import (
    date_literal,
    to_utc_date,
    next_run_date,
    run_start_time,
    utc_date,
    utc_month,
)
from electorate.functions.packed_time import pack_time
from electorate.functions.text import SERIES_LABEL, series_date
from electorate.operators.activity import (
    daily_time_buckets,
    revisions_with_epoch_seconds,
)
from electorate.operators.distribution import QUARTILES, summarize, whole_percentile
from electorate.operators.eligibility import ALL_TIME, LAST_YEAR
from electorate.operators.spells import (
    to_run_date_periods,
    build_daily_ledger,
    daily_periods,
    eligible_periods,
    merge_periods,
    explode_recurring_dates,
)
from electorate.policy import Policy
from electorate.session import materialize
from electorate.sources.extract import EditLog


def dates_between(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate every ``date`` from ``start_date`` through ``end_date``."""
    offsets = spark.range((end_date - start_date).days + 1)
    return offsets.select(
        F.date_add(date_literal(start_date), F.expr("int(id)")).alias("date")
    )


def dates_since(df: DataFrame, date_col: Column, as_of: datetime) -> DataFrame:
    """Generate every ``date`` from the earliest ``date_col`` in ``df`` through ``as_of``."""
    bounds = df.agg(
        F.min(date_col).alias("first"), date_literal(to_utc_date(as_of)).alias("last")
    )
    return bounds.filter("first <= last").selectExpr(
        "explode(sequence(first, last)) AS date"
    )


def log_date_range(log: EditLog, as_of: datetime) -> DataFrame:
    """Generate every ``date`` from the earliest revision through ``as_of``."""
    return dates_since(log.beginning(), utc_date(F.col("at")), as_of)


def count_periods_per_date(
    dates: DataFrame, periods_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the periods covering each ``date``, with one column per named set of periods."""
    deltas = [
        df.selectExpr(f"stack(2, starts, 1, ends, -1) AS (date, {name})")
        for name, df in periods_by_name.items()
    ]
    daily = sum_per_date([dates.selectExpr("date", "1 AS wanted"), *deltas])
    # The unpartitioned window is safe: it has one row per date, regardless of the log's size.
    running_totals = {
        name: F.sum(name).over(Window.orderBy("date")) for name in periods_by_name
    }
    return daily.withColumns(running_totals).filter("wanted > 0").drop("wanted")


def eligibility_history(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Count the eligible voters at every daily run from the first revision through ``as_of``."""
    periods = daily_periods(log, as_of, policy)
    counts = count_periods_per_date(log_date_range(log, as_of), {"cnt": periods})
    return counts.withColumn("series", F.lit(SERIES_LABEL))


def cohort_turnover(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Count monthly first entries, returns and exits between daily runs, and the closing total."""
    periods = merge_periods(daily_periods(log, as_of, policy))
    events = periods.selectExpr("""stack(2,
        starts, int(spell_no = 1), int(spell_no > 1), 0,
        ends, 0, 0, 1) AS (date, first_entries, returns, exits)""")
    events_to_date = events.filter(F.col("date") <= date_literal(to_utc_date(as_of)))
    dates = dates_since(log.beginning(), utc_month(F.col("at")), as_of)
    month = F.trunc("date", "month")
    monthly = sum_per_date(
        [df.withColumn("date", month) for df in (events_to_date, dates)]
    )
    # The unpartitioned window is safe: it has one row per month.
    closing_count = F.sum(F.expr("first_entries + returns - exits")).over(
        Window.orderBy("date")
    )
    return monthly.withColumn("cnt", closing_count).withColumnRenamed("date", "month")


def statistics_history(log: EditLog, as_of: datetime, policy: Policy) -> DataFrame:
    """Summarize voters' lifetime and recent article edit counts on the first of every month."""
    periods = daily_periods(log, as_of, policy)
    counts = (
        explode_recurring_dates(
            periods, to_utc_date(as_of).replace(day=1), every_months=1
        )
        .withColumnsRenamed({"article_edits": ALL_TIME, "recent_edits": LAST_YEAR})
        .unpivot("date", [ALL_TIME, LAST_YEAR], "column_name", "value")
    )
    keys = ["date", "column_name"]
    return summarize(counts, keys).select(
        *keys,
        "cnt",
        "mean",
        "min_value",
        *map(whole_percentile, QUARTILES),
        "max_value",
    )


def calendar_rule_gap(
    log: EditLog, as_of: datetime, fixed_policy: Policy, calendar_policy: Policy
) -> DataFrame:
    """Compare daily voter counts under two policies that differ only in their time spans."""
    ledger = materialize(build_daily_ledger(log, as_of, fixed_policy))

    def build_periods(policy: Policy) -> DataFrame:
        periods = eligible_periods(ledger, policy, tasks=log.hot_keys.tasks)
        return materialize(merge_periods(to_run_date_periods(periods, as_of)))

    fixed_periods = build_periods(fixed_policy)
    calendar_periods = build_periods(calendar_policy)
    periods_by_name = {
        "cnt_fixed": fixed_periods,
        "cnt_calendar": calendar_periods,
        "cnt_either": merge_periods(fixed_periods.unionByName(calendar_periods)),
    }
    return count_periods_per_date(
        log_date_range(log, as_of), periods_by_name
    ).selectExpr(
        "date",
        "cnt_fixed",
        "cnt_calendar",
        "cnt_either - cnt_calendar AS only_fixed",
        "cnt_either - cnt_fixed AS only_calendar",
    )


def rule_cutoffs(
    log: EditLog, as_of: datetime, fixed_policy: Policy, calendar_policy: Policy
) -> DataFrame:
    """Return both policies' packed cutoffs and the revision counts between them, per daily run."""
    edited_at = F.col("at")
    time_buckets = materialize(
        revisions_with_epoch_seconds(log)
        .groupBy(*daily_time_buckets(as_of))
        .agg(F.min("at").alias("at"), F.count("*").alias("revisions"))
    )
    spans = {
        "recent": (fixed_policy.recent_window, calendar_policy.recent_window),
        "tenure": (fixed_policy.tenure, calendar_policy.tenure),
    }

    def revisions_between_cutoffs(name: str) -> DataFrame:
        """Emit each bucket's revision count for the run dates when only one cutoff is past it."""
        crossing_dates = [
            next_run_date(span.after(edited_at), as_of) for span in spans[name]
        ]
        start_date = F.least(*crossing_dates)
        end_date = F.date_sub(F.greatest(*crossing_dates), 1)
        return time_buckets.select(
            F.explode(
                F.when(start_date <= end_date, F.sequence(start_date, end_date))
            ).alias("date"),
            F.col("revisions").alias(f"{name}_disputed"),
        )

    daily = sum_per_date(
        [
            dates_since(time_buckets, F.col("day"), as_of),
            *map(revisions_between_cutoffs, spans),
        ]
    )
    run_start = run_start_time(F.col("date"), as_of)
    cutoffs = {f"{name}_cutoff": span for name, (span, _) in spans.items()}
    cutoffs |= {f"{name}_cutoff_calendar": span for name, (_, span) in spans.items()}
    return (
        daily.filter(F.col("date") <= date_literal(to_utc_date(as_of)))
        .withColumns({name: span.before(run_start) for name, span in cutoffs.items()})
        .select(
            "date",
            series_date(F.col("date")).alias("series_date"),
            *(pack_time(F.col(name)).alias(name) for name in cutoffs),
            *(f"{name}_disputed" for name in spans),
        )
    )


def audit_series(
    points: DataFrame, log: EditLog, as_of: datetime, policy: Policy
) -> DataFrame:
    """Compare each published data point with its recomputed value and the prior week's mean."""
    published = points.filter(F.col("series") == SERIES_LABEL)
    recomputed = count_periods_per_date(
        published, {"recomputed": daily_periods(log, as_of, policy)}
    )
    # The unpartitioned window is safe: it has one row per date.
    prior_week = Window.orderBy(F.unix_date("date")).rangeBetween(-7, -1)
    return published.join(recomputed, "date").select(
        "date",
        "points",
        F.col("cnt").alias("published"),
        "recomputed",
        F.expr("cnt - recomputed AS difference"),
        F.avg("cnt").over(prior_week).alias("prior_week_mean"),
    )


def sum_per_date(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Union ``dfs``, group by ``keys`` and date, and sum every other column, defaulting to 0."""
    keys += ("date",)
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.columns
        if name not in keys
    )
    return combined.groupBy(*keys).agg(*sums)
