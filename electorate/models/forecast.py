"""Forecast the daily voter count and backtest it against actual values."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from electorate.functions.instants import date_literal, to_utc_date, utc_date
from electorate.operators.history import count_periods_per_date, dates_since
from electorate.operators.ordering import full_partition_frame
from electorate.operators.spells import daily_periods
from electorate.policy import Policy
from electorate.sources.extract import EditLog

# Measure the trend over a full year to cancel out seasonality.
_TREND_DAYS = 365


def forecast_series(series: DataFrame, origin: date, horizon_days: int) -> DataFrame:
    """Forecast a gapless ``date, cnt`` series past ``origin``, using only data up to that date.

    The model extrapolates the last year's trend, scaled by a factor fitted by least squares on
    earlier origins. The factor measures how much of a trend persists over the horizon. If trends
    have not persisted, it is 0 and the forecast equals ``baseline``, the count at the origin.
    """
    # The unpartitioned window only processes one row per date.
    date_window = Window.orderBy("date")
    count = F.col("cnt")
    daily_trends = series.withColumns(
        {
            "ahead": F.datediff("date", date_literal(origin)),
            "trend": (count - F.lag(count, _TREND_DAYS).over(date_window))
            / _TREND_DAYS,
            "outcome": (F.lead(count, horizon_days).over(date_window) - count)
            / horizon_days,
        }
    )

    def sum_where(term: str, condition: str) -> Column:
        return F.zeroifnull(
            F.sum(F.expr(f"IF({condition}, {term}, NULL)")).over(
                full_partition_frame(date_window)
            )
        )

    at_origin = "ahead = 0"
    outcome_known = f"ahead <= {-horizon_days}"
    trend_factor = F.try_divide(
        sum_where("trend * outcome", outcome_known),
        sum_where("trend * trend", outcome_known),
    )
    slope = sum_where("trend", at_origin) * F.greatest(trend_factor, F.lit(0))
    return (
        daily_trends.withColumns(
            {"baseline": sum_where("cnt", at_origin), "slope": slope}
        )
        .filter(f"ahead BETWEEN 1 AND {horizon_days}")
        .selectExpr(
            "date",
            "cnt AS actual",
            "baseline",
            "greatest(baseline + slope * ahead, 0) AS predicted",
        )
    )


def backtest_cohort_size(
    log: EditLog, as_of: datetime, policy: Policy, horizon_days: int = 90
) -> DataFrame:
    """Forecast the last ``horizon_days`` through ``as_of`` using all earlier history."""
    origin = to_utc_date(as_of) - timedelta(horizon_days)
    start_date = F.least(utc_date(F.col("at")), date_literal(origin))
    dates = dates_since(log.beginning(), start_date, as_of)
    series = count_periods_per_date(dates, {"cnt": daily_periods(log, as_of, policy)})
    return forecast_series(series, origin, horizon_days)
