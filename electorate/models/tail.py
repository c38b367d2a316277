"""Power-law fits to the tails of the edit count distributions.

Follows Clauset, Shalizi and Newman, "Power-law distributions in empirical data" (SIAM Review 51,
2009): estimate the exponent for every candidate ``x_min``, and select the candidate that minimises
the Kolmogorov-Smirnov (KS) distance.

Evaluating every candidate at every value would be quadratic, so the search uses branch and bound.
The empirical and fitted complementary CDFs are both monotonic, so the endpoints of a span of values
bound the distance within it. The search starts with a few wide spans and subdivides only those
that can still affect the result, so the result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from electorate.operators.distribution import VALUE_BLOCK_BITS
from electorate.operators.ordering import BLOCK, with_running_sums
from electorate.session import materialize

_CANDIDATE_COLUMNS = ["series", "last_rank", "x_min", "tail_cnt", "alpha"]


def fit_tails(
    frequencies: DataFrame, min_tail: int = 10, fan_out: int = 32
) -> DataFrame:
    """Fit a power law to the tail of each series in a ``series, value, cnt`` frequency table.

    Returns the best ``x_min, tail_cnt, alpha, distance`` per series. A tail needs at least
    ``min_tail`` observations. Each iteration splits a span into ``fan_out`` parts, which affects
    performance but not the result.
    """
    points = materialize(_rank_values(frequencies))
    num_ranks = points.agg(F.zeroifnull(F.max("rank")) + 1).first()[0]
    width = fan_out
    while width < num_ranks:
        width *= fan_out

    spans = points.filter(F.col("tail_cnt") >= min_tail).selectExpr(
        "series",
        "rank AS last_rank",
        "value AS x_min",
        "tail_cnt",
        "alpha",
        "0L AS start",
    )
    while width > 1:
        width //= fan_out
        spans = _prune_spans(_subdivide(spans, points, width, fan_out))
    best_fit = F.min(F.struct("distance", "x_min", "tail_cnt", "alpha")).alias("best")
    return (
        spans.groupBy("series")
        .agg(best_fit)
        .select("series", "best.x_min", "best.tail_cnt", "best.alpha", "best.distance")
    )


def _rank_values(frequencies: DataFrame) -> DataFrame:
    """Return each positive value with its descending ``rank``, tail size and fitted exponent."""
    positive_values = materialize(frequencies.filter("value > 0")).selectExpr(
        "*",
        f"shiftright(-value, {VALUE_BLOCK_BITS}) AS {BLOCK}",
        "1 AS rank",
        "cnt * ln(value) AS logs",
    )
    ranked = with_running_sums(
        positive_values, ["series"], F.desc("value"), ["rank", "cnt", "logs"]
    )
    return ranked.withColumn("tail_cnt", F.expr("cnt_before + cnt")).selectExpr(
        "series",
        "value",
        "rank_before AS rank",
        "tail_cnt",
        "1 + try_divide(tail_cnt, logs_before + logs - tail_cnt * ln(value - 0.5D)) AS alpha",
    )


def _subdivide(
    spans: DataFrame, points: DataFrame, width: int, fan_out: int
) -> DataFrame:
    """Split spans into parts of ``width`` ranks and bound the KS distance within each part."""
    endpoints = points.groupBy("series", F.expr(f"rank - rank % {width} AS start")).agg(
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.min("tail_cnt").alias("reach_high"),
        F.max("tail_cnt").alias("reach_low"),
    )
    last_start = f"least(start + {width * (fan_out - 1)}, last_rank)"
    return (
        spans.selectExpr(
            *_CANDIDATE_COLUMNS,
            f"explode(sequence(start, {last_start}, {width})) AS start",
        )
        .join(endpoints, ["series", "start"])
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "start",
            "reach_high / tail_cnt AS seen_high",
            "least(reach_low, tail_cnt) / tail_cnt AS seen_low",
            "pow((high - 0.5D) / (x_min - 0.5D), 1 - alpha) AS fit_high",
            "pow((greatest(low, x_min) - 0.5D) / (x_min - 0.5D), 1 - alpha) AS fit_low",
        )
        .selectExpr(
            *_CANDIDATE_COLUMNS,
            "start",
            "greatest(abs(seen_high - fit_high), abs(seen_low - fit_low)) AS at_least",
            "greatest(seen_low - fit_high, fit_low - seen_high) AS at_most",
        )
    )


def _prune_spans(spans: DataFrame) -> DataFrame:
    """Keep spans that could determine the KS distance of a candidate that could still be best."""
    candidate_window = Window.partitionBy("series", "last_rank")
    spans = materialize(
        spans.withColumns(
            {
                "distance": F.max("at_least").over(candidate_window),
                "worst_case": F.max("at_most").over(candidate_window),
            }
        ).filter("at_most >= distance")
    )
    best_upper_bounds = spans.groupBy("series").agg(
        F.min("worst_case").alias("to_beat")
    )
    return spans.join(best_upper_bounds, "series").filter("distance <= to_beat")
