"""Low-cost approximations with known error, computed from sketches and samples."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from electorate.functions.instants import seconds_literal, utc_month, utc_year
from electorate.functions.numbers import long_array
from electorate.operators.activity import (
    account_actors,
    get_account_edits,
    is_recent,
    filter_article_revisions,
    sum_activity,
    aggregate_edits,
    revisions_with_epoch_seconds,
    with_article_flag,
)
from electorate.operators.eligibility import (
    meets_counter_threshold,
    evaluate_eligibility,
    with_bot_flag,
)
from electorate.policy import Policy
from electorate.sources.extract import EditLog

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Each shard's sketch tracks 10,000 actors and reports the top 2,000. Reported counts are off by
# at most 0.03% of the shard's rows, and only actors with under 0.08% of its rows can be missed.
_SHARDS = 1024
_ACTORS_TRACKED = 10_000
_ACTORS_REPORTED = 2_000
_HEAVY_HITTER_ERROR = 0.001


def activity_quantiles(
    log: EditLog, policy: Policy, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate yearly quantiles of article edits per account, among accounts that made any."""
    fractions = [percent / 100 for percent in percents]
    return (
        filter_article_revisions(revisions_with_epoch_seconds(log), log, policy)
        .groupBy("rev_actor", utc_year(F.col("at")).alias("year"))
        .agg(F.count("*").alias("edits"))
        .join(account_actors(log), "rev_actor")
        .groupBy("user_id", "year")
        .agg(F.sum("edits").alias("edits"))
        .join(log.accounts.select("user_id"), "user_id")
        .groupBy("year")
        .agg(
            long_array(percents).alias("percent"),
            F.count("*").alias("editors"),
            F.percentile_approx("edits", fractions, _QUANTILE_ACCURACY).alias("edits"),
        )
        .select("year", "editors", F.inline(F.arrays_zip("percent", "edits")))
        .select("year", "percent", "editors", "edits")
    )


def estimate_active_editors(log: EditLog, policy: Policy) -> DataFrame:
    """Estimate distinct article authors for each month and its trailing 12-month window."""
    monthly_sketches = (
        filter_article_revisions(revisions_with_epoch_seconds(log), log, policy)
        .groupBy(utc_month(F.col("at")).alias("month"))
        .agg(
            F.count("*").alias("revisions"),
            F.hll_sketch_agg("rev_actor", _HLL_BITS).alias("authors"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(sequence(0, 11)) AS age")
        .groupBy(F.add_months("month", "age").alias("month"))
        .agg(
            F.expr("max(IF(age = 0, revisions, NULL)) AS article_revisions"),
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(authors), NULL)) AS month_authors"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(authors)) AS year_authors"),
        )
        .filter("article_revisions IS NOT NULL")
    )


def find_heavy_hitters(
    log: EditLog, policy: Policy, min_share: float = 0.005
) -> DataFrame:
    """Find every actor with at least ``min_share`` of all revisions.

    Counts are accurate to within 0.1% of total revisions. Each shard of the log is aggregated into
    a fixed-size frequent-items sketch, so no stage holds a row per actor. The result may include
    false positives up to 0.2 percentage points below ``min_share``.
    """
    if min_share <= _HEAVY_HITTER_ERROR:
        raise ValueError(
            f"Shares up to {_HEAVY_HITTER_ERROR} are within the error of the sketch"
        )
    top_actors = F.expr(
        f"approx_top_k(rev_actor, {_ACTORS_REPORTED}, {_ACTORS_TRACKED})"
    )
    threshold = (min_share - _HEAVY_HITTER_ERROR) * log.revisions.count()
    heavy_hitters = (
        log.revisions.withColumn("shard", F.spark_partition_id() % _SHARDS)
        .groupBy("shard")
        .agg(top_actors.alias("frequent"))
        .select(F.inline("frequent"))
        .groupBy(F.col("item").alias("rev_actor"))
        .agg(F.sum("count").alias("estimated_edits"))
        .filter(F.col("estimated_edits") >= threshold)
        .join(account_actors(log), "rev_actor", "left")
    )
    return with_bot_flag(heavy_hitters, log, policy).selectExpr(
        "rev_actor AS actor_id", "user_id", "is_bot", "estimated_edits"
    )


def estimate_cohort_size(
    log: EditLog, as_of: datetime, policy: Policy, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the cohort size and its standard error by sampling one in ``one_in`` candidates.

    Sampling hashes the user ID and seed, so it is independent of input partitioning and order.
    Only the revisions of sampled accounts are joined to pages.
    """
    is_sampled = F.pmod(F.xxhash64("user_id", F.lit(seed)), one_in) == 0
    sample = log.accounts.filter(meets_counter_threshold(policy) & is_sampled)
    edits = with_article_flag(get_account_edits(sample, log), log, policy)
    as_of_seconds = seconds_literal(as_of)
    activity = sum_activity(
        aggregate_edits(edits, "user_id", is_recent(as_of_seconds, policy)),
        as_of_seconds,
        policy,
    )
    return (
        evaluate_eligibility(activity, log, as_of_seconds, policy)
        .filter("counter_ok")
        .agg(
            F.count("*").alias("candidates"),
            F.count_if(is_sampled).alias("sampled"),
            F.count_if("eligible").alias("sampled_eligible"),
        )
        .selectExpr(
            "*",
            f"{one_in} * sampled_eligible AS estimate",
            f"sqrt({one_in * (one_in - 1)} * sampled_eligible) AS std_error",
        )
    )
