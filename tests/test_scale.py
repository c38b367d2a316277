"""Test that physical plans include the optimizations needed for large and skewed logs."""

import io
from contextlib import redirect_stdout
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from electorate import DEFAULT_POLICY, EditLog, Policy, cohort
from electorate.jobs import landing
from electorate.operators import audits, editing, spells
from electorate.operators.activity import join_actors
from electorate.operators.eligibility import candidate_accounts
from electorate.operators.skew import SkewJoiner, top_n_per_group
from electorate.plans import rule
from electorate.session import materialize
from tests.support.results import collect_sorted, values
from tests.support.session import sample_data_dir
from tests.support.wiki import AS_OF

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Also lower the AQE thresholds so that a few kilobytes count as a large partition.
LARGE_SCALE_SETTINGS = NO_BROADCASTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def final_plan(df):
    """Execute the DataFrame and return its final physical plan as text."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def find_plan_lines(plan, *terms):
    return [line for line in plan.splitlines() if all(term in line for term in terms)]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a sample log where one voter and one page each account for half of all revisions."""
    log = EditLog.read(spark, sample_data_dir("sf0.01"))
    actor = join_actors(cohort(log, AS_OF), log).agg(F.min("rev_actor")).first()[0]
    skewed_cols = {
        "rev_actor": F.expr(f"IF(hash(rev_id) > 0, {actor}, rev_actor)"),
        "rev_page": F.expr("IF(hash(rev_id, 1) > 0, 1, rev_page)"),
    }
    return log.with_revisions(
        materialize(log.revisions.withColumns(skewed_cols).repartition(8))
    )


@pytest.mark.parametrize(
    "query",
    [
        rule.eligible_accounts,
        rule.eligibility_funnel,
        rule.point_in_time_cohorts,
        rule.calendar_cohort,
        rule.policy_sweep,
    ],
)
def test_log_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, boundary_dir, query
):
    plan = final_plan(query(spark, boundary_dir))
    [scan] = find_plan_lines(plan, "FileScan", "rev_timestamp")
    assert "rev_id" not in scan
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_eligibility_filters_are_pushed_down_to_lookup_scans(
    spark, configure, boundary_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(rule.eligible_accounts(spark, boundary_dir))
    assert find_plan_lines(
        plan, "PushedFilters", "GreaterThanOrEqual(user_editcount,200)"
    )
    assert find_plan_lines(plan, "PushedFilters", "EqualTo(page_namespace,0)")
    assert find_plan_lines(plan, "PushedFilters", "EqualTo(ug_group,bot)")


@pytest.mark.parametrize(
    "query, pushed",
    [
        (rule.recent_edit_counts, "GreaterThan(rev_timestamp"),
        (rule.tenured_accounts, "LessThanOrEqual(rev_timestamp"),
        (
            lambda *args: EditLog.read(*args).until(AS_OF).revisions,
            "LessThanOrEqual(rev_timestamp",
        ),
    ],
    ids=["recent", "tenured", "until"],
)
def test_time_filters_are_pushed_down_to_log_scan(
    spark, configure, boundary_dir, query, pushed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert find_plan_lines(
        final_plan(query(spark, boundary_dir)), "PushedFilters", pushed
    )


def test_time_filters_prune_landed_month_partitions(
    spark, configure, boundary_dir, output_dir
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    landing.land_extract(spark, boundary_dir, output_dir)
    landed = landing.read_landed(spark, output_dir).until(AS_OF).revisions
    assert collect_sorted(landed) == collect_sorted(
        EditLog.read(spark, boundary_dir).until(AS_OF).revisions
    )
    assert find_plan_lines(
        final_plan(landed), "PartitionFilters: [isnotnull(month", "<= 2024-03)]"
    )


def test_low_frequency_keys_are_salted_by_size_with_many_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20000"})
    key_expr = F.expr(
        "CASE WHEN id % 2000 = 1 THEN -1 WHEN id % 10 = 0 THEN -2 ELSE id END"
    )
    df = spark.range(400_000, numPartitions=2).withColumn("key", key_expr)
    assert SkewJoiner(df, "id", ["key"]).salts == {"key": {-1: 64, -2: 8192}}


def test_salting_distributes_hot_key_evenly_across_partitions(spark, configure):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    df = spark.range(30_000).withColumn("key", F.expr("IF(id % 3 = 0, -7, id)"))
    lookup = spark.range(-10, 20_000).selectExpr("id AS key", "-id AS found")
    configure({"spark.sql.shuffle.partitions": "40"})

    joined = SkewJoiner(df, "id", ["key"]).join(df, lookup, "key", "left")
    assert collect_sorted(joined) == collect_sorted(
        df.join(lookup, "key", "left").select(joined.columns)
    )
    rows_per_task = (
        joined.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(values(rows_per_task, "count")) < 2_500


@pytest.mark.parametrize(
    "operator, salted_joins",
    [
        (lambda log: cohort(log, AS_OF), 1),
        (lambda log: spells.daily_periods(log, AS_OF, DEFAULT_POLICY), 2),
        (lambda log: spells.eligibility_spells(log, AS_OF, DEFAULT_POLICY), 2),
        (lambda log: editing.attribute_edits(log, AS_OF, DEFAULT_POLICY), 2),
        (lambda log: editing.edits_by_author_status(log, DEFAULT_POLICY), 2),
        (lambda log: audits.repeated_edit_impact(log, AS_OF, DEFAULT_POLICY), 2),
        (lambda log: audits.find_violations(log, AS_OF), 2),
    ],
    ids=[
        "cohort",
        "daily",
        "spells",
        "attribution",
        "author_status",
        "repeats",
        "violations",
    ],
)
def test_shuffle_joins_on_log_are_salted(configure, skewed, operator, salted_joins):
    broadcast_df = operator(skewed)
    expected = collect_sorted(broadcast_df)
    assert "salt" not in final_plan(broadcast_df)

    configure(NO_BROADCASTS)
    salted_df = operator(skewed)
    assert collect_sorted(salted_df) == expected
    assert (
        len(find_plan_lines(final_plan(salted_df), "Join", "lookup_salt"))
        == salted_joins
    )
    assert "Broadcast" not in final_plan(salted_df)


def test_account_with_half_of_all_actors_triggers_aqe_skew_join(
    spark, configure, skewed
):
    actor_user = F.expr("IF(id % 2 = 0, 1, id)").alias("actor_user")
    log = replace(
        skewed, actors=spark.range(50_000).select(F.expr("id AS actor_id"), actor_user)
    )
    configure(LARGE_SCALE_SETTINGS)
    plan = final_plan(join_actors(candidate_accounts(log, DEFAULT_POLICY), log))
    assert find_plan_lines(plan, "Join(skew=true) [user_id")


def test_window_group_limit_prunes_hot_account_rows_before_shuffle(skewed):
    plan = final_plan(spells.build_exact_ledger(skewed, DEFAULT_POLICY))
    assert find_plan_lines(plan, "WindowGroupLimit", "Partial")


def test_high_thresholds_use_salted_partial_top_n(spark, skewed):
    ledger = spells.build_exact_ledger(skewed, Policy(min_total_edits=5_000))
    assert "pmod(hash(" in ledger._jdf.queryExecution().executedPlan().toString()

    df = spark.range(30_000).selectExpr("-id AS value", "int(id = 7) AS side")
    top_rows = top_n_per_group(df, ["side"], ["value"], 5_000)
    assert collect_sorted(top_rows) == [
        *((n - 30_000, 0, n) for n in range(1, 5_001)),
        (-7, 1, 1),
    ]
