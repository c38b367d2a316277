"""Jobs return the same rows at bounded cost when pages and actors are too large to broadcast."""

import math

import pytest

from electorate import DEFAULT_POLICY, EditLog, cohort
from electorate.operators import skew, spells
from electorate.operators.activity import join_actors, is_hot_account
from electorate.plans.catalog import QUERIES
from electorate.plans.definitions import load_sql_definition
from electorate.sources.extract import read_table
from electorate.streaming.activity import update_daily_totals
from electorate.streaming.authors import attribute_revision_stream
from electorate.streaming.cohort import update_cohort
from tests.support.meter import metered
from tests.support.results import (
    assert_matches_sql,
    query_sql_definition,
    collect_sorted,
    values,
)
from tests.support.wiki import AS_OF, ONE_DAY, SECOND, Wiki, to_packed_timestamp

NUM_REVISIONS = 60_000
# The page and actor tables exceed this threshold, but a few hundred of their keys fit within it.
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "6k"}
SMALL_TASK_QUERIES = [
    "edits_by_author_status",
    "last_minute_voters",
    "time_to_eligibility",
    "eligibility_spells",
    "catch_up_missed_runs",
    "eligibility_history",
    "vote_turnout",
    "ballot_check",
    "repeated_edit_impact",
    "statistics_history",
    "cohort_retention",
]
TASK_ROWS = 4_000
SMALL_IN_EVERY_STAGE = [
    "last_minute_voters",
    "time_to_eligibility",
    "ballot_check",
    "statistics_history",
    "cohort_retention",
    "eligibility_spells",
]
SMALL_WITHOUT_BROADCASTS = [
    "eligibility_spells",
    "statistics_history",
    "cohort_retention",
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a synthetic wiki where nine actors make 90% of edits, with some orphaned references."""
    wiki = Wiki()
    wiki.tables.clear()
    wiki.tables["wiki_pages"] = [(page, int(page % 4 == 0)) for page in range(2, 3_001)]
    wiki.tables["actors"] = [
        (actor, actor if actor % 7 else None) for actor in range(2, 3_000)
    ]
    wiki.tables["accounts"] = [
        (user, f"User {user}", 500, None) for user in range(3, 2_900)
    ]
    wiki.tables["memberships"] = [(3, "bot")]
    wiki.tables["revisions"] = [
        (
            n,
            n % 3_001,
            n % 10 or n // 40,
            to_packed_timestamp(AS_OF - (n - 5) * 200 * SECOND),
        )
        for n in range(NUM_REVISIONS)
    ]
    return wiki.write(tmp_path_factory.mktemp("busy"))


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a synthetic wiki with 100 regular editors and one whose 25 actors make 20% of edits."""
    wiki = Wiki()
    wiki.tables.clear()
    wiki.tables["wiki_pages"] = [(page, int(page % 9 == 0)) for page in range(1, 499)]
    wiki.tables["actors"] = [(actor, min(actor, 100)) for actor in range(125)]
    wiki.tables["accounts"] = [(user, f"User {user}", 500, None) for user in range(101)]
    wiki.tables["revisions"] = [
        (
            n,
            n % 499,
            n % 125,
            to_packed_timestamp(AS_OF - (n - 5) * (1_000 + n % 125 * 20) * SECOND),
        )
        for n in range(NUM_REVISIONS)
    ]
    wiki.tables["votes"] = [(vote, AS_OF - vote * 90 * ONE_DAY) for vote in range(28)]
    wiki.tables["ballots"] = [
        (n, n % 29, n % 103, "yes" if n % 3 else "no") for n in range(2_000)
    ]
    return wiki.write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture
def few_partitions(configure, monkeypatch):
    """Configure too few shuffle partitions for the size of the log."""
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    configure(LOW_BROADCAST_THRESHOLD)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10_000)


@pytest.fixture
def compact_log(spark, configure, crowded_dir):
    """Return a log where every table except revisions fits within the broadcast threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    # Disable AQE broadcasts: AQE uses uncompressed sizes, so a truly large table would not qualify.
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    return EditLog.read(spark, crowded_dir)


@pytest.fixture
def tasks(spark, configure, monkeypatch, awkward_dir):
    """Make the edge-case log need more tasks than Spark's default and return that task count."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    row_count = read_table(spark, awkward_dir, "revisions").count()
    rows_per_task = row_count // (spark.sparkContext.defaultParallelism + 10)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", rows_per_task)
    return math.ceil(row_count / rows_per_task)


def measure_and_verify_query(spark, name, data_dir):
    """Assert that a query matches its SQL definition and return its execution metrics."""
    with metered(spark) as metrics:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_sql_definition(name)
        )
    return metrics


def has_broadcast_join_on(df, join_key):
    return (
        f"BroadcastHashJoin [{join_key}"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_validation_shuffles_keys_instead_of_full_log(spark, configure, busy_dir):
    configure(LOW_BROADCAST_THRESHOLD)
    assert (
        measure_and_verify_query(spark, "validate_edit_log", busy_dir).shuffled
        < 0.5 * NUM_REVISIONS
    )


@pytest.mark.parametrize("name", SMALL_TASK_QUERIES)
def test_task_count_scales_with_log_size(spark, awkward_dir, tasks, name):
    metrics = measure_and_verify_query(spark, name, awkward_dir)
    assert sum(count >= tasks for count in metrics.tasks_per_stage) >= 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_in_place_hot_key_join_matches_standard_join(spark, as_if_large, how):
    key_expr = "CASE id % 10 WHEN 0 THEN id WHEN 1 THEN NULL ELSE id % 10 END AS key"
    df = spark.range(20_000).selectExpr("id", key_expr)
    lookup = spark.range(3, 15_000).selectExpr("id AS key", "-id AS found")
    joined = skew.SkewJoiner(df, "id", ["key"]).join_busy_in_place(
        df, lookup, "key", how
    )
    assert collect_sorted(joined) == collect_sorted(
        df.join(lookup, "key", how).select("id", "key", "found")
    )


def test_author_status_is_correct_for_hot_and_rare_keys(spark, as_if_large, busy_dir):
    measure_and_verify_query(spark, "edits_by_author_status", busy_dir)


def test_forecast_recomputes_history_in_small_tasks(spark, awkward_dir, tasks):
    with metered(spark) as metrics:
        assert collect_sorted(QUERIES["cohort_size_forecast"](spark, awkward_dir))
    assert sum(count >= tasks for count in metrics.tasks_per_stage) >= 2


def test_attribution_shuffles_most_revisions_once(spark, as_if_large, busy_dir):
    assert (
        measure_and_verify_query(spark, "attribute_edits", busy_dir).shuffled
        < 1.3 * NUM_REVISIONS
    )


def test_finds_duplicates_across_salt_buckets(spark, as_if_large):
    df = spark.range(20_000).selectExpr(
        "id",
        "IF(id < 10000, -1, id DIV 2) AS key",
        "IF(id % 100 < 50, id DIV 2, -id) AS value",
    )
    expected = df.groupBy("key", "value").count().filter("count > 1")
    duplicates = skew.SkewJoiner(df, "id", ["key"]).repeated(df, "key", "value")
    assert collect_sorted(duplicates) == collect_sorted(expected)


@pytest.mark.parametrize("name", SMALL_IN_EVERY_STAGE)
def test_task_size_is_bounded_in_every_stage(spark, few_partitions, crowded_dir, name):
    assert (
        measure_and_verify_query(spark, name, crowded_dir).rows_per_task
        < 1.5 * TASK_ROWS
    )


def test_hot_account_detection_sums_edits_across_actors(
    spark, few_partitions, crowded_dir
):
    log = EditLog.read(spark, crowded_dir)
    assert values(log.accounts.filter(is_hot_account(log))) == [100]


def test_continuously_active_editor_has_single_period(
    spark, few_partitions, crowded_dir
):
    periods = spells.exact_periods(EditLog.read(spark, crowded_dir), DEFAULT_POLICY)
    assert values(periods.filter("user_id < 100")) == list(range(100))


def test_daily_periods_task_size_is_bounded_in_every_stage(
    spark, few_partitions, crowded_dir
):
    with metered(spark) as metrics:
        assert collect_sorted(
            spells.daily_periods(
                EditLog.read(spark, crowded_dir), AS_OF, DEFAULT_POLICY
            )
        )
    assert metrics.rows_per_task < 1.5 * TASK_ROWS


def test_forecast_shuffles_most_revisions_once(spark, few_partitions, crowded_dir):
    with metered(spark) as metrics:
        actual = collect_sorted(
            QUERIES["cohort_size_forecast"](spark, crowded_dir).select("date", "actual")
        )
    history = query_sql_definition(
        crowded_dir, "eligibility_history", "SELECT date, cnt FROM defined"
    )
    assert actual == history[-90:]
    assert metrics.shuffled < 1.5 * NUM_REVISIONS


def test_history_shuffles_most_revisions_once(spark, few_partitions, crowded_dir):
    assert (
        measure_and_verify_query(spark, "eligibility_history", crowded_dir).shuffled
        < 1.5 * NUM_REVISIONS
    )


@pytest.mark.parametrize("name", SMALL_WITHOUT_BROADCASTS)
def test_task_size_is_bounded_with_shuffle_joins(
    spark, configure, few_partitions, crowded_dir, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_and_verify_query(spark, name, crowded_dir).rows_per_task
        < 1.5 * TASK_ROWS
    )


def test_daily_periods_task_size_is_bounded_with_shuffle_joins(
    spark, configure, few_partitions, crowded_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with metered(spark) as metrics:
        assert collect_sorted(
            spells.daily_periods(
                EditLog.read(spark, crowded_dir), AS_OF, DEFAULT_POLICY
            )
        )
    assert metrics.rows_per_task < 1.5 * TASK_ROWS


def test_pages_over_row_limit_are_not_broadcast_despite_small_file_size(
    spark, monkeypatch, compact_log, crowded_dir
):
    assert has_broadcast_join_on(
        spells.candidate_edits(compact_log, DEFAULT_POLICY), "rev_page"
    )
    monkeypatch.setattr(skew, "ROWS_PER_BROADCAST", 200)
    edits = spells.candidate_edits(compact_log, DEFAULT_POLICY)
    assert not has_broadcast_join_on(edits, "rev_page")
    assert has_broadcast_join_on(edits, "rev_actor")
    measure_and_verify_query(spark, "eligibility_history", crowded_dir)


def test_actors_over_row_limit_are_not_broadcast_despite_small_file_size(
    spark, monkeypatch, compact_log, crowded_dir
):
    assert has_broadcast_join_on(
        join_actors(compact_log.accounts, compact_log), "user_id"
    )
    monkeypatch.setattr(skew, "ROWS_PER_BROADCAST", 100)
    assert not has_broadcast_join_on(
        join_actors(compact_log.accounts, compact_log), "user_id"
    )
    measure_and_verify_query(spark, "statistics_history", crowded_dir)


def test_small_tasks_join_shuffles_each_side_once(spark, configure, as_if_large):
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                spark.sparkContext.defaultParallelism + 10
            )
        }
    )
    df = spark.range(20_000).selectExpr("id", "id + 1 AS key")
    lookup = spark.range(20_000).selectExpr("id + 2 AS key")
    joined = skew.SkewJoiner(df, "id", ["key"]).join(
        df, lookup, "key", small_tasks=True
    )
    # A union branch that is empty at runtime makes AQE replan the join.
    empty_df = spark.range(1).filter("hash(id) = 0")
    for _ in range(5):
        empty_df = empty_df.groupBy("id").count().selectExpr("count AS id")
    with metered(spark) as metrics:
        assert values(joined.select("id").union(empty_df), "id") == list(
            range(1, 20_000)
        )
    assert metrics.shuffled == 40_000
