"""Tests that sketch and sampling estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from electorate import DEFAULT_POLICY, EditLog
from electorate.operators.estimates import find_heavy_hitters, estimate_cohort_size
from electorate.plans import estimates
from tests.support.results import query_sql_definition, collect_sorted, run_sql
from tests.support.session import sample_data_dir
from tests.support.wiki import AS_OF, Wiki


@pytest.fixture(params=["sample", "awkward_dir", "empty_dir"])
def folder(request):
    if request.param == "sample":
        return sample_data_dir("sf0.1")
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    yearly_sql = "SELECT year(edited_at), count(*) FROM defined WHERE is_article GROUP BY 1, user_id"
    counts_by_year = defaultdict(list)
    for year, edits in query_sql_definition(folder, "attribute_edits", yearly_sql):
        counts_by_year[year].append(edits)

    actual = collect_sorted(estimates.approx_activity_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (y, p) for y in counts_by_year for p in (25, 50, 75, 90, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for year, percentile, editors, edits in actual:
        min_rank = bisect_left(counts_by_year[year], edits) + 1
        max_rank = bisect_right(counts_by_year[year], edits)
        tolerance = 0.005 * editors + 1
        assert editors == len(counts_by_year[year]) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= editors * percentile / 100 <= max_rank + tolerance
        )


def test_distinct_author_counts_are_within_five_percent(spark, folder):
    monthly_sql = """SELECT decode(rev_timestamp)[1:4]::INT * 12 + decode(rev_timestamp)[5:6]::INT,
        count(*), list(DISTINCT rev_actor)
        FROM revisions JOIN wiki_pages ON page_id = rev_page WHERE page_namespace = 0 GROUP BY 1"""
    exact = {
        month: (count, actors)
        for month, count, actors in collect_sorted(run_sql(folder, monthly_sql))
    }

    actual = collect_sorted(estimates.approx_active_editors(spark, folder))
    assert [day.year * 12 + day.month for day, *_ in actual] == list(exact)
    for (_, revisions, month_authors, year_authors), month in zip(
        actual, exact, strict=True
    ):
        trailing_year_actors = set().union(
            *(exact[m][1] for m in exact if 0 <= month - m < 12)
        )
        assert revisions == exact[month][0]
        assert month_authors == pytest.approx(len(exact[month][1]), rel=0.05, abs=2)
        assert year_authors == pytest.approx(len(trailing_year_actors), rel=0.05, abs=2)


def test_all_heavy_hitters_are_detected_and_labelled(spark, folder):
    per_actor_sql = """SELECT rev_actor, actor_user,
        EXISTS (FROM memberships WHERE ug_user = actor_user AND ug_group = 'bot'), count(*)
        FROM revisions LEFT JOIN actors ON actor_id = rev_actor GROUP BY rev_actor, actor_user"""
    exact = {
        tuple(labels): edits
        for *labels, edits in collect_sorted(run_sql(folder, per_actor_sql))
    }
    total = sum(exact.values())

    actual = collect_sorted(estimates.approx_heavy_actors(spark, folder))
    estimated = {tuple(labels): edits for *labels, edits in actual}
    assert {
        actor for actor, edits in exact.items() if edits >= 0.005 * total
    } <= estimated.keys()
    for actor, estimate in estimated.items():
        assert exact[actor] >= 0.003 * total
        assert estimate == pytest.approx(exact[actor], abs=0.001 * total)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    actor = F.expr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 400 = 1 THEN -2 ELSE id END"
    )
    revisions = spark.range(400_000, numPartitions=3).select(actor.alias("rev_actor"))
    result = find_heavy_hitters(
        Wiki().log(spark).with_revisions(revisions), DEFAULT_POLICY
    )
    assert collect_sorted(result) == [(-1, None, False, pytest.approx(2_000, abs=400))]


def test_sampled_cohort_size_is_within_error_bounds(spark, folder):
    eligibility_rows = query_sql_definition(
        folder, "gate_verdicts", "SELECT eligible FROM defined WHERE counter_ok"
    )
    exact_size = Counter(eligibility_rows)[(True,)]

    [(candidates, sampled, eligible, estimate, standard_error)] = collect_sorted(
        estimates.sampled_cohort_size(spark, folder)
    )
    assert candidates == len(eligibility_rows)
    assert sampled == pytest.approx(
        candidates / 10, abs=1.2 * math.sqrt(candidates) + 1
    )
    assert (
        estimate
        == 10 * eligible
        == pytest.approx(exact_size, abs=12 * math.sqrt(exact_size) + 10)
    )
    assert standard_error == pytest.approx(math.sqrt(90 * eligible))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    log = EditLog.read(spark, sample_data_dir("sf0.01"))
    repartitioned_log = replace(log, accounts=log.accounts.repartition(5))
    baseline, repartitioned, reseeded = (
        collect_sorted(estimate_cohort_size(edit_log, AS_OF, DEFAULT_POLICY, seed=seed))
        for edit_log, seed in ((log, 1), (repartitioned_log, 1), (log, 2))
    )
    assert baseline == repartitioned != reseeded


def test_full_sample_returns_exact_cohort_size(spark, boundary_dir):
    log = EditLog.read(spark, boundary_dir)
    assert collect_sorted(
        estimate_cohort_size(log, AS_OF, DEFAULT_POLICY, one_in=1)
    ) == [(10, 10, 5, 5, 0.0)]
