"""Boundary-value tests for the voting eligibility rule and cohort profile."""

from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from electorate import DEFAULT_POLICY, Days, EditLog, Months, Policy, cohort
from electorate.operators import profile
from electorate.operators.eligibility import COHORT_SCHEMA, ELIGIBILITY_CHECKS
from electorate.operators.proposals import ParameterGrid, policy_sweep
from electorate.plans import rule
from tests.support.results import collect_sorted, values
from tests.support.wiki import (
    ARTICLE,
    AS_OF,
    FIRST_EDIT_TIME,
    RECENT_EDIT_TIME,
    OLD_EDIT_TIME,
    Wiki,
)

VOTING_EDITS = (150, ARTICLE, OLD_EDIT_TIME), (50, ARTICLE, RECENT_EDIT_TIME)


@pytest.fixture
def log(spark, boundary_dir):
    return EditLog.read(spark, boundary_dir)


@pytest.fixture
def four_members(log):
    return cohort(log.until(AS_OF), AS_OF)


def test_cohort_contains_accounts_passing_all_checks(log):
    ts_2005 = datetime(2005, 12, 22, 1, 2, 3)
    ts_2010 = datetime(2010, 1, 1)
    ts_2023 = datetime(2023, 12, 31)
    assert collect_sorted(cohort(log, AS_OF)) == [
        (1, "u1", 200, "20051222010203", 50, 200, ts_2005, ts_2005),
        (4, "u4", 201, "20100101000000", 50, 201, ts_2010, ts_2010),
        (6, "u6", 204, "20231231000000", 203, 203, ts_2023, ts_2023),
        (9, "u9", 405, None, 60, 206, None, FIRST_EDIT_TIME),
        (10, "u10", 250, "20100101000000", 50, 200, ts_2010, ts_2010),
    ]


def test_point_in_time_cohort_excludes_account_qualified_by_later_edit(four_members):
    assert values(four_members) == [1, 4, 6, 9]


def test_ineligible_accounts_fail_only_expected_checks(spark, boundary_dir):
    ineligible = (
        rule.gate_verdicts(spark, boundary_dir).filter("NOT eligible").collect()
    )
    assert {
        row.user_id: [check for check in ELIGIBILITY_CHECKS if not row[check]]
        for row in ineligible
    } == {
        2: ["lifetime_ok"],
        3: ["recent_ok"],
        5: ["not_bot"],
        7: ["tenure_ok"],
        8: ["counter_ok"],
        11: ["recent_ok", "tenure_ok", "lifetime_ok"],
    }


@pytest.mark.parametrize(
    "change, expected",
    [
        ({"min_total_edits": 199}, [1, 2, 4, 6, 8, 9, 10]),
        ({"min_total_edits": 201}, [4, 6, 9]),
        ({"min_recent_edits": 49}, [1, 3, 4, 6, 9, 10]),
        ({"min_recent_edits": 51}, [6, 9]),
        ({"recent_window": Months(12)}, [1, 3, 4, 6, 9, 10]),
        ({"tenure": Days(59)}, [1, 4, 6, 7, 9, 10]),
        ({"tenure": Days(61)}, [1, 4, 9, 10]),
        ({"namespaces": (0, 1)}, [1, 2, 4, 6, 9, 10]),
        ({"excluded_groups": ()}, [1, 4, 5, 6, 9, 10]),
        ({"excluded_groups": ("bot", "sysop")}, [1, 6, 9, 10]),
    ],
)
def test_every_policy_parameter_takes_effect(log, change, expected):
    assert values(cohort(log, AS_OF, Policy(**change))) == expected


def test_cohort_is_independent_of_input_partitioning(log):
    repartitioned = log.with_revisions(log.revisions.repartition(13))
    assert collect_sorted(cohort(repartitioned, AS_OF)) == collect_sorted(
        cohort(log, AS_OF)
    )


def test_malformed_member_registration_fails_job(spark):
    wiki = Wiki()
    wiki.account(1, 200, *VOTING_EDITS, registration="20230231120000")
    with pytest.raises(
        Exception, match="Malformed user_registration: '20230231120000'"
    ):
        collect_sorted(cohort(wiki.log(spark), AS_OF))


def test_malformed_non_member_registrations_are_ignored(spark, tmp_path):
    wiki = Wiki()
    wiki.account(1, 200, *VOTING_EDITS, registration="")
    wiki.account(2, 200, *VOTING_EDITS, registration="nonsense", groups=["bot"])
    wiki.account(3, 200, (1, ARTICLE, OLD_EDIT_TIME), registration="nonsense")
    members = cohort(EditLog.read(spark, wiki.write(tmp_path)), AS_OF)
    assert collect_sorted(members.filter("registration IS NULL")) == [
        (1, "u1", 200, "", 50, 200, None, OLD_EDIT_TIME)
    ]
    assert values(
        profile.frequency_tables(members, [profile.YEAR_SERIES]), "value"
    ) == [2010]


def test_empty_input_returns_empty_cohort_with_expected_schema(spark, empty_dir):
    members = rule.eligible_accounts(spark, empty_dir)
    assert (
        members.schema.simpleString()
        == StructType.fromDDL(COHORT_SCHEMA).simpleString()
    )
    assert members.isEmpty()


def test_statistics_floor_interpolated_percentiles_and_round_means_half_even(
    four_members,
):
    assert collect_sorted(profile.statistics_table(four_members)) == [
        ("25%", date(2005, 7, 26), 200, 200, 50),
        ("50%", date(2007, 12, 27), 202, 202, 55),
        ("75%", date(2013, 7, 2), 254, 203, 95),
        ("max", date(2023, 12, 31), 405, 206, 203),
        ("mean", None, 252, 202, 91),
        ("min", date(2004, 5, 6), 200, 200, 50),
    ]


def test_summaries_report_sample_stddev_and_mean_date(four_members):
    stddevs = collect_sorted(
        profile.numeric_summary(four_members).select("column_name", "std")
    )
    assert [std for _, std in stddevs] == pytest.approx(
        [101.680873, 2.645751, 74.981664]
    )
    assert values(profile.timestamp_summary(four_members), "mean_date") == [
        date(2011, 1, 29)
    ]


@pytest.mark.parametrize("year, recorded", [(2005, 1), (2004, 0)])
def test_report_summary_counts_recorded_but_not_imputed_registrations(
    four_members, year, recorded
):
    assert collect_sorted(profile.report_summary(four_members, AS_OF, year)) == [
        (4, 1709271720, "1. March 2024, 5:42:00 (UTC)", 1, recorded)
    ]


def test_policy_sweep_compares_against_baseline_outside_grid(log):
    grid = ParameterGrid((201, 10_000), (49,), (365,), (59,), ((0,), (0, 1)))
    assert collect_sorted(policy_sweep(log, AS_OF, DEFAULT_POLICY, grid)) == [
        (201, 49, 365, 59, "0", 5, 2, 2),
        (201, 49, 365, 59, "0,1", 6, 3, 2),
        (10_000, 49, 365, 59, "0", 0, 0, 5),
        (10_000, 49, 365, 59, "0,1", 0, 0, 5),
    ]
