"""Check queries against hand-computed results on small wikis to catch errors in shared SQL."""

from datetime import date, datetime, timedelta

import pytest

from electorate.plans import archive, history, profile, quality, rule, votes
from tests.support.results import assert_same_rows, collect_sorted, values
from tests.support.wiki import (
    ARTICLE,
    AS_OF,
    FIRST_EDIT_TIME,
    RECENT_EDIT_TIME,
    OLD_EDIT_TIME,
    ONE_DAY,
    SECOND,
    TALK,
    TENURE_CUTOFF,
    Wiki,
    make_boundary_wiki,
)

VOTING_EDITS = (150, ARTICLE, OLD_EDIT_TIME), (50, ARTICLE, RECENT_EDIT_TIME)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, wiki, *args: query(spark, wiki.write(tmp_path / "wiki"), *args)


def make_hourly_edits(count, start):
    """Return `count` article edits spaced one hour apart, beginning at `start`."""
    return [(1, ARTICLE, start + timedelta(hours=offset)) for offset in range(count)]


def test_recent_counts_exclude_cutoff_and_include_bots_and_later_edits(
    spark, boundary_dir
):
    counts_df = rule.recent_edit_counts(spark, boundary_dir)
    actual = dict(
        collect_sorted(counts_df.select("user_id", "user_editcount_ns0_last_year"))
    )
    assert actual == {1: 50, 2: 50, 4: 50, 5: 400, 6: 203, 7: 203, 9: 60, 10: 50}


def test_lifetime_counts_exclude_non_articles_low_edit_counts_and_inactive_accounts(
    spark, boundary_dir
):
    actual = dict(collect_sorted(rule.lifetime_edit_counts(spark, boundary_dir)))
    assert actual == {
        1: 200,
        2: 199,
        3: 350,
        4: 201,
        5: 900,
        6: 203,
        7: 203,
        9: 206,
        10: 200,
    }


def test_tenure_cutoff_is_inclusive_for_edits_on_any_page(spark, boundary_dir):
    assert values(rule.tenured_accounts(spark, boundary_dir)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        9,
        10,
    ]
    first_edits = dict(collect_sorted(rule.first_edits(spark, boundary_dir)))
    assert (first_edits[1], first_edits[6], first_edits[9], 11 in first_edits) == (
        OLD_EDIT_TIME,
        TENURE_CUTOFF,
        FIRST_EDIT_TIME,
        False,
    )


def test_group_eligibility_counts_accounts_excluded_only_by_bot_flag(
    spark, boundary_dir
):
    assert collect_sorted(rule.group_eligibility(spark, boundary_dir)) == [
        ("bot", 1, 0, 1, 0.0),
        ("sysop", 2, 1, 1, 0.5),
    ]


def test_missing_registration_is_imputed_from_first_edit(spark, boundary_dir):
    imputed_df = quality.impute_registration(spark, boundary_dir).filter(
        "user_id IN (1, 9)"
    )
    assert collect_sorted(
        imputed_df.select("user_id", "pseudo_registration", "source")
    ) == [
        (1, datetime(2005, 12, 22, 1, 2, 3), "recorded"),
        (9, FIRST_EDIT_TIME, "first_edit"),
    ]


def test_burst_window_excludes_600_second_boundary_across_midnight(run):
    wiki = Wiki()
    start = datetime(2024, 1, 31, 23, 55)
    for user, gap in ((1, 599), (2, 600)):
        burst = (25, ARTICLE, start), (25, ARTICLE, start + gap * SECOND)
        wiki.account(user, 200, *make_hourly_edits(150, OLD_EDIT_TIME), *burst)
    wiki.account(
        3,
        200,
        *make_hourly_edits(150, OLD_EDIT_TIME),
        (50, TALK, FIRST_EDIT_TIME),
        (50, ARTICLE, RECENT_EDIT_TIME),
    )
    suspected_bots_df = run(profile.unflagged_bot_suspects, wiki)
    assert collect_sorted(suspected_bots_df) == [
        (1, "u1", 50, start),
        (3, "u3", 50, FIRST_EDIT_TIME),
    ]


def test_edit_concentration_for_equal_and_unequal_counts(run):
    wiki = Wiki()
    for user, edit_count in enumerate([200, 200, 600, 1_000]):
        wiki.account(user, edit_count, *VOTING_EDITS)
    # The six pairwise differences in user_editcount are 0, 400, 400, 400, 800 and 800.
    assert_same_rows(
        collect_sorted(run(profile.edit_concentration, wiki)),
        [
            ("user_editcount", 2_000, 2 * 2_800 / (2 * 4 * 2_000), 0.5, 0.5, 1),
            ("user_editcount_ns0_all_time", 800, 0.0, 0.25, 0.25, 2),
            ("user_editcount_ns0_last_year", 200, 0.0, 0.25, 0.25, 2),
        ],
    )


def test_tied_members_share_rank_and_top_n_prefers_lower_user_id(run):
    wiki = Wiki()
    for user in range(1, 12):
        wiki.account(
            user, 300, *VOTING_EDITS, (10 * (user == 11), ARTICLE, RECENT_EDIT_TIME)
        )
    wiki.account(
        12,
        300,
        *VOTING_EDITS,
        (10, ARTICLE, RECENT_EDIT_TIME),
        registration="20091231235959",
    )
    top_df = run(profile.top_members, wiki).select(
        "year", "place", "user_id", "overall_rank"
    )
    tied_rows = [(2010, user + 1, user, 3) for user in range(1, 10)]
    assert collect_sorted(top_df) == [(2009, 1, 12, 1), (2010, 1, 11, 1), *tied_rows]


def test_turnover_and_spells_when_account_loses_and_regains_eligibility(run):
    wiki = Wiki()
    start = datetime(2021, 12, 31, 6)
    returned_at = datetime(2023, 6, 30, 5, 42)
    wiki.account(1, 250, (200, ARTICLE, start), (50, ARTICLE, returned_at))
    turnover_df = run(history.cohort_turnover, wiki)
    # The eligibility changes on 1 March and 31 December both occur after that day's run.
    assert collect_sorted(
        turnover_df.filter("first_entries + returns + exits > 0")
    ) == [
        (date(2022, 3, 1), 1, 0, 0, 1),
        (date(2023, 1, 1), 0, 0, 1, 0),
        (date(2023, 6, 1), 0, 1, 0, 1),
    ]
    assert turnover_df.count() == 28
    assert collect_sorted(run(history.eligibility_spells, wiki)) == [
        (1, 1, datetime(2022, 3, 1, 6), datetime(2022, 12, 31, 6)),
        (1, 2, returned_at, None),
    ]


def test_calendar_cutoff_on_nonexistent_day_clamps_to_last_second_of_month(run):
    wiki = Wiki()
    month_end = datetime(2023, 2, 28, 23, 59, 59)
    fixed_cutoff = datetime(2023, 3, 1, 5, 42)
    timestamps = (month_end, month_end + SECOND, fixed_cutoff, fixed_cutoff + SECOND)
    wiki.edit(1, *((2**i, TALK, timestamp) for i, timestamp in enumerate(timestamps)))
    (row,) = collect_sorted(
        run(history.rule_cutoffs, wiki).filter("series_date = '2023/04/30'")
    )
    assert row[2:] == (
        20220430054200,
        20230301054200,
        20220430054200,
        20230228235959,
        0,
        2 + 4,
    )


def test_drift_compares_last_line_per_account_with_edits_as_of_snapshot(run):
    # Synthetic snapshot at AS_OF: users 1, 4, 6 and 9 were eligible with 200, 201, 203 and 206 edits.
    wiki = make_boundary_wiki()
    snapshot_rows = [(1, 777), (1, 200), (4, 202), (10, 200), (55, 200), (56, 200)]
    wiki.tables["snapshot_lines"] = [
        (
            "result_1709271720.tsv",
            line_number,
            f"0\t{user}\tname\t300\t\t50\t{edit_count}",
        )
        for line_number, (user, edit_count) in enumerate(snapshot_rows, 1)
    ]
    assert collect_sorted(run(archive.snapshot_drift, wiki)) == [
        ("result_1709271720.tsv", 5, 4, 3, 2, 1)
    ]


def test_account_one_second_short_of_tenure_is_only_upcoming_voter(spark, boundary_dir):
    upcoming_df = history.upcoming_voters(spark, boundary_dir)
    assert collect_sorted(upcoming_df) == [(7, AS_OF + SECOND, datetime(2025, 1, 31))]


def test_last_minute_voters_qualified_less_than_14_days_before_vote(run):
    wiki, window_start = Wiki(), AS_OF - 14 * ONE_DAY
    for user, qualified_at in enumerate(
        [window_start, window_start + SECOND, AS_OF, AS_OF + SECOND]
    ):
        wiki.account(
            user,
            300,
            (150 + 50 * (user == 2), ARTICLE, OLD_EDIT_TIME),
            (50, ARTICLE, qualified_at),
        )
    assert collect_sorted(run(history.last_minute_voters, wiki, [AS_OF])) == [
        (AS_OF, 1, window_start + SECOND, True),
        (AS_OF, 2, AS_OF, False),
    ]


def test_ballots_get_first_matching_status_and_turnout_counts_valid_ballots(run):
    wiki = make_boundary_wiki()
    cases = [
        (9, 1, "yes", "no_vote", 1, 0, 0),
        (1, None, "no", "no_account", 8, 0, 2),
        (1, 5, "no", "bot", 8, 0, 2),
        (1, 8, "no", "counter", 8, 0, 2),
        (1, 7, "no", "tenure", 8, 0, 2),
        (1, 11, "no", "tenure", 8, 0, 2),
        (1, 2, "no", "lifetime", 8, 0, 2),
        (1, 10, "no", "lifetime", 8, 0, 2),
        (1, 1, "no", "replaced", 8, 0, 2),
        (1, 1, None, "counted", 2, 1, 2),
        (1, 3, None, "recent", 2, 1, 2),
        (1, 9, "No", "counted", 1, 1, 2),
    ]
    wiki.tables["votes"] = [(1, AS_OF + SECOND / 2), (2, OLD_EDIT_TIME)]
    wiki.tables["ballots"] = [
        (ballot_id, *case[:3]) for ballot_id, case in enumerate(cases)
    ] * 2
    assert [row[1:] for row in collect_sorted(run(votes.ballot_check, wiki))] == cases
    assert collect_sorted(run(votes.vote_turnout, wiki)) == [
        (1, 2004, 1, 1, 1.0),
        (1, 2005, 1, 1, 1.0),
        (1, 2010, 1, 0, 0.0),
        (1, 2023, 1, 0, 0.0),
    ]


def test_past_flags_are_derived_from_first_change_after_each_run(run):
    wiki, deleted_page_id = Wiki(), 77
    wiki.account(1, 200, *VOTING_EDITS)
    wiki.account(2, 200, *VOTING_EDITS, groups=["bot"])
    wiki.account(
        3, 200, (150, deleted_page_id, OLD_EDIT_TIME), (50, ARTICLE, RECENT_EDIT_TIME)
    )
    wiki.tables["membership_log"] = [
        (1, 1, "bot", False, AS_OF - 2 * ONE_DAY),
        (2, 2, "bot", True, AS_OF - ONE_DAY + SECOND / 2),
    ]
    wiki.tables["page_log"] = [
        (2, deleted_page_id, 4, None, AS_OF - ONE_DAY),
        (1, deleted_page_id, 0, 4, AS_OF - ONE_DAY),
    ]
    assert collect_sorted(run(history.history_with_past_flags, wiki))[-4:] == [
        (date(2024, 2, 27), 2, 1, 2, 1),
        (date(2024, 2, 28), 3, 1, 2, 0),
        (date(2024, 2, 29), 2, 1, 1, 0),
        (date(2024, 3, 1), 1, 1, 0, 0),
    ]
