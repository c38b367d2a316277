"""Eligibility intervals match a brute-force evaluation at each timestamp, for any policy."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest

from electorate import Days, Months, Policy
from electorate.operators import lifecycle, skew, spells
from electorate.operators.voter_rolls import voter_rolls
from tests.support.brute_force import EligibilityOracle, cutoff
from tests.support.results import collect_sorted, values
from tests.support.wiki import ARTICLE, AS_OF, MISSING, ONE_DAY, SECOND, TALK, Wiki

POLICIES = [
    Policy(5, 3, Days(20), Days(7)),
    Policy(2, 6, Days(45), Days(0)),
    Policy(1, 1, Days(1), Days(90)),
    Policy(30, 4, Months(1), Months(2)),
    Policy(4, 0, Days(10), Days(3)),
    Policy(0, 0, Months(2), Months(1)),
]
TIMES_OF_DAY = (0, 1, 20_519, 20_520, 20_521, 86_399)
DAYS = [datetime(2023, 10, 20) + offset * ONE_DAY for offset in range(140)]
# Edits occur only at these timestamps, so eligibility can only change at them too.
MOMENTS = [day + seconds * SECOND for day in DAYS for seconds in TIMES_OF_DAY]


@pytest.fixture(scope="module")
def wiki():
    """Build a wiki with accounts ranging from nearly idle to far above every edit threshold."""
    rng, wiki = random.Random(1), Wiki()
    for user_id, num_bursts in enumerate([1, 3, 5, 8, 10, 15, 20, 25, 30, 40, 60, 300]):
        edits = [
            (
                rng.choice([1, 1, 2, 7]),
                rng.choice([ARTICLE] * 3 + [TALK, MISSING]),
                timestamp,
            )
            for timestamp in rng.choices(
                MOMENTS[: rng.choice([500, 840])], k=num_bursts
            )
        ]
        wiki.account(user_id, 100, *edits[::2])
        wiki.tables["actors"].append((200 + user_id, user_id))
        wiki.edit(200 + user_id, *edits[1::2])
    return wiki


@pytest.mark.parametrize("policy", POLICIES)
def test_spells_match_oracle_to_the_second(spark, wiki, policy):
    oracle = EligibilityOracle(wiki, policy)
    intervals = collect_sorted(
        spells.eligibility_spells(wiki.log(spark), AS_OF, policy)
    )
    assert intervals

    for timestamp in {ts - offset * SECOND for ts in MOMENTS for offset in (0, 1)}:
        if timestamp <= AS_OF:
            eligible_users = [
                user
                for user, _, start, end in intervals
                if start <= timestamp < (end or datetime.max)
            ]
            assert eligible_users == sorted(oracle.voters(timestamp)), timestamp
    for (user, spell_num, _, end), (next_user, next_spell_num, start, _) in pairwise(
        intervals
    ):
        assert next_spell_num == (spell_num + 1 if user == next_user else 1)
        assert user != next_user or end < start


@pytest.mark.parametrize("policy", POLICIES)
def test_daily_periods_match_oracle_voters_and_counts(spark, wiki, policy):
    oracle = EligibilityOracle(wiki, policy)
    periods = collect_sorted(spells.daily_periods(wiki.log(spark), AS_OF, policy))
    for day in DAYS:
        actual = [
            (user, (lifetime_edits, recent_edits))
            for user, start, end, lifetime_edits, recent_edits in periods
            if start <= day.date() < end
        ]
        assert actual == sorted(
            oracle.voters(datetime.combine(day, AS_OF.time())).items()
        ), day


@pytest.mark.parametrize("policy", POLICIES)
def test_voter_rolls_match_oracle_at_random_timestamps(spark, wiki, policy):
    oracle = EligibilityOracle(wiki, policy)
    timestamps = random.Random(2).choices(MOMENTS, k=60)
    assert collect_sorted(
        voter_rolls(wiki.log(spark), timestamps, policy).drop("user_name")
    ) == sorted(
        (timestamp, user, *counts)
        for timestamp in set(timestamps)
        for user, counts in oracle.voters(timestamp).items()
    )


@pytest.mark.parametrize("policy", [POLICIES[0], POLICIES[1], POLICIES[3]])
def test_eligibility_expires_at_predicted_time_without_new_edits(spark, wiki, policy):
    oracle = EligibilityOracle(wiki, policy)
    for user, edits in oracle.edits.items():
        oracle.edits[user] = [edit for edit in edits if edit[0] <= AS_OF] or edits
    expiries = collect_sorted(
        lifecycle.eligibility_expiry(wiki.log(spark), AS_OF, policy, horizon_days=15)
    )

    assert [user for user, *_ in expiries] == sorted(oracle.voters(AS_OF)) != []
    horizon_cutoff = cutoff(AS_OF + timedelta(days=15), policy.recent_window)
    for user, expires_at, days_left, edits_needed in expiries:
        assert user in oracle.voters(expires_at - SECOND) and user not in oracle.voters(
            expires_at
        )
        assert days_left == (expires_at - AS_OF).days
        edits_in_window = sum(
            qualifies and ts > horizon_cutoff for ts, qualifies in oracle.edits[user]
        )
        assert edits_needed == max(policy.min_recent_edits - edits_in_window, 0)


def test_ledger_size_is_bounded_for_high_volume_account(spark):
    wiki = Wiki()
    wiki.account(
        1, 200, *((1, ARTICLE, AS_OF - offset * SECOND) for offset in range(5_000))
    )
    assert spells.build_exact_ledger(wiki.log(spark), Policy()).count() == 200 + 50


def test_recurring_dates_clamp_to_end_of_shorter_months(spark):
    periods_df = spark.createDataFrame(
        [
            (date(2023, 11, 30), date(2024, 2, 29)),
            (date(2024, 2, 29), date(2030, 1, 1)),
        ],
        "starts DATE, ends DATE",
    )
    dates = values(
        spells.explode_recurring_dates(periods_df, date(2024, 3, 31), 1), "date"
    )
    assert [f"{day:%m-%d}" for day in dates] == [
        "11-30",
        "12-31",
        "01-31",
        "02-29",
        "03-31",
    ]


@pytest.mark.parametrize("policy", [POLICIES[0], POLICIES[3], POLICIES[5]])
def test_spells_are_unchanged_when_only_skewed_accounts_are_pruned(
    spark, monkeypatch, wiki, policy
):
    expected = collect_sorted(spells.eligibility_spells(wiki.log(spark), AS_OF, policy))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 400)
    assert (
        collect_sorted(spells.eligibility_spells(wiki.log(spark), AS_OF, policy))
        == expected
    )
