"""Test exact models against brute-force references and learned models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from electorate import DEFAULT_POLICY, EditLog
from electorate.models import bins, forecast, lapse, projection, registration, tail
from electorate.operators.registration import impute_registration
from electorate.plans import estimates
from tests.support.brute_force import EligibilityOracle
from tests.support.results import (
    assert_same_rows,
    query_sql_definition,
    collect_sorted,
    values,
)
from tests.support.session import sample_data_dir
from tests.support.wiki import (
    ARTICLE,
    AS_OF,
    OLD_EDIT_TIME,
    ONE_DAY,
    RECENT_CUTOFF,
    Wiki,
    make_edge_case_wiki,
)


def frequency_table(spark, samples):
    records = [
        (name, *item) for name in samples for item in Counter(samples[name]).items()
    ]
    return spark.createDataFrame(records, "series STRING, value BIGINT, cnt BIGINT")


def heavy_tailed_samples():
    rng = random.Random(4)
    return {
        "pareto": [int(50 * rng.paretovariate(1.1)) for _ in range(400)],
        "bent": [int(rng.lognormvariate(9, 2)) + 1 for _ in range(300)],
        "constant": [200] * 12,
        "ties": [2**power for power in range(7)],
    }


def reference_k_means(name, sample, passes=100):
    log_min = math.log(min(sample))
    log_max = math.log(max(sample))
    centroids = [
        log_min + (index + 0.5) * (log_max - log_min) / 6 for index in range(6)
    ]
    for _ in range(passes):
        clusters = defaultdict(list)
        for value in sample:
            distances = [abs(math.log(value) - centroid) for centroid in centroids]
            clusters[
                [dist - min(distances) <= 1e-12 for dist in distances].index(True)
            ].append(value)
        for index, members in clusters.items():
            centroids[index] = fmean(map(math.log, members))
    return [
        (
            name,
            index + 1,
            min(members),
            max(members),
            len(members),
            math.exp(centroids[index]),
        )
        for index, members in clusters.items()
    ]


@pytest.mark.parametrize("passes", [1, 2, 100])
def test_bins_match_reference_k_means(spark, passes):
    samples = heavy_tailed_samples()
    actual = bins.natural_bins(frequency_table(spark, samples), max_passes=passes)
    expected = [
        row
        for name, sample in samples.items()
        for row in reference_k_means(name, sample, passes)
    ]
    assert_same_rows(collect_sorted(actual), sorted(expected))


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_cohort_bins_match_reference_k_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = defaultdict(list)
    for name, value, count in query_sql_definition(data_dir, "accounts_per_edit_count"):
        samples[name] += [value] * count
    expected = [
        row
        for name, sample in samples.items()
        for row in reference_k_means(name, sample)
    ]
    assert_same_rows(
        collect_sorted(estimates.natural_edit_bins(spark, data_dir)), sorted(expected)
    )


def reference_tail_fits(sample):
    tail_counts = {value: sum(other >= value for other in sample) for value in sample}
    for x_min, tail_size in tail_counts.items():
        if tail_size >= 10:
            alpha = 1 + tail_size / sum(
                math.log(v / (x_min - 0.5)) for v in sample if v >= x_min
            )
            ks_distance = max(
                abs(
                    tail_counts[value] / tail_size
                    - ((value - 0.5) / (x_min - 0.5)) ** (1 - alpha)
                )
                for value in tail_counts
                if value >= x_min
            )
            yield ks_distance, x_min, tail_size, alpha


@pytest.mark.parametrize("fan_out", [3, 32, 1_000])
def test_pruned_tail_search_matches_exhaustive_search(spark, fan_out):
    samples = heavy_tailed_samples()
    best_fits = {
        name: min(reference_tail_fits(samples[name]))
        for name in ("bent", "constant", "pareto")
    }
    actual = tail.fit_tails(frequency_table(spark, samples), fan_out=fan_out)
    assert_same_rows(
        collect_sorted(actual),
        [(name, *fit[1:], fit[0]) for name, fit in best_fits.items()],
    )


def test_state_without_outgoing_transitions_is_absorbing(spark):
    transitions = spark.createDataFrame(
        [("active", "active", 1), ("active", "eligible", 1), ("new", "active", 3)],
        "earlier STRING, later STRING, cnt BIGINT",
    )
    projected = collect_sorted(projection.project_states(transitions, years=2))
    assert [expected for _, state, expected in projected if state == "eligible"] == [
        1,
        3,
        5.5,
    ]
    assert [expected for _, state, expected in projected if state == "active"] == [
        4,
        5,
        5.5,
    ]


class TestLapsePrediction:
    def test_ranks_held_out_year_without_data_leakage(self, spark, output_dir):
        data_dir = sample_data_dir("sf0.1")
        scored = collect_sorted(estimates.lapse_prediction(spark, data_dir))
        lapsed_probs = [prob for _, has_lapsed, prob in scored if has_lapsed]
        retained_probs = [prob for _, has_lapsed, prob in scored if not has_lapsed]
        assert (
            fmean(pos > neg for pos in lapsed_probs for neg in retained_probs) >= 0.75
        )

        truncated_log = EditLog.read(spark, data_dir).until(RECENT_CUTOFF)
        rescored = collect_sorted(
            lapse.predict_lapses(
                truncated_log, AS_OF, DEFAULT_POLICY, output_dir, years_back=1
            )
        )
        assert [row[2] for row in rescored] == pytest.approx(
            [row[2] for row in scored], abs=1e-9
        )

    def test_labels_match_eligibility_oracle(self, spark, awkward_dir):
        oracle = EligibilityOracle(make_edge_case_wiki(), DEFAULT_POLICY)
        scored = collect_sorted(estimates.lapse_prediction(spark, awkward_dir))
        assert [row[:2] for row in scored] == sorted(
            (user, user not in oracle.voters(AS_OF))
            for user in oracle.voters(RECENT_CUTOFF)
        )
        assert all(0 <= prob <= 1 for _, _, prob in scored)

    def test_probability_is_one_half_without_training_data(self, spark, output_dir):
        wiki = Wiki()
        wiki.account(1, 200, (1, ARTICLE, OLD_EDIT_TIME), (199, ARTICLE, RECENT_CUTOFF))
        scored = lapse.predict_lapses(
            wiki.log(spark), AS_OF, DEFAULT_POLICY, output_dir, 1
        )
        assert collect_sorted(scored) == [(1, True, 0.5)]

    def test_returns_no_rows_without_voters(self, spark, empty_dir):
        assert estimates.lapse_prediction(spark, empty_dir).isEmpty()


class TestRegistrationEstimate:
    SCHEMA = "user_id BIGINT, registration TIMESTAMP, first_edit TIMESTAMP"

    def test_beats_first_edit_baseline_on_held_out_accounts(self, spark, output_dir):
        estimated = collect_sorted(
            estimates.registration_estimate(spark, sample_data_dir("sf0.1"), output_dir)
        )
        held_out = [row[2:] for row in estimated if row[1] == "test"]
        model_mae = fmean(
            abs(predicted - actual).total_seconds() for actual, _, predicted in held_out
        )
        baseline_mae = fmean(
            abs(first_edit - actual).total_seconds()
            for actual, first_edit, _ in held_out
        )
        assert model_mae < baseline_mae
        reported = collect_sorted(
            spark.read.parquet(f"{output_dir}/registration_error")
        )
        assert_same_rows(reported, [(len(held_out), model_mae, baseline_mae)])

    def test_held_out_registrations_do_not_leak_into_training(self, spark):
        accounts = impute_registration(EditLog.read(spark, sample_data_dir("sf0.01")))
        shifted = F.expr(
            "IF(user_id % 5 = 0, registration - INTERVAL 999 DAYS, registration)"
        )
        original, perturbed = (
            collect_sorted(registration.estimate_registrations(df).drop("registration"))
            for df in (
                accounts,
                accounts.withColumn("registration", shifted).repartition(3),
            )
        )
        assert original == perturbed

    @pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
    def test_every_account_with_edits_has_estimate(self, spark, request, tables):
        data_dir = request.getfixturevalue(tables)
        estimated = estimates.registration_estimate(spark, data_dir)
        splits_sql = """SELECT user_id,
            if(registration IS NULL, 'unknown', if(user_id % 5 = 0, 'test', 'train')),
            registration, first_edit FROM defined WHERE first_edit IS NOT NULL"""
        expected = query_sql_definition(data_dir, "impute_registration", splits_sql)
        assert collect_sorted(estimated.drop("estimated_registration")) == expected
        assert None not in values(estimated, "estimated_registration")

    def test_falls_back_to_first_edit_without_training_data(self, spark):
        accounts = spark.createDataFrame(
            [(5, OLD_EDIT_TIME, AS_OF), (6, None, OLD_EDIT_TIME)], self.SCHEMA
        )
        for *_, first_edit, estimate in collect_sorted(
            registration.estimate_registrations(accounts)
        ):
            assert estimate == first_edit

    def test_learns_from_small_training_set(self, spark):
        train_rows = [
            (user_id, OLD_EDIT_TIME, AS_OF) for user_id in range(11, 24) if user_id % 5
        ][:10]
        accounts = spark.createDataFrame([(1, None, AS_OF), *train_rows], self.SCHEMA)
        estimated = collect_sorted(registration.estimate_registrations(accounts))
        assert estimated[0][-1] == estimated[1][2] != estimated[0][3]

    def test_beats_baseline_with_roughly_chronological_ids(self, spark):
        rng, records = random.Random(5), []
        for user_id in range(6_000):
            registered_at = (
                datetime(2006, 1, 1) + (user_id + rng.gauss(0, 20)) * ONE_DAY
            )
            delay_days = rng.choice([0.01] * 19 + [rng.uniform(0, 600)])
            records.append(
                (user_id, registered_at, registered_at + delay_days * ONE_DAY)
            )
        estimated = registration.estimate_registrations(
            spark.createDataFrame(records, self.SCHEMA)
        )
        [(_, model_mae, baseline_mae)] = collect_sorted(
            registration.held_out_error(estimated)
        )
        assert model_mae < baseline_mae / 2


class TestForecast:
    ORIGIN = date(2023, 12, 2)

    def predictions(self, spark, count_fn):
        series = [
            (self.ORIGIN + timedelta(day), count_fn(day)) for day in range(-1_000, 31)
        ]
        df = spark.createDataFrame(series, "date DATE, cnt BIGINT")
        return [
            row[-1]
            for row in collect_sorted(forecast.forecast_series(df, self.ORIGIN, 30))
        ]

    def test_beats_baseline_on_held_out_days(self, spark):
        backtest = collect_sorted(
            estimates.cohort_size_forecast(spark, sample_data_dir("sf0.1"))
        )
        assert fmean(
            abs(predicted - actual) for _, actual, _, predicted in backtest
        ) < fmean(abs(baseline - actual) for _, actual, baseline, _ in backtest)

    def test_long_term_history_affects_forecast(self, spark):
        def predict_last_day(*start_groups):
            wiki = Wiki()
            for user_id, start in enumerate(
                start for group in start_groups for start in group
            ):
                edits = (
                    (200, ARTICLE, start + 300 * period * ONE_DAY)
                    for period in range(8)
                )
                wiki.account(user_id, 200, *edits)
            backtest = forecast.backtest_cohort_size(
                wiki.log(spark), AS_OF, DEFAULT_POLICY
            )
            return collect_sorted(backtest)[-1][-1]

        recent_starts = [AS_OF - 200 * ONE_DAY]
        historical_starts = [
            datetime(2005, 1, 1) + 100 * step * ONE_DAY for step in range(12)
        ]
        assert (
            predict_last_day(recent_starts)
            == 1
            < predict_last_day(recent_starts, historical_starts)
        )

    def test_predicts_zero_voters_for_empty_log(self, spark, empty_dir):
        backtest = collect_sorted(estimates.cohort_size_forecast(spark, empty_dir))
        assert backtest == [
            (self.ORIGIN + timedelta(day), 0, 0, 0.0) for day in range(1, 91)
        ]

    def test_actual_and_baseline_match_eligibility_history(self, spark, awkward_dir):
        (_, baseline, _), *series = query_sql_definition(
            awkward_dir, "eligibility_history"
        )[-91:]
        backtest = collect_sorted(estimates.cohort_size_forecast(spark, awkward_dir))
        assert [row[:3] for row in backtest] == [
            (day, count, baseline) for day, count, _ in series
        ]
        assert all(0 <= predicted < math.inf for *_, predicted in backtest)

    def test_extrapolates_trend_and_ignores_data_after_origin(self, spark):
        predicted = self.predictions(
            spark, lambda day: 5_000 + 2 * day if day <= 0 else 0
        )
        assert predicted == pytest.approx([5_000 + 2 * day for day in range(1, 31)])

    def test_declining_forecast_is_clipped_at_zero(self, spark):
        predicted = self.predictions(spark, lambda day: max(10 - day, 0))
        assert predicted == pytest.approx([max(10 - day, 0) for day in range(1, 31)])
