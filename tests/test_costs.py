"""Tests that job cost scales with the data accessed, even with auto-broadcast joins disabled."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from electorate import EditLog, cohort
from electorate.operators.pruning import near_keys, perhaps_among
from electorate.sources.extract import read_table
from electorate.streaming import namespaces, series
from electorate.streaming.cohort import update_cohort
from tests.support.meter import metered
from tests.support.results import values
from tests.support.session import sample_data_dir
from tests.support.wiki import AS_OF


@pytest.fixture
def sample(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return sample_data_dir("sf0.1")


@pytest.fixture
def log_rows(spark, sample):
    return read_table(spark, sample, "revisions").count()


def force_evaluation(df):
    df.write.format("noop").mode("overwrite").save()


def test_hot_key_detection_uses_two_scans_for_both_columns(spark, sample, log_rows):
    log = EditLog.read(spark, sample)
    with metered(spark) as sampling_metrics:
        assert log.hot_keys.salts.keys() == {"rev_page", "rev_actor"}
    with metered(spark) as cohort_metrics:
        force_evaluation(cohort(log, AS_OF))
    assert sampling_metrics.read == 2 * log_rows
    assert log_rows < cohort_metrics.read < 1.2 * log_rows


@pytest.mark.parametrize("prefilter", [near_keys, perhaps_among])
@pytest.mark.parametrize(("step", "most_passed"), [(10**9, 0.03), (997, 0.03), (7, 1)])
def test_prefilters_have_no_false_negatives(spark, prefilter, step, most_passed):
    df = spark.range(-50_000, 50_000).selectExpr("id * 90000000000000 AS key", "id")
    keys_df = df.filter(F.pmod("id", F.lit(step)) == 5)
    filtered_df = df.filter(prefilter(keys_df, "key"))
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() <= most_passed * 100_000


def test_sparse_key_filter_codegen_is_small_enough_to_compile(spark):
    df = spark.range(100_000)
    query_execution = df.filter(
        near_keys(df.filter("id % 97 = 0"), "id")
    )._jdf.queryExecution()
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    assert (
        debug.codegenStringSeq(query_execution.executedPlan())
        .head()
        ._3()
        .maxMethodCodeSize()
        < 4_000
    )
