"""Merges produce the same table state whether updates are batched, replayed or interrupted."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from electorate import DEFAULT_POLICY, cohort
from electorate.jobs import archive, refresh
from electorate.operators.eligibility import evaluate_eligibility_at
from electorate.plans.archive import read_snapshot
from electorate.sources.extract import read_table
from tests.support.faults import stopped_while_writing
from tests.support.results import query_sql_definition, collect_sorted, values
from tests.support.wiki import AS_OF, make_boundary_wiki


def count_latest_version_rows(table):
    return table.spark.read.parquet(str(max(Path(table.path).iterdir()))).count()


def test_refresh_removes_member_with_deleted_account(spark, output_dir):
    wiki = make_boundary_wiki()
    table = refresh.cohort_table(spark, output_dir)
    table.replace(cohort(wiki.log(spark), AS_OF))
    del wiki.tables["accounts"][0]
    eligibility = evaluate_eligibility_at(wiki.log(spark), AS_OF, DEFAULT_POLICY)
    changes = refresh.refresh_cohort(eligibility, output_dir, AS_OF)
    assert collect_sorted(changes.filter("change != 'stayed'")) == [(1, "left", 0, 0)]
    assert values(table.read()) == [4, 6, 9, 10]


class TestDumpHistory:
    @pytest.fixture
    def entries(self, spark, awkward_dir, output_dir):
        return read_snapshot(spark, awkward_dir, output_dir)

    @pytest.fixture
    def dumps(self, entries):
        file_names = sorted(set(values(entries, "file_name")))
        return [entries.filter(F.col("file_name") == name) for name in file_names]

    def test_every_line_is_either_loaded_or_quarantined(
        self, entries, awkward_dir, output_dir
    ):
        spark = entries.sparkSession
        key_cols = ["file_name", "line_no"]
        rejected = spark.read.parquet(f"{output_dir}/dump_quarantine")
        lines = read_table(spark, awkward_dir, "snapshot_lines").filter(
            "line_no > 0 AND file_name NOT IN ('result_123.tsv', 'result_1650000000.tsv.bak')"
        )
        assert collect_sorted(
            entries[key_cols].union(rejected[key_cols])
        ) == collect_sorted(lines[key_cols].distinct())

    def test_incremental_merge_matches_bulk_merge(
        self, spark, entries, dumps, awkward_dir, tmp_path
    ):
        incremental_dir = str(tmp_path / "stepwise")
        bulk_dir = str(tmp_path / "at_once")
        archive.merge_dumps(entries, bulk_dir)
        with stopped_while_writing("listing_history"):
            archive.merge_dumps(entries, incremental_dir)
        for dump in [*dumps, dumps[-1], dumps[1]]:
            archive.merge_dumps(dump, incremental_dir)

        expected = query_sql_definition(awkward_dir, "compact_snapshot_archive")
        for archive_dir in (incremental_dir, bulk_dir):
            assert (
                collect_sorted(
                    archive.history_table(spark, archive_dir).read().drop("last_file")
                )
                == expected
            )

    def test_rejects_late_arriving_dump(self, dumps, output_dir):
        archive.merge_dumps(dumps[1], output_dir)
        with pytest.raises(ValueError, match="older than a dump"):
            archive.merge_dumps(dumps[0], output_dir)
