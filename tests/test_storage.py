"""Round-trip storage tests for text files, snapshots and versioned tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from electorate.operators.eligibility import COHORT_SCHEMA
from electorate.session import CHECKPOINT_SETTING, materialize, get_shared_folder
from electorate.sinks.outputs import publish_text
from electorate.sinks.versioned_table import VersionedTable
from electorate.sources.text_files import read_lines
from tests.support.faults import stopped_while_writing
from tests.support.results import collect_sorted, values


def read_part_files(folder):
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(folder).glob("part-*"))
    )


def make_cohort(spark, names, registration="20100101000000"):
    records = [
        (-i, name, 200, registration, 50, 201, None, None)
        for i, name in enumerate(names)
    ]
    return spark.createDataFrame(records, COHORT_SCHEMA)


def test_text_preserves_line_order_across_files_and_splits(
    spark, configure, output_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    lines_df = (
        spark.range(3_000).repartition(5).withColumn("line", F.expr("string(id)"))
    )
    publish_text(lines_df, "id", output_dir, "numbers")
    assert len(list(Path(output_dir, "numbers").glob("part-*"))) > 1

    configure({"spark.sql.files.maxPartitionBytes": "700"})
    expected = [("numbers", number, str(number)) for number in range(3_000)]
    assert collect_sorted(read_lines(spark, f"{output_dir}/numbers")) == expected


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, output_dir):
        return VersionedTable(spark, output_dir, "id BIGINT, name STRING", ["id"])

    @pytest.fixture
    def named(self, spark):
        return lambda *records: spark.createDataFrame(
            list(records), "id INT, name STRING"
        )

    def test_is_empty_with_declared_schema_before_first_write(self, table):
        assert not table.exists()
        assert table.read().dtypes == [("id", "bigint"), ("name", "string")]
        assert collect_sorted(table.read()) == []

    def test_merge_applies_latest_change_per_key(self, table, named):
        table.replace(named((1, "a"), (2, "b"), (3, "c")))
        snapshot_df = table.read()
        table.merge(
            named((2, None), (3, None), (4, "d")), delete_where=F.isnull("name")
        )
        table.merge(named((3, "back"), (4, None)))
        assert collect_sorted(table.read()) == [(1, "a"), (3, "back"), (4, None)]
        assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]

    def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
        self, table, named
    ):
        table.replace(named((1, "a")))
        with stopped_while_writing("delta"):
            table.merge(named((1, "b")), "batch0")
        assert collect_sorted(table.read()) == [(1, "a")]
        table.merge(named((1, "b")), "batch0")
        assert collect_sorted(table.read()) == [(1, "b")]

    def test_merge_is_idempotent_per_label(self, spark, output_dir, named):
        table = VersionedTable(spark, output_dir, "id BIGINT, name STRING")
        for label in ("batch11", "batch1", "batch1"):
            table.merge(named((1, label)), label)
        assert collect_sorted(table.read()) == [(1, "batch1"), (1, "batch11")]

    def test_compacts_deltas_and_reports_obsolete_folders(self, table, named):
        table = replace(table, max_deltas=2)
        table.merge(named((1, "a"), (2, "b")), "batch0")
        assert table.obsolete_folders() == []
        table.merge(named((2, "c")), "batch1")
        table.merge(named((2, "replayed")), "batch1")

        obsolete = table.obsolete_folders()
        assert collect_sorted(table.read()) == [(1, "a"), (2, "c")]
        assert len(obsolete) == 2 and all(Path(folder).exists() for folder in obsolete)
        assert not any(
            folder in file for folder in obsolete for file in table.read().inputFiles()
        )


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_and_reuses_default_shared_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )
