"""Tests that the CLI forwards its arguments to the jobs."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from electorate import cli
from electorate.plans.catalog import QUERIES
from electorate.sources.extract import IncompleteExtractError
from tests.support.results import collect_sorted, values
from tests.support.wiki import arrow_table, make_edge_case_wiki


@pytest.fixture
def run(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield lambda command: cli.main(command.split())


def test_daily_accepts_as_of_and_policy_options(spark, run, boundary_dir, output_dir):
    run(
        f"daily {boundary_dir} {output_dir} --as-of 2024-03-01T06:42+01:00 --recent-window 12m"
    )
    report = spark.read.parquet(f"{output_dir}/report").first()
    assert (report.cnt, report.timestamp) == (6, 1709271720)


def test_query_writes_its_result(spark, run, boundary_dir, output_dir):
    run(
        f"query eligible_accounts {boundary_dir} {output_dir} --namespaces 0 1 --excluded-groups"
    )
    result = spark.read.parquet(f"{output_dir}/results/eligible_accounts")
    assert values(result) == [1, 2, 4, 5, 6, 9, 10]


def test_query_rejects_unsupported_options(run, boundary_dir, output_dir):
    with pytest.raises(
        SystemExit, match="late_edit_audit takes no as_of and no policy"
    ):
        run(
            f"query late_edit_audit {boundary_dir} {output_dir} --as-of 2024-03-01 --tenure 1d"
        )


def test_query_that_stores_results_requires_as_of(run, boundary_dir, output_dir):
    with pytest.raises(SystemExit, match="needs --as-of"):
        run(f"query append_series {boundary_dir} {output_dir}")


def test_daily_dumps_can_be_compared_and_republished(
    spark, run, boundary_dir, output_dir
):
    for day in (1, 2):
        run(f"daily {boundary_dir} {output_dir} --as-of 2024-03-0{day}T05:42")
    run(
        f"query snapshot_changes {boundary_dir} {output_dir} --dumps {output_dir}/snapshots"
    )
    run(f"republish {output_dir}/snapshots {boundary_dir} {output_dir}")
    changes = spark.read.parquet(f"{output_dir}/results/snapshot_changes")
    assert collect_sorted(changes.select("user_id", "change")) == [
        (4, "left"),
        (7, "joined"),
    ]
    assert values(spark.read.parquet(f"{output_dir}/republished/report"), "cnt") == [
        5,
        5,
    ]


def test_invalid_policy_exits_with_error_message(run, boundary_dir, output_dir):
    with pytest.raises(SystemExit, match="must not be empty"):
        run(f"daily {boundary_dir} {output_dir} --recent-window 0d")


@pytest.fixture
def arrivals(tmp_path):
    for table, records in make_edge_case_wiki().tables.items():
        (tmp_path / table).mkdir()
        pq.write_table(arrow_table(table, records), tmp_path / table / "first.parquet")
    return tmp_path


@pytest.mark.parametrize(
    "job, table",
    [
        ("cohort", "cohort"),
        ("daily-totals", "daily_totals"),
        ("milestones", "milestones"),
        ("ingest", "accepted"),
        ("series", "series_points"),
        ("namespaces", "namespaces"),
        ("authors", "settled"),
    ],
)
def test_stream_writes_output_for_available_input(
    spark, run, awkward_dir, arrivals, output_dir, job, table
):
    time_options = "--first-run 2024-03-02T05:42 --as-of 2024-03-05T05:42"
    run(f"stream {job} {awkward_dir} {output_dir} --arrivals {arrivals} {time_options}")
    assert not spark.read.parquet(f"{output_dir}/{table}/*").isEmpty()


def test_stream_cohort_requires_as_of(run, awkward_dir, arrivals, output_dir):
    with pytest.raises(SystemExit, match="needs --as-of"):
        run(f"stream cohort {awkward_dir} {output_dir} --arrivals {arrivals}")


def test_daily_from_database_exits_on_incomplete_extract(run, tmp_path):
    with patch.object(
        cli.Extraction, "run", side_effect=IncompleteExtractError("kept changing")
    ):
        with pytest.raises(SystemExit, match="kept changing"):
            run(f"daily-from-database jdbc:x {tmp_path}/extracts {tmp_path}/output")
    assert not list(tmp_path.iterdir())


def test_list_describes_every_query(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
