"""Tests for validating an extract and landing it as typed tables."""

import json
from pathlib import Path

import pytest

from electorate import EditLog, cohort
from electorate.jobs import landing
from tests.support.results import collect_sorted
from tests.support.wiki import (
    ARTICLE,
    AS_OF,
    RECENT_EDIT_TIME,
    Wiki,
    make_boundary_wiki,
)


def list_month_partitions(landing_dir):
    return sorted(path.name for path in Path(landing_dir, "revisions").glob("month=*"))


def test_landing_preserves_cohort_and_rerun_overwrites_tables(
    spark, boundary_dir, tmp_path, output_dir
):
    landing.land_extract(spark, boundary_dir, output_dir)
    landed = landing.read_landed(spark, output_dir)
    assert collect_sorted(cohort(landed, AS_OF)) == collect_sorted(
        cohort(EditLog.read(spark, boundary_dir), AS_OF)
    )
    assert list_month_partitions(output_dir)[:2] == ["month=2004-05", "month=2010-06"]

    small_wiki = Wiki()
    small_wiki.account(1, 1, (1, ARTICLE, RECENT_EDIT_TIME))
    landing.land_extract(spark, small_wiki.write(tmp_path / "smaller"), output_dir)
    assert list_month_partitions(output_dir) == ["month=2024-02"]
    assert landing.read_landed(spark, output_dir).accounts.count() == 1


# These malformed values are synthetic.
@pytest.mark.parametrize(
    "table, row, complaint",
    [
        ("revisions", (-1, ARTICLE, 101, "20230231120000"), "Malformed rev_timestamp"),
        ("accounts", (50, b"\xc3(", 0, None), "INVALID_UTF8_STRING"),
        ("accounts", (50, "name", 0, b"\xff"), "INVALID_UTF8_STRING"),
    ],
)
def test_landing_fails_on_undecodable_values(
    spark, tmp_path, output_dir, table, row, complaint
):
    wiki = make_boundary_wiki()
    wiki.tables[table].append(row)
    with pytest.raises(Exception, match=complaint):
        landing.land_extract(spark, wiki.write(tmp_path / "input"), output_dir)


def test_invalid_rows_are_written_with_check_name(spark, output_dir):
    wiki = Wiki()
    wiki.tables["revisions"] = [(7, 404, 404, "20240301054200")]
    wiki.tables["memberships"] = [(None, "bot")] * 3
    landing.validate(wiki.log(spark), output_dir, AS_OF)

    violations = spark.read.parquet(f"{output_dir}/violations").collect()
    revision = {"rev_id": 7, "rev_page": 404, "rev_actor": 404}
    revision["rev_timestamp"] = "2024-03-01T05:42:00.000Z"
    membership = {"ug_user": None, "ug_group": "bot"}
    assert {
        row.check_name: (json.loads(row.record), row.copies) for row in violations
    } == {
        "revision_without_page": (revision, 1),
        "revision_without_actor": (revision, 1),
        "membership_without_account": (membership, 3),
        "membership_repeated": (membership, 2),
    }
