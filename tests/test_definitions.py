"""Tests that every deterministic query matches its SQL definition."""

import pytest

from electorate.plans.catalog import QUERIES
from electorate.plans.definitions import SQL_FOLDER, load_sql_definition
from tests.support.results import assert_matches_sql
from tests.support.session import sample_data_dir

SQL_QUERY_NAMES = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


@pytest.fixture
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, load_sql_definition(name)
    )
