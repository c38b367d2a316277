"""Shared test fixtures."""

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.session import local_session
from tests.support.wiki import Wiki, make_edge_case_wiki, make_boundary_wiki

# Every Hypothesis example runs Spark jobs, so use a small number of large examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def boundary_dir(tmp_path_factory):
    return make_boundary_wiki().write(tmp_path_factory.mktemp("boundary"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return make_edge_case_wiki().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    wiki = Wiki()
    wiki.tables.clear()
    return wiki.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
