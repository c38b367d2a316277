"""Tests for the electorate library."""

import pytest

pytest.register_assert_rewrite("tests.support.results")
