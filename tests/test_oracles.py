"""Each query with a DuckDB statement returns the same rows as that statement."""

import pytest

from spanlens.operators.sql import oracle_names, render
from spanlens.plans import reports
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", oracle_names())
def test_query_matches_sql(spark, sf001, con, name):
    assert_same(getattr(reports, name)(spark, sf001), con, render(name))
