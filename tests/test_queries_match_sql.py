"""Check that every query with a reference SQL statement returns exactly the same result."""

import pytest

from ordertide.plans import statements
from ordertide.plans.catalogue import QUERIES
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", [name for name in statements.names() if name in QUERIES]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), statements.load_statement(name), data_dir
    )


def test_every_statement_is_a_query_or_a_shared_step():
    non_query_names = [name for name in statements.names() if name not in QUERIES]
    assert all(
        statements.load_statement(name).startswith("-- Shared step")
        for name in non_query_names
    )
