"""Test registered queries, split by whether they have reference SQL for an exact result."""

import pytest
from tillhouse.registry import PACKAGES, get_package_queries
from tillhouse.sql import has_statement

QUERIES = [
    (package, name) for package in PACKAGES for name in get_package_queries(package)
]
QUERIES_WITH_SQL = [query for query in QUERIES if has_statement(*query)]
QUERIES_WITHOUT_SQL = [query for query in QUERIES if not has_statement(*query)]


@pytest.mark.parametrize(("package", "name"), QUERIES_WITHOUT_SQL)
def test_approximate_or_model_query_returns_no_rows_on_empty_input(
    spark, empty_dir, package, name
):
    assert get_package_queries(package)[name](spark, empty_dir).collect() == []
