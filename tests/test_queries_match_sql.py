"""Test that every query with a reference SQL statement matches the DuckDB result."""

import importlib
import pkgutil

import pytest

from tensortables import plans
from tests.comparison import assert_same_rows, run_sql


def _discover_query_sql_pairs():
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"), list(_discover_query_sql_pairs())
)


@parametrize_queries
def test_matches_sql_on_typical_tables(spark, small_dir, query, statement):
    assert_same_rows(query(spark, small_dir).toArrow(), run_sql(statement, small_dir))


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_tables_with_large_table_plans(
    spark, odd_dir, query, statement
):
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(statement, odd_dir))


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_same_rows(query(spark, empty_dir).toArrow(), run_sql(statement, empty_dir))
