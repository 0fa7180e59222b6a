"""Compare each query that has reference SQL against DuckDB's result for that SQL."""

import importlib
import inspect
import pkgutil

import pytest

import barlake.queries
from barlake.session import run_concurrently
from tests.compare import assert_same_table, run_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(barlake.queries.__path__):
        members = vars(importlib.import_module(f"barlake.queries.{module_info.name}"))
        for name, query in members.items():
            if inspect.isfunction(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_matches_duckdb_on_sample_edge_case_and_empty_tables(
    spark, data_dir, awkward_dir, empty_dir, query, sql
):
    input_dirs = (data_dir, awkward_dir, empty_dir)
    tasks = [
        lambda input_dir=input_dir: query(spark, input_dir).toArrow()
        for input_dir in input_dirs
    ]
    for input_dir, result in zip(
        input_dirs, run_concurrently(spark, tasks), strict=True
    ):
        assert_same_table(result, run_sql(sql, input_dir))
