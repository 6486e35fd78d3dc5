"""Compare every job and report that has an exact result with its DuckDB reference query."""

import importlib
import inspect
import pkgutil
import re
from itertools import chain

import pytest

from chargebook import plans, reports
from tests.compare import assert_matches_sql, get_physical_plan

_PACKAGES = (plans, reports)


def _discover_sql_queries():
    for info in chain(
        *(pkgutil.iter_modules(p.__path__, f"{p.__name__}.") for p in _PACKAGES)
    ):
        if info.name.endswith("_sql"):
            sql_module = importlib.import_module(info.name)
            module = importlib.import_module(info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if sql := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))


def test_matches_sql_on_sample_ledger(spark, sample_ledger, query, sql):
    result = query(spark, sample_ledger)
    assert_matches_sql(result, sql, sample_ledger)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )


def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, as_on_a_cluster, awkward_ledger, query, sql
):
    assert_matches_sql(query(spark, awkward_ledger), sql, awkward_ledger)


def test_matches_sql_on_empty_ledger(spark, empty_ledger, query, sql):
    assert_matches_sql(query(spark, empty_ledger), sql, empty_ledger)
