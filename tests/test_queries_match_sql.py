"""Test that every query expressible in SQL matches its reference SQL statement."""

import importlib

import pytest

from holdfast.plans import modelling
from holdfast.plans.catalog import QUERIES
from tests.compare import assert_matches_sql


def _get_sql_statement(name: str) -> str | None:
    module_name = QUERIES[name].__module__
    if module_name == modelling.__name__:
        return None
    return getattr(importlib.import_module(f"{module_name}_sql"), name.upper(), None)


SQL_STATEMENTS = {
    name: _get_sql_statement(name) for name in QUERIES if _get_sql_statement(name)
}


def test_only_model_and_approximate_queries_lack_reference_sql():
    for name in set(QUERIES) - set(SQL_STATEMENTS):
        assert (
            hasattr(modelling, name)
            or name.startswith("approx_")
            or name == "stream_scoring"
        )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, SQL_STATEMENTS[name])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_in_non_default_time_zone(
    spark, configure, awkward_dir, name
):
    configure({"spark.sql.session.timeZone": "Europe/Madrid"})
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, SQL_STATEMENTS[name])
