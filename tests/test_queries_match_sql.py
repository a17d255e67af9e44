"""Tests that every query with reference SQL matches the result of that SQL in DuckDB."""

import io
import re
from contextlib import redirect_stdout

import pytest

from cabtally.plans.catalog import named_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    with redirect_stdout(io.StringIO()) as plan:
        result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan.getvalue()
    )
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, configured, name):
    with configured({"spark.sql.session.timeZone": "America/Lima"}):
        assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, like_a_cluster, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_tables_produce_no_estimates_or_predictions(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "job_reliability",
    ],
)
def test_lookups_too_large_to_broadcast(
    spark, awkward_dir, like_a_cluster, nothing_is_small, name
):
    assert_query_matches_sql(spark, name, awkward_dir)
