"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import importlib
from pathlib import Path

import pytest

import lossrank
from lossrank.definitions import sql_definition
from tests.support import assert_same_rows, run_sql

QUERIES = [
    getattr(
        importlib.import_module(f"lossrank.{sql_path.parent.parent.name}.queries"),
        sql_path.stem,
    )
    for sql_path in sorted(Path(lossrank.__file__).parent.glob("*/sql/*.sql"))
]
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_data(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql_definition(query)))


@parametrize_queries
def test_query_matches_sql_on_skewed_and_edge_case_data(
    spark, awkward_dir, like_a_cluster, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, sql_definition(query))
    )
