"""Tests that every query expressible in SQL matches its DuckDB reference query."""

from collections.abc import Callable
from importlib import import_module

import pytest

from patronage.cli import discover_queries
from patronage.session import concurrent_map
from tests.support import assert_same_rows, run_sql, settings


def get_reference_sql(query: Callable) -> str | None:
    """Return the constant named after the query in its sibling ``sql`` module, or None if there is none."""
    package = query.__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), query.__name__.upper(), None)


QUERIES = {
    name: (query, sql)
    for name, query in discover_queries().items()
    if (sql := get_reference_sql(query))
}

QUERIES_WITH_LARGE_TABLE_PLAN = (
    "assign_ids",
    "bad_row_audit_job",
    "box_stats",
    "kernel_density",
    "label_encode",
    "pair_density",
    "roc_auc",
    "transaction_features_job",
)
QUERIES_WITH_TIMESTAMPS_OR_LENIENT_CASTS = (
    "clean_transactions",
    "customer_activity_features",
    "stream_engagement_frequency",
    "transaction_cleaning_audit",
    "transaction_features_job",
)


def test_reference_sql_covers_every_query_package():
    packages = {query.__module__.split(".")[-2] for query, _ in QUERIES.values()}
    assert packages == set(
        "churn exploration exports insights preparation revenue segments streaming".split()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_typical_edge_case_and_empty_data(
    spark, small_data, odd_data, empty_data, name
):
    query, sql = QUERIES[name]
    results = concurrent_map(
        spark,
        lambda data_dir: query(spark, data_dir).toArrow(),
        [small_data, odd_data, empty_data],
    )
    assert_same_rows(results[small_data], run_sql(sql, small_data))
    assert_same_rows(results[odd_data], run_sql(sql, odd_data))
    assert_same_rows(results[empty_data], run_sql(sql, empty_data))


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_TABLE_PLAN)
def test_large_table_plan_matches_reference_sql(spark, odd_data, name):
    query, sql = QUERIES[name]
    assert_same_rows(query(spark, odd_data), run_sql(sql, odd_data))


@pytest.mark.parametrize("name", QUERIES_WITH_TIMESTAMPS_OR_LENIENT_CASTS)
def test_results_are_independent_of_time_zone_and_ansi_mode(spark, odd_data, name):
    query, sql = QUERIES[name]
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ansi.enabled": False,
        },
    ):
        assert_same_rows(query(spark, odd_data), run_sql(sql, odd_data))
