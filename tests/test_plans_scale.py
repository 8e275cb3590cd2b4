"""Tests for physical plan properties that affect scalability, and for recovery from executor loss."""

import re

import pytest

from patronage.plans.insights.reports import top_customers
from patronage.plans.preparation.encoding import label_encode
from patronage.plans.revenue.billing import transaction_cleaning_audit
from patronage.plans.revenue.orders import assign_ids, transaction_features_job
from patronage.plans.revenue.rollups import (
    quarter_revenue,
    quarter_trend,
    revenue_by_market,
)
from patronage.plans.segments.clusters import dbscan
from tests.support import assert_same_rows, simulate_executor_loss, get_physical_plan


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_revenue_scans_five_columns_once_and_aggregates_before_each_shuffle(
    spark, tiny_data
):
    plan = get_physical_plan(quarter_revenue(spark, tiny_data))
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    operators = parse_plan_operators(plan)
    assert len(columns.split(",")) == 5
    assert [
        operators[i - 1]
        for i, operator in enumerate(operators)
        if operator == "Exchange"
    ] == ["HashAggregate"] * 2


def test_year_filter_is_pushed_down_to_scan(spark, tiny_data):
    (filters,) = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(quarter_trend(spark, tiny_data))
    )
    assert "In(fiscal_quarter" in filters


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "query", [revenue_by_market, top_customers, transaction_cleaning_audit]
)
def test_report_plans_have_no_broadcast_cross_join_or_python_udf(
    spark, tiny_data, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow",
        " ".join(parse_plan_operators(get_physical_plan(query(spark, tiny_data)))),
    )


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "query", [assign_ids, label_encode, transaction_features_job, dbscan]
)
def test_results_are_unchanged_after_executor_loss(spark, odd_data, query):
    result_df = query(spark, odd_data)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
