"""Tests of queries against hand-calculated results for three customers, independent of the reference SQL."""

from datetime import date, datetime
from math import exp, sqrt, tau

import pytest

from patronage.cli import discover_queries
from tests.support import rows, write_tables


def make_records(column_names: str, *values: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in values]


JANUARY = datetime(2024, 1, 5)
FEBRUARY = datetime(2024, 2, 5)
LOYAL = "High-Value Loyalists"
AT_RISK = "At-Risk Customers"

FIRST_CUSTOMER = {
    **{
        "row_no": 1,
        "customer_id": 1,
        "geo_id": 1,
        "industry_id": 1,
        "segment_code": 0,
        "churn": 0,
    },
    **{
        "daily_active_users": 20,
        "monthly_active_users": 40,
        "sessions_per_user_day": 2,
        "feature_adoption_pct": 50,
    },
    **{
        "lifetime_revenue_usd": 1_000,
        "add_on_revenue_usd": 250,
        "support_tickets": 10,
        "csat_score": 4,
    },
    **{
        "nps_score": 30,
        "renewal_probability": 0.75,
        "renewal_risk_flag": 0,
        "price_sensitivity": "High",
    },
}
TABLES = {
    "fact_customers": [
        FIRST_CUSTOMER,
        {
            "row_no": 2,
            "customer_id": 2,
            "segment_code": 1,
            "churn": 1,
            "renewal_risk_flag": 1,
            "daily_active_users": 5,
        },
        {"row_no": 3, "customer_id": 1, "segment_code": 3, "churn": 1},
    ],
    # Customer 1 pays 180 in Q4-2022, and 60 and 30 in Q4-2023. Customer 2 pays 10, and customer 3 an unknown amount.
    "fact_transactions": make_records(
        "customer_id product_id fiscal_quarter transaction_amount_local fx_rate_to_usd discount_pct loaded_at",
        (1, 1, "Q4-2022", "100", "2", "10", JANUARY),
        (1, 2, "Q4-2022", "1e2", "2.0", "10", FEBRUARY),
        (1, 2, "Q4-2023", "60", "1", "0", JANUARY),
        (1, 1, "Q4-2023", "30", "1", "0", JANUARY),
        (2, 9, "Q4-2023", "10", "1", "0", JANUARY),
        (3, 1, "Q3-2023", "99", "1", "10%", FEBRUARY),
        (None, 1, "", "n/a", "1", "0", FEBRUARY),
        (1, 1, "Q4-2023", "1,250.00", None, "0", FEBRUARY),
    ),
    "transaction_history": make_records(
        "row_no quantity unit_price", (1, 2, 5.0), (2, 4, 10.0), (3, None, 7.0)
    ),
    "fact_usage_monthly": make_records(
        "row_no customer_id usage_month daily_active_users feature_adoption_pct",
        (1, 1, date(2024, 1, 1), 10, 25.0),
        (2, 1, date(2024, 1, 1), 40, 75.0),
        (3, 2, date(2024, 1, 1), None, None),
    ),
    "fact_engagement_events": make_records(
        "event_id customer_id event_time event_type",
        *[(1, 1, JANUARY, " Support_Ticket")] * 2,
        (2, 1, JANUARY.replace(hour=9), "login"),
        (3, 1, None, "call"),
    ),
    "export_lines": make_records(
        "file_path line_no content",
        *(
            ("a.csv", line_no, line)
            for line_no, line in enumerate(
                ['a,"b,c",d,e,f', "+1,2,TRUE,NaN", " 3 ,.5,false,1"], 1
            )
        ),
    ),
    "dim_geography": make_records("geo_id region", (1, "North")),
    "dim_industry": make_records("industry_id sector", (1, "Retail")),
    "dim_product": make_records("product_id category", (1, "Core"), (2, "Add-on")),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("kernel_density", {0: (25, 75)}),
        ("revenue_density", {"revenue_usd": (10, 40)}),
        (
            "usage_density",
            {"daily_active_users": (10, 40), "feature_adoption_pct": (25, 75)},
        ),
    ],
)
def test_kde_of_two_values_is_mean_of_two_gaussian_kernels(
    spark, data_dir, name, values
):
    expected = []
    for group, (low, high) in values.items():
        bandwidth = (high - low) / sqrt(2) * 2**-0.2
        for grid_index in range(200):
            x = low - 3 * bandwidth + (high - low + 6 * bandwidth) * grid_index / 199
            density = sum(
                exp(-((x - value) ** 2) / (2 * bandwidth**2)) for value in (low, high)
            ) / (2 * bandwidth * sqrt(tau))
            expected.append(pytest.approx((group, grid_index, x, density, bandwidth)))
    assert rows(discover_queries()[name](spark, data_dir)) == expected
