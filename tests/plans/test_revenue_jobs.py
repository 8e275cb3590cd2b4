"""Tests for revenue job outputs, input validation and incremental reruns."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from patronage.operators.columns import MissingColumnsError
from patronage.plans.revenue import incremental, sql
from patronage.plans.revenue.incremental import (
    incremental_revenue_upsert,
    run_incremental_revenue,
)
from patronage.plans.revenue.orders import (
    revenue_sum_interval,
    run_transaction_features,
)
from patronage.plans.revenue.rollups import (
    look_up_quarter,
    quarter_trend,
    run_revenue_rollup,
)
from patronage.sources.files import FINISHED_MARKER
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.tables import UnclosedQuoteError, table_path
from tests.support import assert_same_rows, read_csv_folder, rows, run_sql, write_rows


def make_billing_row(
    customer_id: int, fiscal_quarter: str, amount: float, **overrides: object
) -> dict:
    numeric_fields = {
        "transaction_amount_local": str(amount),
        "fx_rate_to_usd": "1",
        "discount_pct": "0",
    }
    return (
        {"customer_id": customer_id, "fiscal_quarter": fiscal_quarter}
        | numeric_fields
        | overrides
    )


def test_rollup_reads_csv_and_writes_all_summaries(spark, tmp_path):
    source_path = tmp_path / "billing.csv"
    output_dir = tmp_path / "new" / "folder"
    source_path.write_text(
        "Customer_ID,Fiscal_Quarter,Transaction_Amount_Local,FX_Rate_To_USD,Discount_Pct\n"
        "1,Q1-2023,100,1.50,10\n1,Q1-2023,1e2,1.5,10\n2,Q1-2023,135,1,0\n2,Q1-2022,5,1,\n,Q1-2022,5,1,0\n"
    )
    for _ in range(2):
        report = run_revenue_rollup(spark, str(source_path), str(output_dir)).report
    assert list(report["rows"].values()) == [3, 3, 2, 2, 1]
    assert [
        customer["revenue_usd"] for customer in read_csv_folder(output_dir / "customer")
    ] == ["135.0", "135.0"]
    assert read_csv_folder(output_dir / "quarter_2023_2024") == [
        {"fiscal_quarter": "Q1-2023", "revenue_usd": "270.0"}
    ]


def test_rollup_rejects_input_missing_required_column(spark, tmp_path):
    (tmp_path / "billing.csv").write_text(
        "Customer_ID,Fiscal_Quarter,Transaction_Amount_Local,Discount_Pct\n"
    )
    with pytest.raises(MissingColumnsError, match="fx_rate_to_usd"):
        run_revenue_rollup(
            spark, str(tmp_path / "billing.csv"), str(tmp_path / "output")
        )


def test_rollup_fails_on_unclosed_quote_in_unused_column(spark, tmp_path):
    # The malformed memo is synthetic test data.
    lines = [f"{i},Q1-2023,5,1,0,{'"oops' if i == 10 else ''}\n" for i in range(1_000)]
    header = "Customer_ID,Fiscal_Quarter,Transaction_Amount_Local,FX_Rate_To_USD,Discount_Pct,Memo\n"
    (tmp_path / "billing.csv").write_text(header + "".join(lines))
    with pytest.raises(UnclosedQuoteError, match="billing.csv"):
        run_revenue_rollup(
            spark, str(tmp_path / "billing.csv"), str(tmp_path / "output")
        )


def test_quarter_lookup_returns_only_matching_quarter(spark, tiny_data):
    trend_df = quarter_trend(spark, tiny_data)
    assert [
        row.period_no for row in look_up_quarter(trend_df, "Q1-2024").collect()
    ] == [5]
    assert look_up_quarter(trend_df, "Q1-1999").isEmpty()


def test_confidence_intervals_contain_revenue_totals(spark, odd_data):
    intervals_df = revenue_sum_interval(spark, odd_data)
    expected_totals = run_sql(sql.REVENUE_BY_DIMENSION, odd_data).drop_columns(
        "row_count"
    )
    assert_same_rows(
        intervals_df.select(*expected_totals.column_names), expected_totals
    )
    assert intervals_df.filter(
        ~F.expr("revenue_usd BETWEEN lower_usd AND upper_usd")
    ).isEmpty()


def test_transaction_features_preserve_input_revenue_and_write_sorted_output(
    spark, tmp_path
):
    source_path = tmp_path / "orders.csv"
    source_path.write_text(
        "Customer_ID,Transaction_Date,Revenue_USD\n2,2023-01-01,1\n1,soon,4\n1,2023-05-01,2\n1,,8\n"
    )
    result = run_transaction_features(spark, str(source_path), str(tmp_path))
    assert "tenure_months" not in result.table.columns
    output_rows = [
        (row["customer_id"], row["lifetime_value_usd"])
        for row in read_csv_folder(tmp_path / "transactions")
    ]
    assert output_rows == [("1", "2.0"), ("1", "6.0"), ("1", "14.0"), ("2", "1.0")]


def test_incremental_loads_are_resumable_and_idempotent(spark, odd_data, tmp_path):
    source_path = table_path(odd_data, "fact_transactions")
    expected = run_sql(sql.INCREMENTAL_REVENUE_UPSERT, odd_data)
    run_incremental_revenue(spark, source_path, str(tmp_path))
    for version in (3, 4):
        (tmp_path / "totals" / f"{version}.changes" / FINISHED_MARKER).unlink()

    resumed_run = run_incremental_revenue(spark, source_path, str(tmp_path))
    assert resumed_run.report == {
        "merged_loads": [2024, 2026],
        "skipped_loads": [2022, 2023],
    }
    assert_same_rows(resumed_run.table, expected)
    assert_same_rows(
        run_incremental_revenue(spark, source_path, str(tmp_path)).table, expected
    )


def test_merging_late_arriving_rows_matches_full_recompute(spark, tmp_path):
    def run_load(records: list[tuple], store_name: str):
        billing_rows = [
            make_billing_row(
                customer_id, "Q1-2023", amount, loaded_at=datetime(year, month, 1)
            )
            for customer_id, amount, year, month in records
        ]
        source_path = write_rows(
            tmp_path / f"billing{len(records)}.parquet", TRANSACTIONS, billing_rows
        )
        return run_incremental_revenue(spark, source_path, str(tmp_path / store_name))

    initial_records = [(1, 5, 2022, 1), (1, 6, 2023, 1), (2, 7, 2024, 1)]
    late_records = [(1, 8, 2024, 6), (1, 6, 2024, 6), (2, 7, 2023, 12)]
    run_load(initial_records, "store")
    rerun = run_load(initial_records + late_records, "store")
    noop_run = run_load(initial_records + late_records, "store")
    assert rerun.report == {"merged_loads": [2023, 2024], "skipped_loads": [2022]}
    assert noop_run.report == {"merged_loads": [], "skipped_loads": [2022, 2023, 2024]}
    assert rows(noop_run.table) == [
        (1, "Q1-2023", 3, 19.0, 2022, 2024),
        (2, "Q1-2023", 1, 7.0, 2023, 2023),
    ]


def test_upsert_totals_are_unchanged_when_quarter_list_limit_is_exceeded(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(incremental, "_MAX_LISTED_QUARTERS", 2)
    assert_same_rows(
        incremental_revenue_upsert(spark, odd_data),
        run_sql(sql.INCREMENTAL_REVENUE_UPSERT, odd_data),
    )


def test_incremental_load_writes_only_changed_keys(spark, tmp_path):
    first_batch = [
        make_billing_row(customer_id, "Q1-2023", 5, loaded_at=datetime(2023, 1, 1))
        for customer_id in (1, 2, 3)
    ]
    second_batch = [
        make_billing_row(customer_id, "Q1-2023", amount, loaded_at=datetime(2024, 1, 1))
        for customer_id, amount in ((1, 5.0), (2, 7), (4, 1))
    ]
    run_incremental_revenue(
        spark,
        write_rows(
            tmp_path / "billing.parquet", TRANSACTIONS, first_batch + second_batch
        ),
        str(tmp_path),
    )
    changes_df = spark.read.parquet(str(tmp_path / "totals" / "2.changes"))
    assert rows(changes_df.select("customer_id", "revenue_usd", "first_load")) == [
        (2, 12.0, 2023),
        (4, 1.0, 2024),
    ]
