"""Tests for approximation error bounds, sampling, and the profiling and encoding job outputs."""

import pyarrow as pa

from patronage.operators.quantiles import QUARTILES
from patronage.plans.exploration.distributions import approx_quantiles
from patronage.plans.exploration.profiles import (
    MAIN_TABLES,
    approx_distinct_counts,
    preview,
    run_table_overview,
)
from patronage.plans.exploration.samples import (
    sample_fraction,
    sample_n,
    stratified_split,
)
from patronage.plans.preparation.cleaning import run_sparse_column_check
from patronage.plans.preparation.encoding import run_one_hot
from patronage.sources.tables import table_path
from tests.support import (
    collect_columns,
    read_first_customer_records,
    to_sorted_pandas,
    read_pandas_table,
    rows,
    run_sql,
    create_dataframe,
    write_tables,
)


def as_tuples(table: pa.Table, columns: list[str]) -> set[tuple]:
    return set(zip(*table.select(columns).to_pydict().values()))


def test_approx_quartiles_are_within_rank_error_bound(spark, any_data):
    orders = read_pandas_table(any_data, "transaction_history")
    revenues = (orders.quantity * orders.unit_price).dropna()
    revenues_by_region = {None: revenues} | {
        region: values for region, values in revenues.groupby(orders.region)
    }
    estimates = {row.region: row for row in approx_quantiles(spark, any_data).collect()}
    assert estimates.keys() == revenues_by_region.keys()
    for region, values in revenues_by_region.items():
        row = estimates[region]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, probability in QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * len(
                values
            ) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, any_data):
    billing = read_pandas_table(any_data, "fact_transactions")
    estimates = approx_distinct_counts(spark, any_data).collect()
    assert [row.column_name for row in estimates] == list(billing)
    for name, non_null_count, estimate in estimates:
        assert non_null_count == billing[name].count()
        assert abs(estimate - billing[name].nunique()) <= max(
            0.05 * billing[name].nunique(), 2
        )


def test_approximations_handle_empty_input(spark, empty_data):
    assert approx_quantiles(spark, empty_data).count() == 0
    assert rows(
        approx_distinct_counts(spark, empty_data).drop("column_name").distinct()
    ) == [(0, 0)]


def test_samples_have_exact_size_and_unmodified_rows(spark, any_data):
    orders = run_sql("SELECT * FROM transaction_history", any_data)
    customers = read_first_customer_records(any_data)
    for query, population, expected_size in (
        (sample_fraction, orders, round(orders.num_rows / 5)),
        (sample_n, customers, min(customers.num_rows, 1_000)),
    ):
        sample_df = query(spark, any_data)
        assert (
            sample_df.count()
            == len(set(rows(sample_df)) & as_tuples(population, sample_df.columns))
            == expected_size
        )


def test_stratified_split_holds_out_twenty_percent_per_class(spark, any_data):
    split = to_sorted_pandas(stratified_split(spark, any_data), "customer_id")
    assert (
        split.customer_id.tolist()
        == read_first_customer_records(any_data, "churn IN (0, 1)")[
            "customer_id"
        ].to_pylist()
    )
    for _, class_rows in split.groupby("churn"):
        assert (class_rows.split == "test").sum() == round(len(class_rows) / 5)


def test_overview_reports_first_rows_of_each_table(spark, tiny_data, tmp_path):
    previews = run_table_overview(spark, tiny_data, str(tmp_path)).report["first_rows"]
    for name in MAIN_TABLES:
        first_column = read_pandas_table(tiny_data, name).iloc[:, 0]
        assert [
            row[first_column.name] for row in previews[name]
        ] == first_column.nsmallest(5).tolist()


def test_preview_sorts_nulls_last(spark):
    assert collect_columns(preview(create_dataframe(spark, id=[None, 3, 1]))) == {
        "id": [1, 3, None]
    }


def test_sparse_column_check_writes_only_columns_kept_for_churn(
    spark, tiny_data, tmp_path
):
    input_paths = table_path(tiny_data, "fact_customers"), table_path(
        tiny_data, "fact_usage_monthly"
    )
    retained_columns = (
        run_sparse_column_check(spark, *input_paths, str(tmp_path))
        .table.where("kept_for_churn")
        .collect()
    )
    union_df = spark.read.parquet(str(tmp_path / "stack"))
    assert (union_df.columns, union_df.count()) == (
        [row.column_name for row in retained_columns],
        retained_columns[0].row_count,
    )


def test_one_hot_writes_one_column_per_retained_level(spark, odd_data, tmp_path):
    levels_df = run_one_hot(
        spark, table_path(odd_data, "fact_customers"), str(tmp_path)
    ).table.drop("row_no", "value")
    assert (
        len(spark.read.parquet(str(tmp_path / "indicators")).columns)
        == 1 + levels_df.distinct().count()
    )


def test_one_hot_handles_high_cardinality_column(spark, tmp_path):
    customers = [{"row_no": i, "contract_type": f"type {i:04}"} for i in range(1_500)]
    data_dir = write_tables(tmp_path, fact_customers=customers)
    result = run_one_hot(spark, table_path(data_dir, "fact_customers"), str(tmp_path))
    assert result.report["indicators"] == {"rows": 1_500, "columns": 1_500}
    assert rows(result.table.groupBy("value").count()) == [
        (0, 1_499 * 1_499),
        (1, 1_499),
    ]
