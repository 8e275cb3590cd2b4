"""Tests for the insights store, its downstream reports and the resumable end-to-end pipeline."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from patronage.operators.columns import MissingColumnsError
from patronage.plans.customers import KEY
from patronage.plans.insights import spreadsheets, sql
from patronage.plans.insights.briefings import (
    NO_MODEL_MESSAGE,
    executive_summaries,
    insight_prompts,
    run_executive_summaries,
)
from patronage.plans.insights.dashboard import run_dashboard_refresh
from patronage.plans.insights.end_to_end import run_end_to_end
from patronage.plans.insights.publishing import (
    MODEL_INSIGHTS_SCHEMA,
    look_up_predicted_customer_card,
    run_learned_reports,
)
from patronage.plans.insights.reports import (
    customer_cards,
    top_customers_by_revenue,
    look_up_card,
    spotlights,
)
from patronage.plans.insights.spreadsheets import MAIN_DATASETS, spreadsheet_export_job
from patronage.plans.insights.store import INSIGHTS_SCHEMA, run_customer_insights
from patronage.plans.revenue import sql as revenue_sql
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.language_model import (
    NAME_SETTING,
    URL_SETTING,
    RefusedRequestError,
)
from patronage.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    brute_force_auc,
    read_first_customer_records,
    get_physical_plan,
    read_csv_folder,
    rows,
    run_sql,
    settings,
    write_rows,
)


def write_insights(path, *customers: tuple) -> str:
    return write_rows(
        path,
        INSIGHTS_SCHEMA,
        [dict(zip(INSIGHTS_SCHEMA, customer)) for customer in customers],
    )


def test_duplicate_join_keys_fan_out_like_plain_join(spark, tmp_path):
    inputs = {
        tmp_path / "revenue.csv": "Customer_Id,Revenue_USD\n0,10\n1,5\n2,7\n,9\n",
        tmp_path
        / "churn.csv": "Customer_Id,Churn_Prediction,Churn_Probability\n0,1,0.75\n0,0,0.25\n1,,\n,1,1\n",
        tmp_path / "clusters.csv": "CustomerID,Cluster\n0,3\n0,3\n0,1\n1,\n2,0\n,0\n",
    }
    for path, content in inputs.items():
        path.write_text(content)
    revenue_path, predictions_path, clusters_path = map(str, inputs)
    result = run_customer_insights(
        spark, revenue_path, predictions_path, clusters_path, str(tmp_path)
    )
    assert rows(result.table) == [
        (0, 6, 60.0, 0.5, 0, 3),
        (1, 1, 5.0, None, None, None),
    ]
    with pytest.raises(MissingColumnsError, match="cluster"):
        run_customer_insights(
            spark, revenue_path, predictions_path, revenue_path, str(tmp_path)
        )


def test_customer_cards_format_metrics_as_text(spark, any_data):
    cards_df = customer_cards(spark, any_data)
    expected = run_sql(sql.CUSTOMER_CARD_FIGURES, any_data)
    assert_same_rows(cards_df.select(*expected.column_names), expected)
    for card in cards_df.collect():
        assert card.revenue_text in {
            f"{card.revenue_usd + epsilon:.2f}" for epsilon in (-1e-7, 1e-7)
        }
        assert card.probability_text == (
            None if card.churn_probability is None else f"{card.churn_probability:.4f}"
        )


def test_card_lookup_uses_predicate_pushdown(spark, tmp_path):
    insights_df = spark.read.parquet(
        write_insights(
            tmp_path / "store", (0, 1234.5, 0.25, 0, 3), (1, 1.0, None, None, 9)
        )
    )
    (card,) = rows(look_up_card(insights_df, 0))
    assert card == (
        0,
        1234.5,
        0.25,
        "Active",
        "Growth Potential (Upsell)",
        "1234.50",
        "0.2500",
    )
    assert look_up_card(insights_df, 404).isEmpty()
    assert "EqualTo(customer_id,0)" in get_physical_plan(look_up_card(insights_df, 0))


def test_revenue_ties_are_broken_by_lowest_customer_id(spark, tmp_path):
    insights_df = spark.read.parquet(
        write_insights(tmp_path / "store", (9, 5.0), (2, 5.0), (1, 4.0))
    )
    assert [
        row.customer_id for row in top_customers_by_revenue(insights_df).collect()
    ] == [2, 9, 1]
    assert rows(spotlights(insights_df)) == [("highest_revenue", 2, 5.0, None)]


def test_dashboard_refresh_overwrites_all_panels(spark, tmp_path):
    run_dashboard_refresh(
        spark, write_insights(tmp_path / "before", (1, 100.0, 0.1, 0, 0)), str(tmp_path)
    )
    result = run_dashboard_refresh(
        spark, write_insights(tmp_path / "after", (1, 30.0, 0.9, 1, 2)), str(tmp_path)
    )
    assert {path.name for path in (tmp_path / "panels").iterdir()} == {
        "_replaced",
        *result.report["panel_rows"],
    }
    assert rows(spark.read.parquet(f"{tmp_path}/panels/segment_revenue")) == [
        ("Price-Sensitive Customers", 30.0)
    ]
    assert spark.read.parquet(f"{tmp_path}/panels/revenue_share").isEmpty()


def test_prompts_include_customer_metrics(spark, odd_data):
    joined_df = customer_cards(spark, odd_data).join(
        insight_prompts(spark, odd_data), "customer_id", "full"
    )
    for row in joined_df.collect():
        expected_fragments = (
            f"customer {row.customer_id},",
            row.revenue_text,
            row.probability_text or "unknown",
            row.status,
        )
        assert all(
            fragment in row.prompt for fragment in (*expected_fragments, row.segment)
        )


def test_regenerates_only_failed_or_stale_summaries(spark, tmp_path):
    # This function and the lambda below are stubs for a hosted model.
    def flaky_model(prompt: str) -> str:
        if "customer 2," in prompt:
            raise TimeoutError("no answer")
        return "first"

    initial_path = write_insights(
        tmp_path / "before", (1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0)
    )
    first_run = run_executive_summaries(
        spark, initial_path, str(tmp_path), flaky_model, retry_seconds=[0]
    )
    assert first_run.report == {"summaries": 3, "failed": 1}

    updated_path = write_insights(tmp_path / "after", (1, 10.0), (2, 20.0), (3, 99.0))
    second_run = run_executive_summaries(
        spark, updated_path, str(tmp_path), lambda prompt: "second"
    )
    assert rows(second_run.table.select("customer_id", "summary")) == [
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]


def test_executors_call_model_from_session_config(spark, odd_data, tmp_path):
    # Stub the model endpoint with a file containing a canned response.
    response_path = tmp_path / "answer.json"
    response_path.write_text('{"choices": [{"message": {"content": "- Call them."}}]}')
    with settings(
        spark, {URL_SETTING: response_path.as_uri(), NAME_SETTING: "adviser"}
    ):
        summaries_df = executive_summaries(spark, odd_data)
    assert rows(summaries_df.select("summary", "error").distinct()) == [
        ("- Call them.", None)
    ]


def test_summaries_require_configured_model(spark, tmp_path):
    with pytest.raises(ValueError, match=NO_MODEL_MESSAGE):
        run_executive_summaries(
            spark, write_insights(tmp_path / "store", (1, 10.0)), str(tmp_path)
        )


def test_bad_response_fails_one_row_and_committed_summaries_survive_abort(
    spark, tmp_path
):
    # Stub for a hosted model.
    def failing_model(prompt: str) -> str | None:
        if "customer 5," in prompt:
            raise RefusedRequestError("the key was withdrawn")
        return {"1": "first", "3": None, "4": "first"}[prompt.split(",")[0][-1]]

    store_path = write_insights(
        tmp_path / "store", *((customer_id, 10.0) for customer_id in range(1, 6))
    )
    with pytest.raises(PySparkException, match="the key was withdrawn"):
        run_executive_summaries(
            spark,
            store_path,
            str(tmp_path),
            failing_model,
            tasks=1,
            prompts_per_commit=2,
        )
    committed_df = (
        KeyedTable.open(spark, f"{tmp_path}/summaries")
        .read()
        .select("customer_id", "error")
    )
    assert rows(committed_df) == [
        (1, None),
        (2, "KeyError('2')"),
        (3, "the answer was None"),
        (4, None),
    ]
    resumed_df = run_executive_summaries(
        spark, store_path, str(tmp_path), lambda prompt: "second"
    ).table
    assert [row[2] for row in rows(resumed_df)] == [
        "first",
        "second",
        "second",
        "first",
        "second",
    ]


def test_learned_reports_use_single_store_and_overwrite_previous_output(
    spark, tmp_path
):
    customers = [
        (i, 100.0 * min(i, 6), i / 8, int(i > 4), i, f"reason {i}") for i in range(9)
    ]
    store_path = write_rows(
        tmp_path / "store",
        MODEL_INSIGHTS_SCHEMA,
        [dict(zip(MODEL_INSIGHTS_SCHEMA, row)) for row in customers],
    )
    published = {
        row[:2]: row[2:]
        for row in rows(run_learned_reports(spark, store_path, str(tmp_path)).table)
    }
    assert len(published) == 9 + 5 + 2 + 20
    assert published["card", 1] == (
        1,
        100.0,
        0.125,
        "Active",
        "reason 1",
        1,
        "At-Risk Customers",
        None,
        None,
        None,
    )
    assert [published["card", customer_id][3] for customer_id in (4, 5)] == [
        "Active",
        "Churn",
    ]
    ranking_keys = [
        *(("top_customer", rank) for rank in range(1, 6)),
        ("highest_revenue", 1),
        ("most_at_risk", 1),
    ]
    assert list(map(published.get, ranking_keys)) == [
        published["card", customer_id] for customer_id in (6, 7, 8, 5, 4, 6, 8)
    ]
    assert [published["probability_bin", bin_index][-3:] for bin_index in (1, 19)] == [
        (0.05, 0.1, 0),
        (0.95, 1.0, 1),
    ]
    assert ("Churned Customers", 2_300.0) in rows(
        spark.read.parquet(f"{tmp_path}/panels/churn_vs_retained")
    )
    assert rows(look_up_predicted_customer_card(spark, store_path, 1)) == [
        published["card", 1][:7]
    ]
    assert look_up_predicted_customer_card(spark, store_path, 404).isEmpty()

    empty_store_path = write_rows(tmp_path / "nobody", MODEL_INSIGHTS_SCHEMA, [])
    assert run_learned_reports(spark, empty_store_path, str(tmp_path)).table.isEmpty()


def test_spreadsheet_export_writes_single_bom_and_preserves_precision(
    spark, small_data
):
    result_df = spreadsheet_export_job(spark, small_data)
    output_dir = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[1]
    cells = result_df.toArrow().to_pandas()
    assert len({path.parent for path in output_dir.glob("*/*.csv")}) == 12
    assert all(
        re.match(b"\xef\xbb\xbf[a-z_]+,", path.read_bytes())
        for path in output_dir.glob("*/*.csv")
    )
    for dataset, key in MAIN_DATASETS.items():
        dataset_cells = cells[cells.dataset == dataset].itertuples()
        assert {
            (cell.row_key, cell.column_name): cell.text_value or cell.number_value
            for cell in dataset_cells
        } == {
            (record[key], name): value if name == "shap_explanation" else float(value)
            for record in read_csv_folder(output_dir / dataset)
            for name, value in record.items()
            if name != key
        }

    numeric_values = cells.set_index(
        ["dataset", "column_name", "row_key"], verify_integrity=True
    ).number_value.sort_index()
    expected_totals = run_sql(
        revenue_sql.CUSTOMER_TOTAL_REVENUE, small_data
    ).to_pandas()
    exported_totals = numeric_values["customer_revenue", "revenue_usd"]
    assert dict(exported_totals) == pytest.approx(
        dict(zip(expected_totals.customer_id.map(str), expected_totals.revenue_usd)),
        abs=1e-6,
    )
    labelled = read_first_customer_records(small_data, "churn IN (0, 1)").to_pandas()
    probabilities = numeric_values["churn_predictions", "churn_probability"]
    assert (
        brute_force_auc(labelled.churn, probabilities[labelled.customer_id.map(str)])
        > 0.9
    )


def test_unpivots_numeric_cells_without_casting_to_string(spark):
    schema = "customer_id bigint, score double, shap_explanation string"
    cells_df = spreadsheets._cells(
        "scores",
        spark.createDataFrame([(7, 1 / 3, "12"), (8, None, None)], schema),
        KEY,
    )
    assert rows(cells_df.drop("dataset")) == [
        ("7", "score", 1 / 3, None),
        ("7", "shap_explanation", None, "12"),
        ("8", "score", None, None),
        ("8", "shap_explanation", None, None),
    ]
    assert not re.search(r"cast\(score#\d+ as string\)", get_physical_plan(cells_df))


def test_end_to_end_validates_both_inputs_before_writing(spark, tiny_data, tmp_path):
    transactions_path = table_path(tiny_data, "fact_transactions")
    with pytest.raises(MissingColumnsError, match="churn"):
        run_end_to_end(
            spark,
            transactions_path,
            table_path(tiny_data, "fact_usage_monthly"),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
