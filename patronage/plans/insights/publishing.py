"""Publish customer reports based on model-predicted churn scores and clusters rather than staff estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.boosting import DECISION_THRESHOLD
from patronage.operators.columns import union_by_name
from patronage.operators.ordering import top_k
from patronage.plans.customers import KEY
from patronage.plans.insights.dashboard import run_dashboard_refresh
from patronage.plans.insights.end_to_end import run_end_to_end
from patronage.plans.insights.reports import (
    SPOTLIGHTS,
    TOP_CUSTOMERS,
    probability_histogram,
)
from patronage.plans.insights.store import INSIGHTS_SCHEMA, segment_name
from patronage.plans.job import JobResult, finalize_job
from patronage.session import concurrent_map
from patronage.sources.tables import read_table, table_path, write_table
from patronage.sources.workspace import new_scratch_path

MODEL_INSIGHTS_SCHEMA = INSIGHTS_SCHEMA | {"shap_explanation": "string"}


def build_model_cards_per_customer(spark: SparkSession, insights: str) -> DataFrame:
    """Build a summary card for each customer in the insights store written by ``run_end_to_end``."""
    insights_df = read_table(
        spark, insights, MODEL_INSIGHTS_SCHEMA, required=MODEL_INSIGHTS_SCHEMA
    )
    status = (
        F.when(F.col("churn_probability") > DECISION_THRESHOLD, "Churn")
        .otherwise("Active")
        .alias("status")
    )
    return insights_df.select(
        KEY,
        "revenue_usd",
        "churn_probability",
        status,
        "shap_explanation",
        "cluster",
        segment_name(),
    )


def look_up_predicted_customer_card(
    spark: SparkSession, insights: str, customer_id: int
) -> DataFrame:
    """Return one customer's card, or no rows for an unknown id. The filter is pushed down to the scan."""
    return build_model_cards_per_customer(spark, insights).filter(
        F.col(KEY) == customer_id
    )


def run_learned_reports(spark: SparkSession, insights: str, output: str) -> JobResult:
    """Publish ``cards``, ``probability_bins``, ``top_customers``, ``spotlights`` and the dashboard's ``panels``.

    All reports read the same store of model predictions for consistency, and no model is trained. The result is the
    union of the first four, with one row per ``report`` and ``item``. Ties are broken by the lowest customer id.
    """
    cards = build_model_cards_per_customer(spark, insights)

    def get_top_customers(report: str, metric: str, limit: int) -> DataFrame:
        return top_k(cards, [F.desc(metric), KEY], limit, "item").withColumn(
            "report", F.lit(report)
        )

    bins = probability_histogram(cards).withColumnRenamed("bin", "item")
    reports = {
        "cards": cards.select(
            F.lit("card").alias("report"), F.col(KEY).alias("item"), "*"
        ),
        "top_customers": get_top_customers(
            "top_customer", "revenue_usd", TOP_CUSTOMERS
        ),
        "spotlights": union_by_name(
            get_top_customers(report, metric, 1)
            for report, metric in SPOTLIGHTS.items()
        ),
        "probability_bins": bins.withColumn("report", F.lit("probability_bin")),
    }
    written = concurrent_map(
        spark, lambda name: write_table(reports[name], f"{output}/{name}"), reports
    )
    dashboard_report = run_dashboard_refresh(spark, insights, output).report
    row_counts = {name: report.rows for name, report in written.items()}
    return finalize_job(
        union_by_name(report.table for report in written.values()),
        output,
        rows=row_counts,
        **dashboard_report,
    )


def learned_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the cards, histogram, top five and spotlights from ``run_learned_reports``."""
    output = new_scratch_path(spark, "learned-reports")
    run_end_to_end(
        spark,
        table_path(data_dir, "fact_transactions"),
        table_path(data_dir, "fact_customers"),
        output,
    )
    return run_learned_reports(
        spark, f"{output}/store/insights", f"{output}/reports"
    ).table
