"""Export job outputs for spreadsheet users as CSV with a byte-order mark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.columns import (
    restore_column_names,
    unpivot_columns,
    union_by_name,
)
from patronage.plans.churn.model import PREDICTION, PROBABILITY, run_churn_prediction
from patronage.plans.customers import KEY
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.forecasts import run_revenue_forecast
from patronage.plans.revenue.rollups import run_revenue_rollup
from patronage.plans.segments.clustering_table import (
    population_paths,
    run_segment_cleaning,
    run_segment_features,
)
from patronage.plans.segments.segmentation import run_segmentation
from patronage.session import concurrent_map
from patronage.sources.files import escape_glob, list_matching_paths
from patronage.sources.tables import read_written_csv, table_path, write_csv
from patronage.sources.workspace import new_scratch_path

# Datasets that are read back after the export, mapped to their key columns.
MAIN_DATASETS = {
    "customer_revenue": KEY,
    "revenue_forecast": "fiscal_quarter",
    "churn_predictions": KEY,
    "clustered_features": KEY,
}
_EXPLANATION = "shap_explanation"


def run_spreadsheet_export(
    spark: SparkSession,
    rollup: str,
    forecast: str,
    churn: str,
    segment_cleaning: str,
    segment_features: str,
    segmentation: str,
    output: str,
) -> JobResult:
    """Export the output tables of six upstream jobs as CSV that spreadsheets recognize as UTF-8.

    No models are trained and no values are rounded. The result contains the exported customer revenue, forecast, churn
    predictions and clustered features, read back and unpivoted to one row per cell.
    """

    def read_csv(path: str) -> DataFrame:
        return read_written_csv(spark, path)

    def read_parquet(path: str) -> DataFrame:
        return spark.read.parquet(escape_glob(path))

    quarter_summaries = [
        path.rpartition("/")[2]
        for path in list_matching_paths(spark, rollup, "*quarter*")
    ]
    datasets = {
        "customer_revenue": read_csv(f"{rollup}/customer"),
        "revenue_forecast": read_csv(f"{forecast}/forecast"),
        "churn_predictions": read_csv(f"{churn}/predictions").select(
            KEY, PREDICTION, PROBABILITY, _EXPLANATION
        ),
        "clustered_features": read_parquet(f"{segmentation}/clustered").drop(
            "distance"
        ),
        "cleaned_transactions": read_parquet(f"{rollup}/cleaned_transactions"),
        **{
            f"{level}_revenue": read_csv(f"{rollup}/{level}")
            for level in quarter_summaries
        },
        "cleaned_features": read_parquet(f"{segment_cleaning}/cleaned"),
        **{
            f"{step}_features": read_parquet(f"{segment_features}/{step}")
            for step in ("engineered", "encoded", "scaled")
        },
    }
    write_results = concurrent_map(
        spark,
        lambda name: write_csv(
            datasets[name], f"{output}/{name}", byte_order_mark=True
        ),
        datasets,
    )
    cells = union_by_name(
        _cells(name, write_results[name].table, key)
        for name, key in MAIN_DATASETS.items()
    )
    return finalize_job(
        cells,
        output,
        datasets={name: result.shape for name, result in write_results.items()},
    )


def _cells(dataset_name: str, df: DataFrame, key: str) -> DataFrame:
    columns = [name for name in df.columns if name != key]
    # Keep the only string column out of the unpivoted values to avoid casting every number to string and back.
    explanation = (
        F.col(_EXPLANATION) if _EXPLANATION in columns else F.lit(None).cast("string")
    )
    records = df.withColumns(
        {
            key: F.col(key).cast("string"),
            "_text": explanation,
            _EXPLANATION: F.lit(None),
        }
    )
    return restore_column_names(
        unpivot_columns(records, columns, "double", keep=[key, "_text"]), columns
    ).select(
        F.lit(dataset_name).alias("dataset"),
        F.col(key).alias("row_key"),
        "column_name",
        F.col("value").alias("number_value"),
        F.when(F.col("column_name") == _EXPLANATION, F.col("_text")).alias(
            "text_value"
        ),
    )


def spreadsheet_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue, churn and segment jobs, and return the exported cells from ``run_spreadsheet_export``."""
    transactions = table_path(data_dir, "fact_transactions")
    population = population_paths(data_dir)
    jobs = {
        "rollup": partial(run_revenue_rollup, spark, transactions),
        "forecast": partial(run_revenue_forecast, spark, transactions),
        "churn": partial(
            run_churn_prediction, spark, table_path(data_dir, "fact_customers")
        ),
        "segment_cleaning": partial(run_segment_cleaning, spark, *population),
        "segment_features": partial(run_segment_features, spark, *population),
        "segmentation": partial(run_segmentation, spark, *population),
    }
    output_dirs = {name: new_scratch_path(spark, name) for name in jobs}
    concurrent_map(spark, lambda name: jobs[name](output_dirs[name]), jobs)
    return run_spreadsheet_export(
        spark, **output_dirs, output=new_scratch_path(spark, "spreadsheets")
    ).table
