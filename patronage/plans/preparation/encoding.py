"""Encode categorical customer columns and scale usage measures for use as model features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.encoding import (
    fit_indicators,
    one_hot_encode_long,
    position_encode,
    with_indicators,
)
from patronage.operators.scaling import (
    fit_scaler_params,
    load_scaler_params,
    save_scaler_params,
    standardize,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.segments.clustering_table import NOMINAL_COLUMNS
from patronage.sources.schemas import CUSTOMERS, USAGE_MEASURES
from patronage.sources.tables import load, read_table, table_path, write_table
from patronage.sources.workspace import new_scratch_path

FIRST_NEW_MONTH = date(2025, 1, 1)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode company names, contract types and legal entity types by their index in sorted order."""
    columns = ["company_name", "contract_type", "legal_entity_type"]
    encoded = position_encode(
        load(spark, data_dir, "fact_customers").select("row_no", *columns), columns
    )
    return encoded.withColumnsRenamed({name: f"{name}_code" for name in columns})


def run_one_hot(spark: SparkSession, customers: str, output: str) -> JobResult:
    """One-hot encode the nominal customer columns, dropping each one's first level, and write ``indicators``.

    The result holds the same values in long format, so its schema does not depend on the data.
    """
    columns = ["row_no", *NOMINAL_COLUMNS]
    records = read_table(spark, customers, CUSTOMERS, required=columns).select(columns)
    indicators = fit_indicators(records, NOMINAL_COLUMNS)
    write_result = write_table(
        with_indicators(records, indicators).drop(*NOMINAL_COLUMNS),
        f"{output}/indicators",
    )
    return finalize_job(
        one_hot_encode_long(records, NOMINAL_COLUMNS, "row_no"),
        output,
        indicators=write_result.shape,
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 0/1 indicators from ``run_one_hot``, with one row per customer record, column and level."""
    return run_one_hot(
        spark,
        table_path(data_dir, "fact_customers"),
        new_scratch_path(spark, "one-hot"),
    ).table


def fit_usage_scaler(usage: DataFrame, path: str) -> None:
    """Fit each usage measure's median, mean and standard deviation, and save them to a single small file."""
    save_scaler_params(
        usage.sparkSession,
        fit_scaler_params(usage, list(USAGE_MEASURES), fill_with_median=True),
        path,
    )


def scale_usage(usage: DataFrame, path: str) -> DataFrame:
    """Impute and standardize usage rows with saved scaler parameters. The training data is not needed."""
    return standardize(usage, load_scaler_params(usage.sparkSession, path))


def standardize_new_rows(
    spark: SparkSession, data_dir: str, first_new_month: date = FIRST_NEW_MONTH
) -> DataFrame:
    """Impute and standardize usage from ``first_new_month`` onward, using a scaler fitted only on earlier months."""
    usage = load(spark, data_dir, "fact_usage_monthly")
    is_new = F.col("usage_month") >= first_new_month
    scaler_path = f"{new_scratch_path(spark, 'usage-scales')}/scales.json"
    fit_usage_scaler(usage.filter(~is_new), scaler_path)
    return scale_usage(usage.filter(is_new), scaler_path).select(
        "row_no", *USAGE_MEASURES
    )
