"""Resumable end-to-end pipeline from raw transactions and customer records to the insights store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.boosting import DEEP, Boosting
from patronage.plans.churn.model import run_churn_prediction
from patronage.plans.churn.training_table import read_churn_records
from patronage.plans.customers import KEY
from patronage.plans.insights.store import (
    CLUSTERS_SCHEMA,
    PREDICTIONS_SCHEMA,
    REVENUE_TOTALS_SCHEMA,
    write_insights,
)
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.revenue.billing import (
    DEDUP_KEYS,
    get_valid_transactions,
    revenue_by,
)
from patronage.plans.segments.segmentation import run_segmentation
from patronage.session import run_concurrently
from patronage.sources.files import FINISHED_MARKER, is_file, read_text, write_text
from patronage.sources.schemas import TRANSACTIONS
from patronage.sources.tables import (
    conform_to_schema,
    read_table,
    read_written_csv,
    table_path,
    write_table,
)
from patronage.sources.workspace import new_scratch_path

_EXPLAINED_PREDICTIONS_SCHEMA = PREDICTIONS_SCHEMA | {
    "churn_prediction": "int",
    "shap_explanation": "string",
}


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the input files, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def _run_unless_finished(
    spark: SparkSession,
    stage_dir: str,
    fingerprint: str,
    stage_fn: Callable[[str], object],
) -> bool:
    """Run a stage unless its completion marker matches the input fingerprint. Return True if it ran.

    The marker is cleared first and written last, so partial output is never treated as complete.
    """
    marker_path = f"{stage_dir}/{FINISHED_MARKER}"
    if is_file(spark, marker_path) and read_text(spark, marker_path) == fingerprint:
        return False
    write_text(spark, marker_path, "")
    stage_fn(stage_dir)
    write_text(spark, marker_path, fingerprint)
    return True


def _join_stage_outputs(spark: SparkSession, output: str) -> DataFrame:
    revenue = spark.read.parquet(f"{output}/revenue/totals").select(
        *REVENUE_TOTALS_SCHEMA
    )
    predictions = conform_to_schema(
        read_written_csv(spark, f"{output}/churn/predictions"),
        _EXPLAINED_PREDICTIONS_SCHEMA,
    )
    clusters = spark.read.parquet(f"{output}/segments/clustered").select(
        *CLUSTERS_SCHEMA
    )
    return revenue.join(predictions.select(*_EXPLAINED_PREDICTIONS_SCHEMA), KEY).join(
        clusters, KEY
    )


def run_end_to_end(
    spark: SparkSession,
    transactions: str,
    customers: str,
    output: str,
    size: Boosting = DEEP,
) -> JobResult:
    """Aggregate revenue, score churn, segment the scored customers, and join the results into ``store/insights``.

    Each stage writes to its own directory. A rerun repeats only the stages that did not finish or whose inputs changed.
    """
    transactions_df = read_table(spark, transactions, TRANSACTIONS, required=DEDUP_KEYS)
    read_churn_records(spark, customers)
    billing_fingerprint = _fingerprint(spark, transactions)
    customer_fingerprint = f"{_fingerprint(spark, customers)} {size}"
    stage_ran = {}

    def run_stage(
        name: str, fingerprint: str, stage_fn: Callable[[str], object]
    ) -> None:
        stage_ran[name] = _run_unless_finished(
            spark, f"{output}/{name}", fingerprint, stage_fn
        )

    def run_revenue_branch() -> None:
        totals = revenue_by(get_valid_transactions(transactions_df), KEY)
        run_stage(
            "revenue",
            billing_fingerprint,
            lambda stage_dir: write_table(totals, f"{stage_dir}/totals"),
        )

    def run_customer_branch() -> None:
        predictions_path = f"{output}/churn/predictions"
        run_stage(
            "churn",
            customer_fingerprint,
            lambda stage_dir: run_churn_prediction(spark, customers, stage_dir, size),
        )
        run_stage(
            "segments",
            customer_fingerprint,
            lambda stage_dir: run_segmentation(
                spark, customers, predictions_path, stage_dir
            ),
        )

    run_concurrently(spark, run_revenue_branch, run_customer_branch)
    combined_fingerprint = f"{billing_fingerprint} {customer_fingerprint}"
    run_stage(
        "store",
        combined_fingerprint,
        lambda stage_dir: write_insights(
            _join_stage_outputs(spark, output), f"{stage_dir}/insights"
        ),
    )
    return finalize_job(
        spark.read.parquet(f"{output}/store/insights"),
        output,
        stages={
            name: "ran" if stage_ran[name] else "reused" for name in sorted(stage_ran)
        },
    )


def insights_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_end_to_end`` and return each paying customer's revenue, churn prediction, explanation and cluster."""
    input_paths = table_path(data_dir, "fact_transactions"), table_path(
        data_dir, "fact_customers"
    )
    return run_end_to_end(
        spark, *input_paths, new_scratch_path(spark, "end-to-end")
    ).table
