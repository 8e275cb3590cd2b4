"""Churn class balancing by synthetic oversampling, and the nearest-neighbour search it uses."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.neighbours import nearest_neighbours
from patronage.learning.oversampling import NEIGHBOURS, ClassCounts, balance_classes
from patronage.operators.columns import existing_columns
from patronage.operators.scaling import with_standardized_features
from patronage.plans.churn.training_table import read_churn_records
from patronage.plans.customers import KEY, LABEL, deduplicate_customers, is_labelled
from patronage.plans.job import JobResult, finalize_job, find_stale_outputs
from patronage.session import run_concurrently
from patronage.sources.schemas import CHURN_FEATURES
from patronage.sources.tables import table_path, write_table
from patronage.sources.workspace import materialize, new_scratch_path

NUMERIC_FEATURES = [
    name for name, data_type in CHURN_FEATURES.items() if data_type == "double"
]

# The approximate search crosses a region boundary only if the boundary is within this fraction of the search radius.
APPROXIMATE_RADIUS_SHARE = 0.4


def _standardize_examples(records: DataFrame) -> tuple[DataFrame, ClassCounts]:
    feature_columns = existing_columns(records, NUMERIC_FEATURES)
    examples = materialize(
        deduplicate_customers(records, LABEL, *feature_columns).filter(is_labelled())
    )
    scaled, counts = run_concurrently(
        records.sparkSession,
        lambda: with_standardized_features(examples, feature_columns),
        lambda: ClassCounts.of(examples, LABEL),
    )
    return scaled, counts


def run_churn_balancing(spark: SparkSession, customers: str, output: str) -> JobResult:
    """If the churn classes are imbalanced, oversample the minority to equal size and write the result to ``balanced``.

    Synthetic customer ids start after the maximum existing id; existing ids never change.
    """
    records = read_churn_records(spark, customers)
    (examples, before), max_id = run_concurrently(
        spark,
        lambda: _standardize_examples(records),
        lambda: records.agg(F.max(KEY)).first()[0],
    )
    balanced = balance_classes(
        examples, KEY, LABEL, before, first_new_id=(max_id or 0) + 1
    )
    after = before
    if before.shortfall():
        balanced = write_table(balanced, f"{output}/balanced").table
        after = ClassCounts.of(balanced, LABEL)
    stale_outputs = find_stale_outputs(
        spark, output, [] if before.shortfall() else ["balanced"]
    )
    counts = {
        "before": asdict(before),
        "after": asdict(after),
        "rows_added": before.shortfall(),
    }
    return finalize_job(balanced, output, **counts, stale_outputs=stale_outputs)


def churn_balancing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_churn_balancing`` and return the labelled customers plus any synthetic ones."""
    return run_churn_balancing(
        spark,
        table_path(data_dir, "fact_customers"),
        new_scratch_path(spark, "balancing"),
    ).table


def minority_neighbours(
    spark: SparkSession, data_dir: str, radius_fraction: float = 1.0
) -> DataFrame:
    """Find each minority-class customer's exact five nearest same-class neighbours on standardized churn features."""
    examples, counts = _standardize_examples(
        read_churn_records(spark, table_path(data_dir, "fact_customers"))
    )
    return (
        nearest_neighbours(
            examples.filter(F.col(LABEL) == counts.minority),
            KEY,
            NEIGHBOURS,
            radius_fraction,
        )
        .select(KEY, F.posexplode("neighbours").alias("place", "neighbour"))
        .selectExpr(
            KEY,
            "place + 1 AS neighbour_rank",
            "neighbour.id AS neighbour_id",
            "neighbour.distance",
        )
    )


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``minority_neighbours`` with a narrower search. The reported distances are still exact."""
    return minority_neighbours(spark, data_dir, APPROXIMATE_RADIUS_SHARE)
