"""Train and save the churn and segment models, then use them to batch-score new customer exports."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.boosting import DEEP, Boosting
from patronage.learning.kmeans import nearest_centre
from patronage.operators.scaling import (
    ScalerParams,
    fit_scaler_params,
    standardized_feature_vector,
)
from patronage.plans.churn.model import (
    PREDICTION,
    PROBABILITY,
    ChurnModel,
    split_customers,
)
from patronage.plans.churn.training_table import read_churn_records
from patronage.plans.customers import KEY, deduplicate_customers
from patronage.plans.job import JobResult, finalize_job, frees_staged_tables
from patronage.plans.segments.clusters import (
    CORE_MEASURES,
    REFINING_ITERATIONS,
    refine_named_segments,
)
from patronage.session import run_concurrently
from patronage.sources.exports import read_export_lines, read_headers, typed_rows
from patronage.sources.files import read_text, write_text
from patronage.sources.schemas import CHURN_FEATURES, CUSTOMERS
from patronage.sources.tables import read_table, table_path, write_csv
from patronage.sources.workspace import (
    materialize,
    new_scratch_path,
    create_small_table,
)

SCORED_COLUMNS = (
    {KEY: "bigint"} | CHURN_FEATURES | dict.fromkeys(CORE_MEASURES, "double")
)


@dataclass(frozen=True)
class SegmentModel:
    """Imputation and scaling parameters for the core measures, and each named segment's standardized centroid."""

    scales: dict[str, ScalerParams]
    codes: list[int]
    centres: list[list[float]]

    @classmethod
    def train(cls, records: DataFrame) -> "SegmentModel":
        """Fit k-means on each customer's first record, initialized from the manually assigned segments."""
        customers = materialize(
            deduplicate_customers(records, "segment_code", *CORE_MEASURES)
        )
        scaler_params = fit_scaler_params(
            customers, CORE_MEASURES, fill_with_median=True
        )
        features_df = customers.withColumn(
            "features", standardized_feature_vector(scaler_params)
        )
        codes, centroids = refine_named_segments(features_df, REFINING_ITERATIONS)
        return cls(scaler_params, codes, centroids.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model from the JSON file written by ``save``."""
        saved = json.loads(read_text(spark, path))
        return cls(
            {name: ScalerParams(*params) for name, params in saved["scales"].items()},
            saved["codes"],
            saved["centres"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    def assign(self, records: DataFrame) -> DataFrame:
        """Add the nearest centroid's code as ``cluster`` and its ``distance``. Both are null if there are no centroids."""
        if not self.codes:
            return records.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
        features_df = records.withColumn(
            "features", standardized_feature_vector(self.scales)
        )
        return features_df.withColumn(
            "nearest", nearest_centre(np.array(self.centres))
        ).select(
            *records.columns,
            F.get(F.lit(self.codes), "nearest.cluster").alias("cluster"),
            F.sqrt("nearest.squared_distance").alias("distance"),
        )


def run_model_training(
    spark: SparkSession, customers: str, output: str, size: Boosting = DEEP
) -> JobResult:
    """Train the churn and segment models and save them with their imputation values, category levels and scalers.

    The result table holds the segment centroids. Pass ``output`` to ``run_export_scoring`` as ``models``.
    """
    records = read_table(
        spark,
        customers,
        CUSTOMERS,
        required=["row_no", KEY, "segment_code", *CORE_MEASURES],
    )
    churn_model, segment_model = run_concurrently(
        spark,
        lambda: ChurnModel.train(
            split_customers(read_churn_records(spark, customers)), size
        ),
        lambda: SegmentModel.train(records),
    )
    churn_model.save(spark, f"{output}/churn")
    segment_model.save(spark, f"{output}/segments.json")
    centroids = create_small_table(
        spark,
        zip(segment_model.codes, segment_model.centres),
        "cluster int, centre array<double>",
    )
    return finalize_job(
        centroids,
        output,
        trees=churn_model.classifier.getNumTrees,
        segments=segment_model.codes,
    )


@frees_staged_tables
def run_export_scoring(
    spark: SparkSession, models: str, exports: str, output: str
) -> JobResult:
    """Predict churn and segment for every well-formed line in ``customers*.csv``, and write them as CSV to ``scores``.

    No training data is needed, only the saved models. Nulls are imputed with the values fitted during training, and
    rows with unseen categories are kept.
    """
    churn_model = ChurnModel.load(spark, f"{models}/churn")
    segment_model = SegmentModel.load(spark, f"{models}/segments.json")
    lines = read_export_lines(spark, exports, "customers")
    scored = churn_model.score(
        segment_model.assign(
            materialize(typed_rows(lines, read_headers(lines), SCORED_COLUMNS))
        )
    )
    columns = [
        "file_path",
        "line_no",
        KEY,
        PROBABILITY,
        PREDICTION,
        "cluster",
        "distance",
    ]
    scores = write_csv(scored.select(columns), f"{output}/scores")
    return finalize_job(scores.table, output, scores=scores.shape)


def export_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models with ``run_model_training`` and return a churn score and segment for each exported customer line."""
    models_path = new_scratch_path(spark, "models")
    run_model_training(spark, table_path(data_dir, "fact_customers"), models_path)
    return run_export_scoring(
        spark,
        models_path,
        table_path(data_dir, "export_lines"),
        new_scratch_path(spark, "scores"),
    ).table
