"""Streaming churn scoring of monthly usage records."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.boosting import DEEP, Boosting, classify, fit_classifier
from patronage.learning.layout import repartition_for_fit
from patronage.operators.cleaning import FillValues, fill_nulls, fit_medians
from patronage.plans.churn.model import PREDICTION, PROBABILITY
from patronage.plans.customers import KEY, LABEL, deduplicate_customers, is_labelled
from patronage.plans.job import JobResult, finalize_job
from patronage.sources.files import (
    FINISHED_MARKER,
    is_file,
    read_text,
    replacement,
    write_text,
)
from patronage.sources.schemas import CUSTOMERS, USAGE
from patronage.sources.tables import read_table, table_path
from patronage.sources.workspace import materialize, new_scratch_path
from patronage.streaming.runner import read_parquet_stream, run_stream

# Usage metrics present in both the customer and monthly usage tables.
USAGE_FEATURES = (
    "daily_active_users",
    "monthly_active_users",
    "feature_adoption_pct",
    "avg_session_minutes",
    "api_calls_monthly",
)


def _with_features(df: DataFrame, fill_values: FillValues) -> DataFrame:
    return fill_nulls(df, fill_values).withColumn("features", F.array(*fill_values))


@dataclass(frozen=True)
class UsageModel:
    """A churn classifier trained on usage features only, with the values used to impute missing features."""

    fills: FillValues
    classifier: GBTClassificationModel

    @classmethod
    def fit(cls, customers_df: DataFrame, size: Boosting = DEEP) -> "UsageModel":
        """Fit the imputation values and the classifier on the first record of each labelled customer."""
        train_df = materialize(
            deduplicate_customers(customers_df, LABEL, *USAGE_FEATURES).filter(
                is_labelled()
            )
        )
        fill_values = fit_medians(train_df, USAGE_FEATURES, default=0.0)
        return cls(
            fill_values,
            fit_classifier(
                repartition_for_fit(_with_features(train_df, fill_values), KEY),
                LABEL,
                len(fill_values),
                size,
            ),
        )

    def score(self, usage: DataFrame) -> DataFrame:
        """Return each usage row's identifiers with its churn probability and prediction."""
        scored_df = classify(
            self.classifier, _with_features(usage, self.fills), PROBABILITY, PREDICTION
        )
        return scored_df.select("row_no", KEY, "usage_month", PROBABILITY, PREDICTION)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The completion marker is written last so that a partially saved model is not loaded."""
        with replacement(spark, f"{path}/classifier") as target_path:
            self.classifier.save(target_path)
        write_text(spark, f"{path}/fills.json", json.dumps(self.fills))
        write_text(spark, f"{path}/{FINISHED_MARKER}", "")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UsageModel | None":
        """Load the model saved at ``path``, or return None if there is no complete model."""
        if not is_file(spark, f"{path}/{FINISHED_MARKER}"):
            return None
        fill_values = json.loads(read_text(spark, f"{path}/fills.json"))
        return cls(fill_values, GBTClassificationModel.load(f"{path}/classifier"))


def run_churn_scoring_stream(
    spark: SparkSession,
    usage: str,
    customers: str,
    output: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    size: Boosting = DEEP,
) -> JobResult:
    """Append a churn score for each incoming usage row to ``scores``, exactly once.

    The first run trains and saves the ``model``. Every run scores with the saved model, so all scores are comparable.
    """
    model_path = f"{output}/model"
    existing_model = UsageModel.load(spark, model_path)
    if existing_model is None:
        customers_df = read_table(
            spark,
            customers,
            CUSTOMERS,
            required=["row_no", KEY, LABEL, *USAGE_FEATURES],
        )
        UsageModel.fit(customers_df, size).save(spark, model_path)
    scores_df = (existing_model or UsageModel.load(spark, model_path)).score(
        read_parquet_stream(spark, usage, USAGE, files_per_batch)
    )
    run_stream(
        spark,
        scores_df.writeStream.format("parquet").option("path", f"{output}/scores"),
        output,
        every,
    )
    return finalize_job(
        spark.read.schema(scores_df.schema).parquet(f"{output}/scores"),
        output,
        trained=existing_model is None,
    )


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``run_churn_scoring_stream`` to completion and return a churn score for each monthly usage record."""
    input_paths = table_path(data_dir, "fact_usage_monthly"), table_path(
        data_dir, "fact_customers"
    )
    return run_churn_scoring_stream(
        spark, *input_paths, new_scratch_path(spark, "scoring-stream")
    ).table
