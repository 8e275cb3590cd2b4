"""Per-feature SHAP contributions to each customer's churn score.

The model is trained on the unscaled numeric source features, so that each contribution can be shown next to a value
that business users recognize.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.boosting import DEEP, Boosting, classify, fit_classifier
from patronage.learning.layout import repartition_for_fit, spread
from patronage.learning.shapley import Explainer, strongest
from patronage.operators.cleaning import fill_nulls, fit_medians
from patronage.operators.columns import restore_column_names, union_by_name
from patronage.plans.churn.balancing import NUMERIC_FEATURES
from patronage.plans.churn.model import PREDICTION, PROBABILITY, explanation_of
from patronage.plans.customers import KEY, LABEL, is_labelled, load_customers
from patronage.sources.workspace import materialize, create_small_table


def explain_customers(customers: DataFrame, params: Boosting = DEEP) -> DataFrame:
    """Fit on labelled customers and explain all customers: one row per customer and feature, with ``top_feature``."""
    customers = materialize(customers)
    imputed = fill_nulls(
        customers, fit_medians(customers, NUMERIC_FEATURES, default=0.0)
    )
    vectors = imputed.select(KEY, LABEL, F.array(*NUMERIC_FEATURES).alias("features"))
    classifier = fit_classifier(
        repartition_for_fit(vectors.filter(is_labelled()), KEY),
        LABEL,
        len(NUMERIC_FEATURES),
        params,
    )
    explainer = Explainer.of(customers.sparkSession, classifier)
    contributions = (
        classify(classifier, spread(vectors, KEY), PROBABILITY, PREDICTION)
        .withColumn("contributions", explainer.contributions())
        .withColumn("top_feature", strongest(F.col("contributions"), NUMERIC_FEATURES))
        .select(
            "*", F.posexplode_outer("contributions").alias("column_no", "contribution")
        )
        .withColumns(
            {
                "feature_value": F.get("features", "column_no"),
                "base_value": F.lit(explainer.base_value),
            }
        )
    )
    return restore_column_names(contributions, NUMERIC_FEATURES, "feature").drop(
        "features", "contributions"
    )


def rank_features(contributions: DataFrame) -> DataFrame:
    """Aggregate ``explain_customers`` output by feature into top-feature counts and mean absolute contribution."""
    is_top = F.col("feature") == F.col("top_feature")
    # A placeholder row with no customer keeps each feature in the result, even if the input is empty.
    placeholders = create_small_table(
        contributions.sparkSession, zip(NUMERIC_FEATURES), "feature string"
    )
    padded = union_by_name([contributions, placeholders])
    return padded.groupBy(
        "feature", explanation_of(F.col("feature")).alias("explanation")
    ).agg(
        F.count_if(is_top).alias("customer_count"),
        F.count_if(is_top & (F.col(PREDICTION) == 1)).alias("predicted_churners"),
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
    )


def churn_shap_values(
    spark: SparkSession, data_dir: str, params: Boosting = DEEP
) -> DataFrame:
    """Decompose each customer's churn score into exact SHAP values, in log-odds."""
    contributions = explain_customers(
        load_customers(spark, data_dir, LABEL, *NUMERIC_FEATURES), params
    )
    return contributions.select(
        KEY, "feature", "feature_value", "contribution", "base_value", PROBABILITY
    )


def top_churn_drivers(
    spark: SparkSession, data_dir: str, params: Boosting = DEEP
) -> DataFrame:
    """Return how often each feature is the top driver of a customer's score, and its mean absolute contribution."""
    return rank_features(
        explain_customers(
            load_customers(spark, data_dir, LABEL, *NUMERIC_FEATURES), params
        )
    )
