"""Churn signals that need no trained model: engagement, activity and rule-based baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.engagement import (
    ADOPTION,
    USERS,
    adoption_level,
    build_engagement_features,
    is_support_ticket,
    low_usage_flag,
)
from patronage.functions.labels import flag
from patronage.operators.cleaning import UNKNOWN
from patronage.operators.columns import union_by_name
from patronage.operators.keys import drop_rows_with_nulls, first_per_key
from patronage.operators.metrics import area_under_roc, classification_scores
from patronage.plans.customers import (
    KEY,
    LABEL,
    load_customers,
    load_labelled_customers,
)
from patronage.sources.tables import load
from patronage.sources.workspace import create_small_table

# Columns in which a low value signals churn.
WARNING_SCORES = ("renewal_probability", ADOPTION, "lifetime_revenue_usd")


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement features and the rule-based churn label for each monthly usage record."""
    usage = load(spark, data_dir, "fact_usage_monthly")
    features = build_engagement_features(
        usage.columns, peak_users=usage.agg(F.max(USERS)).scalar()
    )
    features["rule_churn_label"] = low_usage_flag()
    return usage.select(
        "row_no", KEY, *(feature.alias(name) for name, feature in features.items())
    )


def _aggregate_event_activity(events: DataFrame) -> DataFrame:
    customer_events = drop_rows_with_nulls(events, [KEY]).withColumn(
        "ticket", is_support_ticket()
    )
    return (
        customer_events.select("event_id", KEY, "event_time", "ticket")
        .distinct()
        .groupBy(KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("ticket").alias("ticket_events"),
            F.count_distinct(F.col("event_time").cast("date")).alias("active_days"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def _aggregate_usage_activity(usage: DataFrame) -> DataFrame:
    deduplicated = first_per_key(usage, [KEY, "usage_month"], "row_no")
    means = [F.avg(name).alias(f"mean_{name}") for name in (USERS, ADOPTION)]
    return deduplicated.groupBy(KEY).agg(F.count("*").alias("usage_months"), *means)


def customer_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's churn label to its event, support ticket and product usage aggregates.

    Events and usage are each aggregated to one row per customer first, to avoid join fan-out.
    """
    return (
        load_customers(spark, data_dir, LABEL)
        .join(
            _aggregate_event_activity(load(spark, data_dir, "fact_engagement_events")),
            KEY,
            "left",
        )
        .join(
            _aggregate_usage_activity(load(spark, data_dir, "fact_usage_monthly")),
            KEY,
            "left",
        )
        .fillna(0, ["event_count", "ticket_events", "active_days", "usage_months"])
    )


def churn_rate_by_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate by adoption level and low-usage flag."""
    level = F.coalesce(adoption_level(), F.lit(UNKNOWN))
    return (
        load_labelled_customers(spark, data_dir, USERS, ADOPTION)
        .groupBy(level.alias("adoption_level"), low_usage_flag().alias("low_usage"))
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(LABEL).alias("churned_count"),
            F.avg(LABEL).alias("churn_rate"),
        )
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three rule-based churn predictors: the staff-assigned risk flag and renewal estimate, and low usage."""
    predictors = {
        "risk_flag": flag(F.col("renewal_risk_flag") == 1),
        "renewal_probability": flag(F.col("renewal_probability") < 0.5),
        "usage_rule": low_usage_flag(),
    }
    examples = load_labelled_customers(
        spark, data_dir, "renewal_risk_flag", "renewal_probability", USERS, ADOPTION
    )
    predictions = examples.withColumns(predictors).unpivot(
        LABEL, list(predictors), "predictor", "prediction"
    )
    # A placeholder row with a null label keeps each predictor in the result, even if there are no examples.
    placeholders = create_small_table(spark, zip(predictors), "predictor string")
    return classification_scores(
        union_by_name([predictions, placeholders]), LABEL, "prediction", ["predictor"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each ``WARNING_SCORES`` column, negated and used as a churn score."""
    examples = load_labelled_customers(spark, data_dir, *WARNING_SCORES)
    scores = examples.unpivot(
        LABEL, list(WARNING_SCORES), "score_column", "value"
    ).withColumn("risk", -F.col("value"))
    auc_by_column = area_under_roc(scores, LABEL, "risk", by="score_column")
    score_names = create_small_table(spark, zip(WARNING_SCORES), "score_column string")
    return score_names.join(auc_by_column, "score_column", "left").fillna(
        0, ["positives", "negatives"]
    )
