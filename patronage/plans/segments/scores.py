"""Ratios and composite scores for customer engagement, revenue, risk and support dependency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import or_zero, row_sum
from patronage.functions.periods import DAYS_PER_MONTH
from patronage.operators.cleaning import fill_nulls
from patronage.operators.columns import existing_columns
from patronage.operators.encoding import ordinal_encode
from patronage.plans.customers import KEY, load_customers

# Levels of each ordinal column, in ascending order.
ORDINAL_SCALES = {
    "account_tier": ("Bronze", "Silver", "Gold", "Platinum"),
    "price_sensitivity": ("Low", "Medium", "High"),
    "health_score": ("Low", "Medium", "High"),
}

# Ratio definitions as (factor, numerator, denominator), followed by the terms of the additive scores.
RATIOS = {
    "engagement_ratio": (1, "daily_active_users", "monthly_active_users"),
    "sessions_per_month": (
        DAYS_PER_MONTH,
        "sessions_per_user_day",
        "monthly_active_users",
    ),
    "revenue_per_user": (1, "lifetime_revenue_usd", "monthly_active_users"),
    "ticket_rate": (1, "support_tickets", "monthly_active_users"),
    "addon_revenue_ratio": (1, "add_on_revenue_usd", "lifetime_revenue_usd"),
}
ENGAGEMENT_WEIGHTS = {
    "engagement_ratio": 0.4,
    "sessions_per_month": 0.3,
    "feature_adoption_pct": 0.3,
}
REVENUE_TERMS = ("revenue_per_user", "addon_revenue_ratio")
NULL_TOLERANT_SUMS = {
    "churn_risk": ("renewal_risk_score", "price_sensitivity"),
    "support_dependency": ("ticket_rate", "csat_score", "nps_score"),
}

_NUMERIC_INPUTS = (
    *dict.fromkeys(name for _, *operands in RATIOS.values() for name in operands),
    "feature_adoption_pct",
    "renewal_probability",
    "renewal_risk_flag",
    "csat_score",
    "nps_score",
)
SCORE_INPUTS = ("price_sensitivity", *_NUMERIC_INPUTS)


def with_scores(customers: DataFrame) -> DataFrame:
    """Add every ratio and score computable from the available numeric columns. Division by zero yields null.

    The engagement score and the null-tolerant sums skip missing columns; the others require all their input columns.
    """
    df = customers.withColumns(
        {
            name: F.try_divide(factor * F.col(numerator), denominator)
            for name, (factor, numerator, denominator) in RATIOS.items()
            if {numerator, denominator}.issubset(customers.columns)
        }
    )
    scores = {}
    if terms := existing_columns(df, ENGAGEMENT_WEIGHTS):
        scores["engagement_score"] = row_sum(
            *(ENGAGEMENT_WEIGHTS[name] * F.col(name) for name in terms)
        )
    if set(REVENUE_TERMS).issubset(df.columns):
        scores["revenue_level"] = row_sum(*map(or_zero, REVENUE_TERMS))
    if {"renewal_probability", "renewal_risk_flag"}.issubset(df.columns):
        scores["renewal_risk_score"] = (
            1 - F.col("renewal_probability") + F.col("renewal_risk_flag")
        )
    df = df.withColumns(scores)
    available_terms = {
        name: existing_columns(df, columns)
        for name, columns in NULL_TOLERANT_SUMS.items()
    }
    return df.withColumns(
        {
            name: row_sum(*map(or_zero, terms))
            for name, terms in available_terms.items()
            if terms
        }
    )


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage ratios and engagement, revenue, risk and support scores per customer, treating null inputs as 0."""
    customers = load_customers(spark, data_dir, *SCORE_INPUTS)
    encoded = ordinal_encode(
        fill_nulls(customers, dict.fromkeys(_NUMERIC_INPUTS, 0.0)), ORDINAL_SCALES
    )
    return with_scores(encoded).drop(
        *(name for name in customers.columns if name != KEY)
    )
