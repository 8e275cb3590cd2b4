"""DuckDB reference SQL for the churn queries that need no model."""

from patronage.plans.churn.signals import WARNING_SCORES
from patronage.plans.sql import (
    CAPPED,
    CUSTOMERS_CTE,
    LABELLED_CUSTOMERS_CTES,
    IS_TICKET,
    LOW_USAGE,
    STANDARDIZED,
    SKEW_CORRECTED,
    expand_template,
    partition_by_feature,
    title_cased,
)
from patronage.sources.schemas import CHURN_FEATURES

_NUMERIC_COLUMNS = [
    name for name, data_type in CHURN_FEATURES.items() if data_type == "double"
]
_TEXT_COLUMNS = [
    name for name, data_type in CHURN_FEATURES.items() if data_type == "string"
]

_ADOPTION_LEVEL = """CASE WHEN feature_adoption_pct <= 0 THEN NULL WHEN feature_adoption_pct <= 25 THEN 'Low'
                 WHEN feature_adoption_pct <= 50 THEN 'Medium' WHEN feature_adoption_pct <= 75 THEN 'High'
                 WHEN feature_adoption_pct <= 100 THEN 'Very High' END"""

_SIGNALS = f"""
    daily_active_users / nullif(max(daily_active_users) OVER (), 0) AS activity_ratio,
    {_ADOPTION_LEVEL} AS feature_adoption_level,
    0.6 * feature_adoption_pct + 0.4 * daily_active_users::DOUBLE AS engagement_score,
    feature_adoption_pct * daily_active_users AS adoption_x_activity,
    coalesce(feature_adoption_pct < 30, false)::INT AS low_adoption_flag"""

ENGAGEMENT_FEATURES = f"""
SELECT row_no, customer_id, {_SIGNALS}, {LOW_USAGE}::INT AS rule_churn_label FROM fact_usage_monthly"""

CUSTOMER_ACTIVITY_FEATURES = f"""
WITH {CUSTOMERS_CTE},
contacts AS (
    SELECT customer_id, count(*) AS event_count, count(*) FILTER ({IS_TICKET}) AS ticket_events,
           count(DISTINCT event_time::DATE) AS active_days, max(event_time) AS last_event_time
    FROM (SELECT DISTINCT ON (event_id) * FROM fact_engagement_events) GROUP BY customer_id),
metered AS (
    SELECT customer_id, count(*) AS usage_months, avg(daily_active_users) AS mean_daily_active_users,
           avg(feature_adoption_pct) AS mean_feature_adoption_pct
    FROM (SELECT DISTINCT ON (customer_id, usage_month) * FROM fact_usage_monthly ORDER BY row_no)
    WHERE usage_month IS NOT NULL GROUP BY customer_id)
SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", ["event_count", "ticket_events", "active_days", "usage_months"])})
FROM (SELECT customer_id, churn FROM customers)
LEFT JOIN contacts USING (customer_id) LEFT JOIN metered USING (customer_id)"""

CHURN_RATE_BY_ADOPTION = f"""
WITH {LABELLED_CUSTOMERS_CTES}
SELECT coalesce({_ADOPTION_LEVEL}, 'Unknown') AS adoption_level, {LOW_USAGE}::INT AS low_usage, count(*) AS customer_count,
       sum(churn)::BIGINT AS churned_count, avg(churn) AS churn_rate
FROM examples GROUP BY ALL"""

CLASSIFICATION_METRICS = f"WITH {LABELLED_CUSTOMERS_CTES} " + " UNION ALL ".join(
    f"""SELECT '{predictor}' AS predictor,
               count(*) FILTER (said AND churn = 1) AS tp, count(*) FILTER (said AND churn = 0) AS fp,
               count(*) FILTER (NOT said AND churn = 1) AS fn, count(*) FILTER (NOT said AND churn = 0) AS tn,
               (tp + tn) / greatest(count(*), 1) AS accuracy, tp / greatest(tp + fp, 1) AS precision,
               tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
        FROM (SELECT churn, coalesce({rule}, false) AS said FROM examples)"""
    for predictor, rule in {
        "risk_flag": "renewal_risk_flag = 1",
        "renewal_probability": "renewal_probability < 0.5",
        "usage_rule": LOW_USAGE,
    }.items()
)

# AUC from the rank-sum (Mann-Whitney U) formula; tied scores get their average rank.
ROC_AUC = f"WITH {LABELLED_CUSTOMERS_CTES} " + expand_template(
    """SELECT '@' AS score_column, count(*) FILTER (churn = 1) AS positives, count(*) FILTER (churn = 0) AS negatives,
              (sum(place) FILTER (churn = 0) - negatives * (negatives + 1) / 2)
              / nullif(positives * negatives, 0) AS auc
       FROM (SELECT churn, (rank() OVER (ORDER BY @) + count(*) OVER (ORDER BY @)) / 2 AS place
             FROM examples WHERE @ IS NOT NULL)""",
    WARNING_SCORES,
    " UNION ALL ",
)

_IS_DENSE = "(SELECT avg((@ IS NULL)::INT) < 0.6 FROM fact_customers)"
_MODE = "(SELECT @ FROM labelled WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"

_CLEANED_CTES = f"""
labelled AS (SELECT * FROM fact_customers WHERE customer_id IS NOT NULL AND churn IS NOT NULL),
filled AS (
    SELECT row_no, customer_id, churn,
           {expand_template(f"CASE WHEN {_IS_DENSE} THEN coalesce(@, median(@::DOUBLE) OVER ()) END AS @", _NUMERIC_COLUMNS)},
           {expand_template(f"CASE WHEN {_IS_DENSE} THEN coalesce(@, {_MODE}, 'Unknown') END AS @", _TEXT_COLUMNS)}
    FROM labelled),
once AS (SELECT min(row_no) AS row_no, customer_id, {expand_template("@", CHURN_FEATURES)}, churn FROM filled GROUP BY ALL),
derived AS (SELECT * REPLACE ({expand_template(title_cased("@") + " AS @", _TEXT_COLUMNS)}), {_SIGNALS} FROM once),
unskewed AS (SELECT * REPLACE ({expand_template(SKEW_CORRECTED + " AS @", _NUMERIC_COLUMNS)}) FROM derived),
reshaped AS (SELECT * REPLACE ({expand_template(CAPPED + " AS @", _NUMERIC_COLUMNS)}) FROM unskewed)"""

CHURN_CLEANING_JOB = f"WITH {_CLEANED_CTES} SELECT row_no, customer_id, {expand_template('@', CHURN_FEATURES)}, churn FROM reshaped"


def _cells(feature_sources: dict[str, list[str]], data_type: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT row_no, '{name}' AS feature, customer_id, churn, {name}::{data_type} AS value
            FROM reshaped WHERE {expand_template(_IS_DENSE, source_columns, " AND ")}"""
        for name, source_columns in feature_sources.items()
    )


_NUMERIC_SOURCES = {name: [name] for name in _NUMERIC_COLUMNS} | {
    "activity_ratio": ["daily_active_users"],
    "engagement_score": ["daily_active_users", "feature_adoption_pct"],
    "adoption_x_activity": ["daily_active_users", "feature_adoption_pct"],
    "low_adoption_flag": ["feature_adoption_pct"],
}
_TEXT_SOURCES = {name: [name] for name in _TEXT_COLUMNS} | {
    "feature_adoption_level": ["feature_adoption_pct"]
}

CHURN_FEATURES_JOB = f"""
WITH {_CLEANED_CTES},
numbers AS ({_cells(_NUMERIC_SOURCES, "DOUBLE")}),
texts AS ({_cells(_TEXT_SOURCES, "VARCHAR")}),
levels AS (
    SELECT DISTINCT feature, value AS level FROM texts
    QUALIFY dense_rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) > 1)
SELECT * REPLACE ({partition_by_feature(STANDARDIZED)} AS value) FROM numbers
UNION ALL
SELECT row_no, feature || '_' || coalesce(level, 'nan'), customer_id, churn, (value IS NOT DISTINCT FROM level)::DOUBLE
FROM texts JOIN levels USING (feature)"""
