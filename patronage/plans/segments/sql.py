"""DuckDB reference SQL for the segmentation queries that do not require a fitted model."""

from patronage.plans.segments.clustering_table import NOMINAL_COLUMNS
from patronage.plans.segments.clusters import CORE_MEASURES
from patronage.plans.segments.segmentation import INTERPRETATION_FEATURES
from patronage.plans.sql import (
    CUSTOMERS_CTE,
    STANDARDIZED,
    expand_template,
    partition_by_feature,
)
from patronage.sources.schemas import CUSTOMER_MEASURES

_NUMERIC_COLUMNS = [
    name for name, dtype in CUSTOMER_MEASURES.items() if dtype != "string"
]
_TEXT_COLUMNS = [name for name, dtype in CUSTOMER_MEASURES.items() if dtype == "string"]
_ORDINAL_CODE = "CASE @ WHEN 'Medium' THEN 1 WHEN 'High' THEN 2 ELSE 0 END"

_RATIOS = """
    daily_active_users / nullif(monthly_active_users, 0) AS engagement_ratio,
    30 * sessions_per_user_day / nullif(monthly_active_users, 0) AS sessions_per_month,
    lifetime_revenue_usd / nullif(monthly_active_users, 0) AS revenue_per_user,
    support_tickets / nullif(monthly_active_users, 0) AS ticket_rate,
    add_on_revenue_usd / nullif(lifetime_revenue_usd, 0) AS addon_revenue_ratio"""

SEGMENT_SCORES = f"""
WITH {CUSTOMERS_CTE}
SELECT customer_id, {_RATIOS},
       0.4 * engagement_ratio + 0.3 * sessions_per_month + 0.3 * feature_adoption_pct AS engagement_score,
       coalesce(revenue_per_user, 0) + coalesce(addon_revenue_ratio, 0) AS revenue_level,
       1 - renewal_probability + renewal_risk_flag AS renewal_risk_score,
       renewal_risk_score + {expand_template(_ORDINAL_CODE, ["price_sensitivity"])} AS churn_risk,
       coalesce(ticket_rate, 0) + csat_score + nps_score AS support_dependency
FROM (SELECT * REPLACE ({expand_template("coalesce(@, 0) AS @", _NUMERIC_COLUMNS)}) FROM customers)"""

_UNPIVOT_DENSE_FEATURE = "SELECT customer_id, '@' AS feature, @ AS value FROM population QUALIFY avg((@ IS NULL)::INT) OVER () < 0.4"

_CLEANED_CTES = f"""{CUSTOMERS_CTE},
population AS (SELECT * FROM customers WHERE customer_id IN (SELECT customer_id FROM fact_usage_monthly)),
numbers AS ({expand_template(_UNPIVOT_DENSE_FEATURE, _NUMERIC_COLUMNS, " UNION ALL ")}),
texts AS ({expand_template(_UNPIVOT_DENSE_FEATURE, _TEXT_COLUMNS, " UNION ALL ")}),
modes AS (
    SELECT DISTINCT ON (feature) feature, value AS commonest FROM texts WHERE value IS NOT NULL
    GROUP BY feature, value ORDER BY count(*) DESC, value),
filled AS (SELECT customer_id, feature, coalesce(value, commonest) AS value FROM texts JOIN modes USING (feature)),
cleaned AS (
    SELECT customer_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value FROM numbers
    UNION ALL
    SELECT customer_id, feature,
           CASE WHEN feature = 'account_tier' THEN coalesce(list_position(['Silver', 'Gold', 'Platinum'], value), 0)
                WHEN feature IN ('price_sensitivity', 'health_score') THEN {expand_template(_ORDINAL_CODE, ["value"])}
                ELSE dense_rank() OVER (PARTITION BY feature ORDER BY value) - 1 END
    FROM filled)"""

SEGMENT_CLEANING_JOB = f"WITH {_CLEANED_CTES} SELECT * FROM cleaned"

# In long format, scores that require both inputs use a self-join, and scores that skip missing inputs use a grouped sum.
_SCALED_CTES = f"""{_CLEANED_CTES},
quotients (name, factor, above, below) AS (VALUES
    ('engagement_ratio', 1, 'daily_active_users', 'monthly_active_users'),
    ('sessions_per_month', 30, 'sessions_per_user_day', 'monthly_active_users'),
    ('revenue_per_user', 1, 'lifetime_revenue_usd', 'monthly_active_users'),
    ('ticket_rate', 1, 'support_tickets', 'monthly_active_users'),
    ('addon_revenue_ratio', 1, 'add_on_revenue_usd', 'lifetime_revenue_usd')),
terms (name, feature, weight) AS (VALUES
    ('engagement_score', 'engagement_ratio', 0.4), ('engagement_score', 'sessions_per_month', 0.3),
    ('engagement_score', 'feature_adoption_pct', 0.3),
    ('revenue_level', 'revenue_per_user', 1), ('revenue_level', 'addon_revenue_ratio', 1),
    ('churn_risk', 'renewal_risk_score', 1), ('churn_risk', 'price_sensitivity', 1),
    ('support_dependency', 'ticket_rate', 1), ('support_dependency', 'csat_score', 1),
    ('support_dependency', 'nps_score', 1)),
ratios AS (
    SELECT * FROM cleaned
    UNION ALL
    SELECT a.customer_id, name, factor * a.value / nullif(b.value, 0)
    FROM quotients JOIN cleaned a ON a.feature = above
    JOIN cleaned b ON b.feature = below AND b.customer_id = a.customer_id
    UNION ALL
    SELECT customer_id, 'renewal_risk_score', 1 - a.value + b.value FROM cleaned a JOIN cleaned b USING (customer_id)
    WHERE a.feature = 'renewal_probability' AND b.feature = 'renewal_risk_flag'),
engineered AS (
    SELECT customer_id, feature, coalesce(value, 0) AS value FROM ratios
    UNION ALL
    SELECT customer_id, name,
           if(name = 'engagement_score' AND count(value) < count(*), 0, coalesce(sum(weight * value), 0))
    FROM ratios JOIN terms USING (feature) GROUP BY customer_id, name HAVING name <> 'revenue_level' OR count(*) = 2),
nominal AS (SELECT * FROM engineered WHERE feature IN {("churn", *NOMINAL_COLUMNS)}),
levels AS (SELECT DISTINCT feature, value AS level FROM nominal QUALIFY value > min(value) OVER (PARTITION BY feature)),
scaled AS (
    SELECT customer_id, feature, {partition_by_feature(STANDARDIZED)} AS value
    FROM engineered WHERE feature NOT IN (SELECT feature FROM nominal)
    UNION ALL
    SELECT customer_id, feature || '_' || regexp_replace(level::VARCHAR, '[.]0$', ''), (value = level)::DOUBLE
    FROM nominal JOIN levels USING (feature))"""

SEGMENT_FEATURES_JOB = f"WITH {_SCALED_CTES} SELECT * FROM scaled"

CLUSTER_PROFILE = f"""
WITH {_SCALED_CTES}
SELECT segment_code AS cluster, feature, count(*) AS customer_count, avg(value) AS mean_value
FROM scaled JOIN customers USING (customer_id)
WHERE segment_code IS NOT NULL AND feature IN {INTERPRETATION_FEATURES} GROUP BY ALL"""

_UNPIVOT_IMPUTED_FEATURE = """SELECT customer_id, segment_code, '@' AS feature, coalesce(@, median(@::DOUBLE) OVER (), 0) AS value
                 FROM customers"""

CLUSTER_VALIDITY_INDICES = f"""
WITH {CUSTOMERS_CTE},
filled AS ({expand_template(_UNPIVOT_IMPUTED_FEATURE, CORE_MEASURES, " UNION ALL ")}),
scaled AS (SELECT * REPLACE ({partition_by_feature(STANDARDIZED)} AS value) FROM filled),
cells AS (
    SELECT *, avg(value) OVER (PARTITION BY segment_code, feature) AS centre,
           avg(value) OVER (PARTITION BY feature) AS middle
    FROM scaled WHERE segment_code IS NOT NULL),
points AS (
    SELECT segment_code, sum((value - centre) ^ 2) AS inner_square, sum((centre - middle) ^ 2) AS outer_square,
           list(centre ORDER BY feature) AS centre
    FROM cells GROUP BY customer_id, segment_code),
clusters AS (
    SELECT segment_code, avg(sqrt(inner_square)) AS spread, any_value(centre) AS centre FROM points GROUP BY ALL),
worst AS (
    SELECT max(coalesce((a.spread + b.spread) / nullif(list_distance(a.centre, b.centre), 0), 0)) AS overlap
    FROM clusters a JOIN clusters b ON a.segment_code <> b.segment_code GROUP BY a.segment_code),
totals AS (
    SELECT count(*) AS n, count(DISTINCT segment_code) AS k, sum(inner_square) AS w, sum(outer_square) AS b FROM points)
SELECT n AS point_count, k::INT AS cluster_count,
       CASE WHEN k > 1 AND k < n THEN (SELECT avg(overlap) FROM worst) END AS davies_bouldin,
       CASE WHEN k > 1 AND k < n THEN if(w = 0, 1, (b / (k - 1)) / (w / (n - k))) END AS calinski_harabasz
FROM totals"""
