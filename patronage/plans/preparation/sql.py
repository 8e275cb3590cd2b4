"""DuckDB SQL reference queries for the preparation steps."""

from patronage.plans.segments.clustering_table import NOMINAL_COLUMNS
from patronage.plans.sql import (
    CAPPED,
    ORDER_LINES_CTE,
    SKEW_CORRECTED,
    expand_template,
    title_cased,
)
from patronage.sources.schemas import CUSTOMERS, USAGE, USAGE_MEASURES

DEDUPE_BY_KEY = f"""
SELECT customer_id, usage_month, row_no, {expand_template("@", USAGE_MEASURES)}, count(*) OVER w AS report_count
FROM fact_usage_monthly WHERE customer_id IS NOT NULL AND usage_month IS NOT NULL
WINDOW w AS (PARTITION BY customer_id, usage_month) QUALIFY row_no = min(row_no) OVER w"""

IMPUTE_MEDIAN = f"""
SELECT row_no, {expand_template("coalesce(@::DOUBLE, median(@::DOUBLE) OVER ()) AS @", USAGE_MEASURES)} FROM fact_usage_monthly"""

_MODE = "SELECT @ FROM fact_engagement_events WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1"

IMPUTE_MODE = f"""
SELECT event_id, {expand_template(f"coalesce(@, ({_MODE}), 'Unknown') AS @", ["event_type", "channel"])}
FROM fact_engagement_events"""

NORMALIZE_TEXT = f"""
SELECT row_no, {expand_template(title_cased("@") + " AS @", ["company_name", "account_tier", "contract_type"])} FROM fact_customers"""

CORRECT_SKEW = f"SELECT row_no, {expand_template(SKEW_CORRECTED + ' AS @', USAGE_MEASURES)} FROM fact_usage_monthly"

CAP_OUTLIERS = f"""
WITH {ORDER_LINES_CTE}
SELECT row_no, {expand_template(CAPPED + " AS @", ["quantity", "unit_price", "revenue_usd"])} FROM order_lines"""

_NULL_COUNT = "SELECT '@' AS column_name, count(*) AS row_count, count(*) - count(@) AS null_count FROM stack"

STACKED_SPARSE_COLUMNS = f"""
WITH stack AS (SELECT * FROM fact_customers UNION ALL BY NAME SELECT * FROM fact_usage_monthly),
counts AS ({expand_template(_NULL_COUNT, [name for name in CUSTOMERS | USAGE if name != "row_no"], " UNION ALL ")})
SELECT *, null_count / nullif(row_count, 0) AS null_share, coalesce(null_share < 0.6, false) AS kept_for_churn,
       coalesce(null_share < 0.4, false) AS kept_for_segments
FROM counts"""

_LABEL_CODE = "CASE WHEN @ IS NOT NULL THEN dense_rank() OVER (ORDER BY @ NULLS LAST) - 1 END AS @_code"

LABEL_ENCODE = f"""
SELECT row_no, {expand_template(_LABEL_CODE, ["company_name", "contract_type", "legal_entity_type"])} FROM fact_customers"""

ONE_HOT = f"""
WITH cells AS ({expand_template("SELECT row_no, '@' AS column_name, @ AS x FROM fact_customers", NOMINAL_COLUMNS, " UNION ALL ")}),
levels AS (SELECT DISTINCT column_name, x AS level FROM cells QUALIFY x > min(x) OVER (PARTITION BY column_name))
SELECT row_no, column_name, level, (x IS NOT DISTINCT FROM level)::INT AS value
FROM cells JOIN levels USING (column_name)"""

_SCALED = """(coalesce(@, (SELECT median(@::DOUBLE) FROM training)) - (SELECT avg(@) FROM filled))
             / (SELECT if(min(@) = max(@), 1, stddev_pop(@)) FROM filled) AS @"""

STANDARDIZE_NEW_ROWS = f"""
WITH training AS (SELECT * FROM fact_usage_monthly WHERE usage_month < DATE '2025-01-01'),
filled AS (SELECT {expand_template("coalesce(@, median(@::DOUBLE) OVER ()) AS @", USAGE_MEASURES)} FROM training)
SELECT row_no, {expand_template(_SCALED, USAGE_MEASURES)} FROM fact_usage_monthly WHERE usage_month >= DATE '2025-01-01'"""
