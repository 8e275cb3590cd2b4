"""DuckDB SQL reference queries for the insight reports."""

from patronage.plans.sql import (
    CUSTOMERS_CTE,
    VALID_TRANSACTIONS_CTES,
    REVENUE_SUM,
    histogram,
)

_SEGMENT_NAME = """CASE segment_code WHEN 0 THEN 'High-Value Loyalists' WHEN 1 THEN 'At-Risk Customers'
                   WHEN 2 THEN 'Price-Sensitive Customers' WHEN 3 THEN 'Growth Potential (Upsell)'
                   ELSE 'Unknown Segment' END AS segment"""

_PAYING_CUSTOMERS_CTES = f"""{VALID_TRANSACTIONS_CTES}, {CUSTOMERS_CTE},
totals AS (SELECT customer_id, {REVENUE_SUM} FROM kept GROUP BY customer_id),
paying AS (
    SELECT *, 1 - renewal_probability AS churn_probability, {_SEGMENT_NAME}
    FROM totals JOIN customers USING (customer_id))"""

# Omits the cards' two formatted columns, since half-cent values may round in either direction.
CUSTOMER_CARD_FIGURES = f"""
WITH {_PAYING_CUSTOMERS_CTES}
SELECT customer_id, revenue_usd, churn_probability, if(renewal_risk_flag = 0, 'Active', 'Churn') AS status, segment
FROM paying"""

CUSTOMER_INSIGHTS_JOB = f"""
WITH {_PAYING_CUSTOMERS_CTES},
joined AS (
    SELECT customer_id, p.revenue_usd, p.segment_code, 1 - r.renewal_probability AS probability,
           r.renewal_risk_flag AS said, count(said) OVER (PARTITION BY customer_id, said) AS votes
    FROM paying p JOIN fact_customers r USING (customer_id))
SELECT customer_id, count(*) AS joined_rows, {REVENUE_SUM}, avg(probability) AS churn_probability,
       first(said ORDER BY votes DESC, said) AS churn_prediction, min(segment_code) AS cluster
FROM joined GROUP BY customer_id"""

DASHBOARD_REFRESH_JOB = f"""
WITH {_PAYING_CUSTOMERS_CTES},
parts (panel, label, flag, share) AS (VALUES
    ('churn_vs_retained', 'Churned Customers', 1, 1.0), ('churn_vs_retained', 'Retained Customers', 0, 1.0),
    ('retained_split', 'Basic Subscription', 0, 0.7), ('retained_split', 'Add-on Purchases', 0, 0.3))
SELECT 'segment_sizes' AS panel, segment AS label, count(*)::DOUBLE AS value FROM paying GROUP BY segment
UNION ALL
SELECT 'segment_revenue', segment, sum(revenue_usd) FROM paying GROUP BY segment
UNION ALL
SELECT 'revenue_share', segment, sum(revenue_usd) / nullif(sum(sum(revenue_usd)) OVER (), 0)
FROM paying WHERE segment_code IN (0, 1) GROUP BY segment
UNION ALL
SELECT panel, label, share * coalesce(sum(revenue_usd), 0)
FROM parts LEFT JOIN paying ON renewal_risk_flag = flag GROUP BY panel, label, share"""

CHURN_PROBABILITY_DISTRIBUTION = f"""
WITH {_PAYING_CUSTOMERS_CTES}, probabilities AS (SELECT '' AS column_name, churn_probability AS x FROM paying)
SELECT bin, lower_edge, upper_edge, row_count AS customer_count FROM ({histogram("probabilities", "20")})"""

TOP_CUSTOMERS = f"""
WITH {_PAYING_CUSTOMERS_CTES}
SELECT (row_number() OVER (ORDER BY revenue_usd DESC, customer_id))::INT AS revenue_rank,
       customer_id, revenue_usd, segment
FROM paying QUALIFY revenue_rank <= 5"""

SPOTLIGHT_CUSTOMERS = f"""
WITH {_PAYING_CUSTOMERS_CTES}
(SELECT 'highest_revenue' AS spotlight, customer_id, revenue_usd, churn_probability
 FROM paying ORDER BY revenue_usd DESC, customer_id LIMIT 1)
UNION ALL
(SELECT 'most_at_risk', customer_id, revenue_usd, churn_probability
 FROM paying WHERE churn_probability IS NOT NULL ORDER BY churn_probability DESC, customer_id LIMIT 1)"""

REVENUE_AT_RISK_BY_REGION = f"""
WITH {_PAYING_CUSTOMERS_CTES}
SELECT coalesce(region, 'Unknown') AS region, segment, count(*) AS customer_count, {REVENUE_SUM},
       coalesce(sum(revenue_usd) FILTER (renewal_risk_flag = 1), 0) AS flagged_revenue_usd,
       coalesce(sum(revenue_usd * churn_probability), 0) AS expected_loss_usd
FROM paying LEFT JOIN dim_geography USING (geo_id) GROUP BY ALL"""

SEGMENT_QUARTER_REVENUE = f"""
WITH {VALID_TRANSACTIONS_CTES}, {CUSTOMERS_CTE},
sums AS (
    SELECT {_SEGMENT_NAME}, fiscal_quarter, {REVENUE_SUM}, count(DISTINCT customer_id) AS customer_count
    FROM kept JOIN customers USING (customer_id) GROUP BY ALL)
SELECT *, revenue_usd / nullif(sum(revenue_usd) OVER (PARTITION BY fiscal_quarter), 0) AS quarter_share FROM sums"""

CUSTOMER_SCORECARDS = f"""
WITH {VALID_TRANSACTIONS_CTES}
SELECT customer_id, coalesce(sum(revenue_usd), 0) AS lifetime_value_usd,
       count(*) FILTER (category = 'Add-on') AS add_on_purchases, count(*) AS invoice_count,
       count(*) / count(DISTINCT fiscal_quarter) AS invoices_per_quarter
FROM kept LEFT JOIN dim_product USING (product_id) GROUP BY customer_id"""

RETAINED_REVENUE_BY_CATEGORY = f"""
WITH {VALID_TRANSACTIONS_CTES}, {CUSTOMERS_CTE},
sums AS (
    SELECT coalesce(category, 'Unknown') AS category, {REVENUE_SUM}
    FROM kept LEFT JOIN dim_product USING (product_id)
    WHERE customer_id IN (SELECT customer_id FROM customers WHERE renewal_risk_flag = 0) GROUP BY ALL)
SELECT *, revenue_usd / nullif(sum(revenue_usd) OVER (), 0) AS share FROM sums"""
