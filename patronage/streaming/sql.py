"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from patronage.plans.sql import (
    CUSTOMERS_CTE,
    IS_TICKET,
    VALID_TRANSACTIONS_CTES,
    LOW_USAGE,
    ORDER_LINES_CTE,
    REVENUE_SUM,
)

STREAM_QUARTER_REVENUE = f"""
WITH {VALID_TRANSACTIONS_CTES} SELECT fiscal_quarter, count(*) AS transaction_count, {REVENUE_SUM} FROM kept GROUP BY ALL"""

STREAM_CUSTOMER_VALUE = f"""
WITH {ORDER_LINES_CTE}
SELECT customer_id, count(*) OVER w AS transaction_count, coalesce(sum(revenue_usd) OVER w, 0) AS lifetime_value_usd,
       row_no AS last_row_no, revenue_usd AS last_revenue_usd,
       revenue_usd - lag(revenue_usd) OVER w AS revenue_growth_usd,
       avg(revenue_usd) OVER (w ROWS 2 PRECEDING) AS rolling_revenue_usd
FROM order_lines WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, row_no)
QUALIFY lead(row_no) OVER w IS NULL"""

STREAM_ENGAGEMENT_FREQUENCY = f"""
SELECT customer_id, date_trunc('month', event_time)::DATE AS event_month, count(*) AS event_count,
       count(*) FILTER ({IS_TICKET}) AS ticket_events, coalesce(sum(duration_minutes), 0) AS total_minutes
FROM (SELECT DISTINCT ON (event_id) * FROM fact_engagement_events)
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

STREAM_LOW_USAGE_ALERTS = f"""
WITH {CUSTOMERS_CTE},
latest AS (
    SELECT customer_id, usage_month, daily_active_users, feature_adoption_pct
    FROM fact_usage_monthly WHERE customer_id IS NOT NULL AND usage_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY usage_month DESC, row_no) = 1)
SELECT * FROM latest LEFT JOIN (SELECT customer_id, acv_usd FROM customers) USING (customer_id) WHERE {LOW_USAGE}"""
