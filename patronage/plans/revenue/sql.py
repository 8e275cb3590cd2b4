"""DuckDB reference SQL for the revenue queries."""

from patronage.plans.sql import (
    CUSTOMERS_CTE,
    VALID_TRANSACTIONS_CTES,
    ORDER_LINES_CTE,
    PARSED_TRANSACTIONS_CTE,
    REVENUE_SUM,
    expand_template,
)

_CALENDAR_CTES = f"""{VALID_TRANSACTIONS_CTES},
calendar AS (
    SELECT *, TRY_CAST(fiscal_quarter[4:] AS INT) AS year, TRY_CAST(fiscal_quarter[2] AS INT) AS quarter
    FROM kept WHERE regexp_full_match(fiscal_quarter, 'Q[1-4]-[0-9]{{4}}'))"""

CLEAN_TRANSACTIONS = (
    f"WITH {VALID_TRANSACTIONS_CTES} SELECT * EXCLUDE (product_id, loaded_at) FROM kept"
)

TRANSACTION_CLEANING_AUDIT = f"""
WITH {PARSED_TRANSACTIONS_CTE},
judged AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month,
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN coalesce(fiscal_quarter, '') = '' THEN 'no_quarter'
                WHEN transaction_amount_local IS NULL THEN 'no_amount'
                WHEN fx_rate_to_usd IS NULL THEN 'no_rate'
                WHEN row_number() OVER copies > 1 THEN 'repeat'
                WHEN discount_pct IS NULL THEN 'kept_without_discount'
                ELSE 'kept' END AS outcome
    FROM parsed
    WINDOW copies AS (PARTITION BY customer_id, fiscal_quarter, transaction_amount_local, fx_rate_to_usd, discount_pct
                      ORDER BY loaded_at))
SELECT load_month, outcome, count(*) AS row_count FROM judged GROUP BY ALL"""

CUSTOMER_QUARTER_REVENUE = f"WITH {VALID_TRANSACTIONS_CTES} SELECT customer_id, fiscal_quarter, {REVENUE_SUM} FROM kept GROUP BY ALL"

CUSTOMER_TOTAL_REVENUE = f"WITH {VALID_TRANSACTIONS_CTES} SELECT customer_id, {REVENUE_SUM} FROM kept GROUP BY ALL"

QUARTER_REVENUE = f"""
WITH {VALID_TRANSACTIONS_CTES}
SELECT fiscal_quarter,
       TRY_CAST(regexp_extract(fiscal_quarter, '[0-9]{{4}}$') AS INT) AS year,
       TRY_CAST(regexp_extract(fiscal_quarter[2], '[1-4]') AS INT) AS quarter,
       {REVENUE_SUM}
FROM kept GROUP BY fiscal_quarter"""

QUARTER_REVENUE_FOR_YEARS = f"""
WITH {VALID_TRANSACTIONS_CTES} SELECT fiscal_quarter, {REVENUE_SUM} FROM kept WHERE regexp_matches(fiscal_quarter, '2023|2024') GROUP BY ALL"""

REVENUE_ROLLUP_JOB = f"""
SELECT 'customer_quarter' AS level, * FROM ({CUSTOMER_QUARTER_REVENUE})
UNION ALL BY NAME SELECT 'customer' AS level, * FROM ({CUSTOMER_TOTAL_REVENUE})
UNION ALL BY NAME SELECT 'quarter' AS level, fiscal_quarter, revenue_usd FROM ({QUARTER_REVENUE})
UNION ALL BY NAME SELECT 'quarter_2023_2024' AS level, * FROM ({QUARTER_REVENUE_FOR_YEARS})"""

QUARTER_TREND = f"""
WITH {_CALENDAR_CTES},
quarters AS (
    SELECT fiscal_quarter, year, quarter, {REVENUE_SUM}, count(DISTINCT customer_id) AS customer_count
    FROM calendar WHERE year IN (2023, 2024) GROUP BY ALL)
SELECT fiscal_quarter, (row_number() OVER (ORDER BY year, quarter))::INT AS period_no, revenue_usd, customer_count,
       format('${{:,.2f}}', revenue_usd) AS revenue_text
FROM quarters"""

REVENUE_BY_MARKET = f"""
WITH {VALID_TRANSACTIONS_CTES}, {CUSTOMERS_CTE}
SELECT fiscal_quarter, {expand_template("coalesce(@, 'Unknown') AS @", ["region", "sector", "category"])},
       {REVENUE_SUM}, count(DISTINCT customer_id) AS customer_count
FROM kept
LEFT JOIN dim_product USING (product_id)
LEFT JOIN (SELECT customer_id, geo_id, industry_id FROM customers) USING (customer_id)
LEFT JOIN dim_geography USING (geo_id)
LEFT JOIN dim_industry USING (industry_id)
GROUP BY ALL"""

INCREMENTAL_REVENUE_UPSERT = f"""
WITH {VALID_TRANSACTIONS_CTES}
SELECT customer_id, fiscal_quarter, count(*) AS transaction_count, {REVENUE_SUM},
       min(year(loaded_at))::INT AS first_load_year, max(year(loaded_at))::INT AS last_load_year
FROM kept GROUP BY ALL"""

REGRESSION_METRICS = f"""
WITH {_CALENDAR_CTES},
pairs AS (
    SELECT quarter, coalesce(sum(revenue_usd) FILTER (year = 2024), 0) AS actual,
           coalesce(sum(revenue_usd) FILTER (year = 2023), 0) AS predicted
    FROM calendar WHERE year IN (2023, 2024) GROUP BY customer_id, quarter)
SELECT scope, count(*) AS pair_count, sqrt(avg((actual - predicted) ^ 2)) AS rmse, avg(abs(actual - predicted)) AS mae,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM (SELECT *, unnest(['Q' || quarter, 'all']) AS scope FROM pairs) GROUP BY scope"""

_SERIES_CTES = f"""{_CALENDAR_CTES},
sums AS (SELECT customer_id, year * 4 + quarter - 1 AS period, {REVENUE_SUM} FROM calendar GROUP BY ALL),
periods AS (
    SELECT customer_id, unnest(generate_series(min(period), (SELECT max(period) FROM sums)))::INT AS period
    FROM sums GROUP BY customer_id),
series AS (
    SELECT customer_id, period // 4 AS year, period % 4 + 1 AS quarter, coalesce(revenue_usd, 0) AS revenue_usd
    FROM periods LEFT JOIN sums USING (customer_id, period))"""

QUARTERLY_LAG_FEATURES = f"""
WITH {_SERIES_CTES}
SELECT *, lag(revenue_usd) OVER w AS lag1_usd, lag(revenue_usd, 4) OVER w AS lag4_usd,
       revenue_usd - lag(revenue_usd) OVER w AS growth_usd,
       avg(revenue_usd) OVER (w ROWS 2 PRECEDING) AS rolling_mean_usd
FROM series WINDOW w AS (PARTITION BY customer_id ORDER BY year, quarter)"""

TRANSACTION_FEATURES_JOB = f"""
WITH {ORDER_LINES_CTE}, known AS (SELECT *, CASE WHEN customer_id IS NOT NULL THEN revenue_usd END AS own FROM order_lines)
SELECT row_no, customer_id, transaction_date, year(transaction_date)::INT AS fiscal_year,
       quarter(transaction_date)::INT AS fiscal_quarter, month(transaction_date)::INT AS month, revenue_usd,
       lag(own) OVER w AS prev_revenue_usd, own - lag(own) OVER w AS revenue_growth_usd,
       avg(own) OVER (w ROWS 2 PRECEDING) AS rolling_revenue_usd,
       CASE WHEN own IS NOT NULL THEN sum(own) OVER w END AS lifetime_value_usd,
       trunc(floor((epoch(transaction_date) - epoch(customer_since)) / 86400) / 30)::INT AS tenure_months
FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date NULLS LAST, row_no)"""

ASSIGN_IDS = f"""
WITH {ORDER_LINES_CTE}
SELECT row_no, customer_id, transaction_date, row_number() OVER w AS sort_position,
       row_number() OVER w + max(row_no) OVER () AS new_id
FROM order_lines WINDOW w AS (ORDER BY customer_id NULLS LAST, transaction_date NULLS LAST, row_no)"""

REVENUE_BY_DIMENSION = f"WITH {ORDER_LINES_CTE} " + expand_template(
    f"""SELECT '@' AS dimension, @::VARCHAR AS dimension_value, {REVENUE_SUM}, count(*) AS row_count
        FROM order_lines WHERE @ IS NOT NULL GROUP BY @""",
    ["fiscal_year", "customer_segment", "region"],
    " UNION ALL ",
)
