"""DuckDB reference SQL for the exact profiling and distribution queries."""

from patronage.plans.exploration.profiles import MAIN_TABLES, ORDER_MEASURES
from patronage.plans.sql import (
    CUSTOMERS_CTE,
    ORDER_LINES_CTE,
    expand_template,
    histogram,
)
from patronage.sources.schemas import CUSTOMER_MEASURES, TABLES


def _cells(
    table: str, columns: list[str], data_type: str, source: str | None = None
) -> str:
    template = f"SELECT '{table}' AS table_name, '@' AS column_name, @::{data_type} AS x FROM {source or table}"
    return expand_template(template, columns, " UNION ALL ")


def _with_null_row_if_empty(table: str) -> str:
    """Build a FROM expression that yields the table's rows, or one all-null row if it is empty."""
    return f"(SELECT 1) LEFT JOIN {table} ON true"


def _measure_columns(table: str) -> list[str]:
    return [
        name
        for name, data_type in TABLES[table].items()
        if data_type != "string" and not name.endswith(("_id", "row_no"))
    ]


def _unpivot_text_columns(table: str) -> str:
    columns = [
        name for name, data_type in TABLES[table].items() if data_type == "string"
    ]
    return _cells(table, columns, "VARCHAR", _with_null_row_if_empty(table))


_LABELLED_USAGE_CTES = f"""{CUSTOMERS_CTE},
labelled AS (
    SELECT churn, u.daily_active_users, u.feature_adoption_pct
    FROM fact_usage_monthly u JOIN customers USING (customer_id) WHERE churn IS NOT NULL)"""

TABLE_OVERVIEW = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no, '{data_type}' AS data_type,
               count(*) AS row_count, count(*) - count({name}) AS null_count, count({name}) AS non_null_count,
               count(DISTINCT {name}) AS distinct_count
        FROM {table}"""
    for table in MAIN_TABLES
    for position, (name, data_type) in enumerate(TABLES[table].items(), 1)
)

_ORDER_MEASURES = [*_measure_columns("transaction_history"), "revenue_usd"]

DESCRIBE_NUMERIC = f"""
WITH {ORDER_LINES_CTE},
cells AS (
    {_cells("fact_customers", _measure_columns("fact_customers"), "DOUBLE", _with_null_row_if_empty("fact_customers"))} UNION ALL
    {_cells("transaction_history", _ORDER_MEASURES, "DOUBLE", _with_null_row_if_empty("order_lines"))})
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY ALL"""

DESCRIBE_TEXT = f"""
WITH cells AS (
    {" UNION ALL ".join(map(_unpivot_text_columns, ["fact_customers", "transaction_history", "fact_engagement_events"]))}),
counts AS (SELECT table_name, column_name, x, count(x) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(x) AS distinct_count,
       first(x ORDER BY n DESC, x) AS top_value, nullif(max(n), 0) AS top_count
FROM counts GROUP BY ALL"""

VALUE_COUNTS = f"""
WITH cells AS (
    {_cells("fact_customers", ["churn"], "VARCHAR")} UNION ALL
    {_cells("fact_engagement_events", ["event_type", "channel"], "VARCHAR")})
SELECT column_name, x AS value, count(*) AS row_count, count(*) / sum(count(*)) OVER w AS share_of_rows,
       nullif(count(x), 0) / sum(count(x)) OVER w AS share_of_values
FROM cells GROUP BY column_name, x WINDOW w AS (PARTITION BY column_name)"""


def _correlation_sql(table: str, columns: list[str]) -> str:
    return f"""
    WITH cells AS ({expand_template(f"SELECT row_no, '@' AS name, @::DOUBLE AS x FROM {table}", columns, " UNION ALL ")}),
    names AS (SELECT unnest({columns}) AS name),
    measured AS (
        SELECT a.name AS column_a, b.name AS column_b, count(*) AS n,
               CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
        FROM cells a JOIN cells b USING (row_no) WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS pair_count, correlation
    FROM (SELECT name AS column_a, unnest({columns}) AS column_b FROM names)
    LEFT JOIN measured USING (column_a, column_b)"""


_NUMERIC_MEASURES = [
    name for name, data_type in CUSTOMER_MEASURES.items() if data_type != "string"
]

CORRELATION_MATRIX = _correlation_sql("fact_customers", _NUMERIC_MEASURES)

ORDER_CORRELATION_MATRIX = f"WITH {ORDER_LINES_CTE} SELECT * FROM ({_correlation_sql('order_lines', list(ORDER_MEASURES))})"

_REVENUES = f"(WITH {ORDER_LINES_CTE} SELECT *, 'revenue_usd' AS column_name, revenue_usd AS x FROM order_lines)"
_UNPIVOTED_USAGE = f"({_cells('fact_usage_monthly', ['daily_active_users', 'feature_adoption_pct'], 'DOUBLE')})"

REVENUE_HISTOGRAM = (
    f"SELECT * EXCLUDE (column_name) FROM ({histogram(_REVENUES, '50')})"
)

_AUTOMATIC_BINS = """if(min(x) = max(x), 1, ceil((max(x) - min(x)) / least(
    (max(x) - min(x)) / (log2(count(*)) + 1),
    nullif(2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)), 0) / pow(count(*), 1 / 3))))"""

USAGE_HISTOGRAM_AUTO = histogram(_UNPIVOTED_USAGE, _AUTOMATIC_BINS)


def _kernel_density_sql(table: str, value_column: str, by: str) -> str:
    return f"""
    WITH points AS (SELECT {by}, {value_column} AS v FROM {table} WHERE {value_column} IS NOT NULL),
    curves AS (
        SELECT {by}, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
        FROM points GROUP BY {by} HAVING min(v) < max(v)),
    grid AS (
        SELECT *, lo + (hi - lo) * point_no / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves))
    SELECT {by}, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density, h AS bandwidth
    FROM grid JOIN points USING ({by}) GROUP BY {by}, point_no, x, h"""


KERNEL_DENSITY = f"WITH {_LABELLED_USAGE_CTES} SELECT * FROM ({_kernel_density_sql('labelled', 'feature_adoption_pct', 'churn')})"

REVENUE_DENSITY = _kernel_density_sql(_REVENUES, "x", "column_name")

USAGE_DENSITY = _kernel_density_sql(_UNPIVOTED_USAGE, "x", "column_name")

_GRID_BIN = "least(coalesce(floor((@ - min(@) OVER ()) / nullif(max(@) OVER () - min(@) OVER (), 0) * 20), 0), 19)::INT"

PAIR_DENSITY = f"""
WITH {_LABELLED_USAGE_CTES},
cells (churn, users_bin, adoption_bin) AS (
    SELECT churn, {expand_template(_GRID_BIN, ["daily_active_users", "feature_adoption_pct"])}
    FROM labelled WHERE daily_active_users IS NOT NULL AND feature_adoption_pct IS NOT NULL)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL"""


def _box_stats_sql(table: str, by: str) -> str:
    return f"""
    WITH fenced AS (
        SELECT {by}, x, quantile_cont(x, 0.25) OVER w AS q1, median(x) OVER w AS median,
               quantile_cont(x, 0.75) OVER w AS q3, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM {table} WHERE {by} IS NOT NULL AND x IS NOT NULL WINDOW w AS (PARTITION BY {by}))
    SELECT {by}, count(*) AS value_count, q1, median, q3, min(x) FILTER (inside) AS lower_whisker,
           max(x) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
    FROM fenced GROUP BY ALL"""


BOX_STATS = _box_stats_sql(_REVENUES, "fiscal_quarter")

USAGE_BOX_STATS = _box_stats_sql(_UNPIVOTED_USAGE, "column_name")
