"""DuckDB SQL fragments shared by each subject area's ``sql`` module.

The SQL is a straightforward reference implementation of each query. It assumes a single node and no NaN or infinity.
"""

from collections.abc import Iterable

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid or not finite."""
    pattern = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({value}) THEN {value} END"


def timestamp(text: str) -> str:
    """Return SQL that parses a date with an optional time as a timestamp, or null if it is invalid."""
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS TIMESTAMP) END"


def trimmed(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def title_cased(text: str) -> str:
    """Return SQL that trims the text and capitalizes each sequence of letters."""
    tokens = rf"regexp_extract_all({trimmed(text)}, '\pL+|\PL+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def histogram(relation: str, bins: str) -> str:
    """Return SQL for an equal-width histogram of ``x`` per ``column_name``; ``bins`` is an aggregate expression."""
    return f"""
    WITH grids AS (
        SELECT column_name, ({bins})::INT AS bins,
               min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM {relation} WHERE x IS NOT NULL GROUP BY column_name),
    counts AS (
        SELECT column_name, least(floor((x - lo) / (hi - lo) * bins), bins - 1)::INT AS bin, count(*) AS n
        FROM {relation} JOIN grids USING (column_name) WHERE x IS NOT NULL GROUP BY ALL)
    SELECT column_name, bin, lo + bin * (hi - lo) / bins AS lower_edge, lo + (bin + 1) * (hi - lo) / bins AS upper_edge,
           coalesce(n, 0) AS row_count
    FROM (SELECT *, unnest(range(bins))::INT AS bin FROM grids) LEFT JOIN counts USING (column_name, bin)"""


# Unpartitioned window expression templates; ``@`` is the column placeholder.
SKEW_CORRECTED = """CASE WHEN min(@) OVER () = max(@) OVER () THEN @
                   WHEN skewness(@) OVER () > 1 THEN CASE WHEN @ > -1 THEN ln(1 + @) END
                   WHEN skewness(@) OVER () > 0.5 THEN CASE WHEN @ >= 0 THEN sqrt(@) END
                   ELSE @ END"""
_Q1 = "quantile_cont(@, 0.25) OVER ()"
_Q3 = "quantile_cont(@, 0.75) OVER ()"
CAPPED = f"""CASE WHEN @ IS NOT NULL
                  THEN least(greatest(@, {_Q1} - 1.5 * ({_Q3} - {_Q1})), {_Q3} + 1.5 * ({_Q3} - {_Q1})) END"""
STANDARDIZED = "if(min(@) OVER () = max(@) OVER (), @ * 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ())"


def partition_by_feature(expression: str) -> str:
    """Rewrite one of the window templates above to operate on ``value``, partitioned by ``feature``."""
    return expression.replace("@", "value").replace(
        "OVER ()", "OVER (PARTITION BY feature)"
    )


PARSED_TRANSACTIONS_CTE = f"""parsed AS (
    SELECT customer_id, product_id, fiscal_quarter, loaded_at,
           {expand_template(number("@") + " AS @", ["transaction_amount_local", "fx_rate_to_usd", "discount_pct"])}
    FROM fact_transactions)"""

VALID_TRANSACTIONS_CTES = f"""{PARSED_TRANSACTIONS_CTE},
kept AS (
    SELECT customer_id, fiscal_quarter, transaction_amount_local, fx_rate_to_usd, discount_pct,
           transaction_amount_local * fx_rate_to_usd * (1 - discount_pct / 100) AS revenue_usd,
           min(product_id) AS product_id, min(loaded_at) AS loaded_at
    FROM parsed
    WHERE customer_id IS NOT NULL AND fiscal_quarter <> ''
      AND transaction_amount_local IS NOT NULL AND fx_rate_to_usd IS NOT NULL
    GROUP BY ALL)"""

REVENUE_SUM = "coalesce(sum(revenue_usd), 0) AS revenue_usd"

ORDER_LINES_CTE = f"""order_lines AS (
    SELECT * REPLACE ({expand_template(timestamp("@") + " AS @", ["transaction_date", "customer_since"])}),
           quantity * unit_price AS revenue_usd
    FROM transaction_history)"""

CUSTOMERS_CTE = """customers AS (
    SELECT * FROM fact_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1)"""

LABELLED_CUSTOMERS_CTES = (
    f"{CUSTOMERS_CTE}, examples AS (SELECT * FROM customers WHERE churn IN (0, 1))"
)

LOW_USAGE = "coalesce(daily_active_users < 20 OR feature_adoption_pct < 30, false)"
IS_TICKET = f"lower({trimmed('event_type')}) = 'support_ticket'"
