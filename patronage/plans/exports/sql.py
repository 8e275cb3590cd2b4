"""DuckDB reference SQL that defines the expected results of the CSV export queries."""

from collections.abc import Iterable

from patronage.plans.exports.loads import (
    CHURN_HEADERS,
    COLUMN_GROUPS,
    TRANSACTION_COLUMNS,
)
from patronage.plans.sql import expand_template, number, trimmed
from patronage.sources.schemas import CHURN_RECORDS, Schema

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_LINES_CTES = f"""
texts AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           if(is_header AND starts_with(content, chr(65279)), content[2:], content) AS line
    FROM export_lines WHERE ends_with(file_path, '.csv')),
records AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                   THEN list_transform(regexp_extract_all(',' || line, ',{_CSV_FIELD_PATTERN}', 1),
                                       lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM texts),
headers AS (
    SELECT file_path, fields AS written,
           list_transform(fields, lambda f: replace(lower({trimmed("f")}), ' ', '_')) AS names
    FROM records WHERE is_header),
lines AS (
    SELECT *, NOT is_header AND content <> '' AS is_data, coalesce(len(fields) <= len(names), false) AS well_formed
    FROM records JOIN headers USING (file_path))"""


def _whole(text: str) -> str:
    decimal_expr = f"TRY_CAST(trim({text}) AS DECIMAL(38, 15))"
    return f"CASE WHEN {number(text)} IS NOT NULL AND {decimal_expr} = floor({decimal_expr}) THEN TRY_CAST({decimal_expr} AS BIGINT) END"


def _place(name: str) -> str:
    position = f"list_position(names, '{name}')"
    return (
        f"coalesce({position}, list_position(names, 'customerid'))"
        if name == "customer_id"
        else position
    )


def _typed_select_sql(schema: Schema, positions: Iterable[str]) -> str:
    parsers = {
        "bigint": _whole,
        "double": number,
        "string": lambda field: f"nullif({field}, '')",
    }
    select_exprs = [
        f"{parsers[schema[name]](f'fields[{position}]')} AS {name}"
        for name, position in zip(schema, positions)
    ]
    return f"WITH {_LINES_CTES} SELECT file_path, line_no, {', '.join(select_exprs)} FROM lines WHERE is_data AND well_formed"


_CUSTOMER_COLUMNS = {
    name: data_type
    for group in COLUMN_GROUPS.values()
    for name, data_type in group.items()
}
_KEY = f"nullif(fields[{_place('customer_id')}], '')"

CSV_TRANSACTIONS_INGEST = f"""{_typed_select_sql(TRANSACTION_COLUMNS, map(_place, TRANSACTION_COLUMNS))}
AND regexp_matches(file_path, '(^|/)transactions[^/]*$')
AND {expand_template("@ IS NOT NULL", map(_place, TRANSACTION_COLUMNS), " AND ")}"""

SEGMENT_EXTRACT_JOB = f"""{_typed_select_sql(_CUSTOMER_COLUMNS, map(_place, _CUSTOMER_COLUMNS))}
AND regexp_matches(file_path, '(^|/)customers[^/]*$')"""

CHURN_ASSEMBLY_JOB = f"""{_typed_select_sql(CHURN_RECORDS, [f"list_position(written, '{name}')" for name in CHURN_HEADERS])}
AND list_has_any(written, [{expand_template("'@'", CHURN_HEADERS)}])
AND file_path NOT IN (SELECT file_path FROM lines WHERE NOT well_formed)"""

CSV_FILE_VALIDATION = f"""
WITH {_LINES_CTES}
SELECT file_path, count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND NOT well_formed) AS malformed_lines,
       count(*) FILTER (is_data AND well_formed AND {_place("customer_id")} > 0 AND {_KEY} IS NULL) AS missing_keys,
       count(*) FILTER (is_data AND well_formed AND {_KEY} IS NOT NULL AND {_whole(_KEY)} IS NULL) AS bad_keys,
       CASE WHEN count({_place("customer_id")}) = 0 THEN 'no_key_column' WHEN malformed_lines > 0 THEN 'malformed'
            WHEN bad_keys > 0 THEN 'bad_keys' ELSE 'accepted' END AS status
FROM lines WHERE names IS NOT NULL GROUP BY file_path"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_LINES_CTES},
cells AS (
    SELECT file_path, column_no, written[column_no] AS column_name,
           CASE WHEN is_data AND well_formed THEN nullif(fields[column_no], '') END AS value
    FROM (SELECT *, unnest(generate_series(1, len(written)))::INT AS column_no FROM lines))
SELECT file_path, column_no, column_name, count(value) AS non_null_count,
       CASE count(value)
            WHEN 0 THEN 'empty'
            WHEN count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) THEN 'bigint'
            WHEN count({number("value")}) THEN 'double'
            WHEN count(*) FILTER (lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM cells GROUP BY file_path, column_no, column_name"""

BAD_ROW_AUDIT_JOB = f"""
WITH {_LINES_CTES},
judged AS (
    SELECT file_path, line_no,
           CASE WHEN names IS NULL THEN 'bad_header' WHEN is_header THEN NULL WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) > len(names) THEN 'too_many_fields' WHEN len(fields) < len(names) THEN 'too_few_fields'
                WHEN len(list_filter(fields, lambda f, i: names[i] IN ('customer_id', 'customerid', 'churn')
                                                          AND f <> '' AND {_whole("f")} IS NULL)) > 0
                THEN 'bad_number' END AS reason,
           {trimmed("content")} AS content
    FROM lines WHERE lines.content <> '')
SELECT * FROM judged WHERE reason IS NOT NULL"""

CSV_ROUND_TRIP = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", ["event_type", "channel", "note"])}) FROM fact_engagement_events"""
