"""DuckDB reference queries for CSV ingestion."""

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_ROWS
from starloom.model.table import ID, TEXT
from starloom.plans.normalise.sql import offered_tables
from starloom.plans.sql import total
from starloom.plans.warehouse.sql import full_load_ctes

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COLUMNS = list(enumerate(EXPORT_ROWS.schema, start=1))
_FRACTION_PATTERN = r"(\.[0-9]+)?"

_NUMERIC_FIELDS_VALID = " AND ".join(
    f"""(cells[{position}] IS NULL
         OR regexp_full_match(cells[{position}], '-?[0-9]+{"" if column.dataType == ID else _FRACTION_PATTERN}')
            AND isfinite(try_cast(cells[{position}] AS {column.dataType.simpleString()})::DOUBLE))"""
    for position, column in _COLUMNS
    if column.dataType != TEXT
)

_TYPED_COLUMNS = ", ".join(
    f"try_cast(cells[{position}] AS {column.dataType.simpleString()}) AS {column.name}"
    for position, column in _COLUMNS
)

VALIDATED_LINES = f"""
split_lines AS (
    SELECT *, [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] AS cells
    FROM export_lines
),
judged_lines AS MATERIALIZED (
    SELECT file_name, {_TYPED_COLUMNS},
           CASE WHEN coalesce(line_text, '') IN ('', '{",".join(EXPORT_ROWS.columns)}')
                THEN 'skipped'
                WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN},){{18}}')
                     AND NOT regexp_matches(line_text, '[\\r\\n]') AND {_NUMERIC_FIELDS_VALID}
                THEN 'accepted'
                ELSE 'rejected' END AS outcome
    FROM split_lines
),
records AS (SELECT * EXCLUDE (file_name, outcome) FROM judged_lines WHERE outcome = 'accepted')"""

ACCEPTED_RECORDS = f"WITH {VALIDATED_LINES} FROM records"

_LOADABLE_CTES = ",".join(
    f"loadable_{table.name} AS (FROM offered_{table.name} WHERE NOT rejected)"
    for table in OPERATIONAL_TABLES
)

SESSION_SUMMARY = f"""
WITH {VALIDATED_LINES}, {offered_tables("records")}, {_LOADABLE_CTES}, {full_load_ctes("w", "loadable")}
SELECT session_id, session_key, customer_email, staff_name, table_number, table_type,
       start_date_key, end_date_key, amount_billed,
       (SELECT count(*) FROM w_fact_payment WHERE session_key = f.session_key) AS payments,
       (SELECT {total("payment_amount")} FROM w_fact_payment
        WHERE session_key = f.session_key) AS payment_total,
       (SELECT count(*) FROM w_fact_session_service WHERE session_key = f.session_key) AS services,
       (SELECT {total("service_cost")} FROM w_fact_session_service
        WHERE session_key = f.session_key) AS service_total
FROM w_fact_session f NATURAL JOIN w_dim_customer NATURAL JOIN w_dim_staff NATURAL JOIN w_dim_table
"""
