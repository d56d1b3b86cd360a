"""DuckDB SQL for the data quality checks and audits."""

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_ROWS, NATURAL_KEYS
from starloom.model.table import TEXT
from starloom.plans.sql import (
    CURRENT_CTES,
    changed_table_ctes,
    key_checks_sql,
    parse_timestamp_sql,
    seconds_between_sql,
)

INVALID_VALUES = f"""
SELECT column_name, bad_value,
       if(column_name SIMILAR TO '.*_(time|date)', 'unreadable', 'too_long') AS problem,
       count(*) AS row_count
FROM export_rows UNPIVOT (bad_value FOR column_name IN (
    {", ".join(name for name, data_type in EXPORT_ROWS.fields.items() if data_type == TEXT)}))
WHERE CASE WHEN column_name IN ('customer_name', 'customer_email', 'staff_name')
           THEN length(bad_value) > 255
           WHEN column_name IN ('staff_role', 'service_name') THEN length(bad_value) > 100
           WHEN column_name IN ('customer_phone', 'table_type', 'payment_status')
           THEN length(bad_value) > 50
           ELSE ({parse_timestamp_sql("bad_value")}) IS NULL END
GROUP BY ALL
"""

_SESSION_ROWS = f"""(
    SELECT * REPLACE ({parse_timestamp_sql("start_time")} AS start_time,
                      {parse_timestamp_sql("end_time")} AS end_time)
    FROM export_rows WHERE customer_email IS NOT NULL AND staff_name IS NOT NULL)"""


def _conflicts_sql(entity: str, source: str, key: str, attributes: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{column}]) > 1, '{column}', NULL)"
        for column in attributes.split(", ")
    )
    return f"""
    SELECT '{entity}' AS entity, {key}::TEXT AS key_value,
           count(DISTINCT row({attributes})) AS versions,
           count(*) AS row_count, list_sort(list_distinct([{conflict_exprs}])) AS differing_columns
    FROM {source} WHERE {key} IS NOT NULL GROUP BY {key} HAVING versions > 1"""


KEY_CONFLICTS = " UNION ALL ".join(
    [
        _conflicts_sql(
            "customer", "export_rows", "customer_email", "customer_name, customer_phone"
        ),
        _conflicts_sql("staff", "export_rows", "staff_name", "staff_role"),
        _conflicts_sql("service", "export_rows", "service_name", "service_cost"),
        _conflicts_sql(
            "table",
            "(FROM export_rows WHERE table_type IS NOT NULL)",
            "table_number",
            "table_type, hourly_rate",
        ),
        _conflicts_sql(
            "session",
            _SESSION_ROWS,
            "session_id",
            "customer_email, staff_name, table_number, start_time, end_time, total_time_hours, "
            "amount_billed",
        ),
    ]
)

MISSING_PARENTS = f"""
WITH sessionless AS (
    FROM export_rows ANTI JOIN {_SESSION_ROWS} USING (session_id) WHERE session_id IS NOT NULL
)
SELECT 'session_services' AS child_table, session_id AS missing_id,
       count(DISTINCT service_name) AS orphans
FROM sessionless WHERE service_name IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payments', session_id, count(DISTINCT row(payment_date, payment_amount, payment_status))
FROM sessionless WHERE payment_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sessions', table_number, count(DISTINCT session_id)
FROM {_SESSION_ROWS} ANTI JOIN (FROM export_rows WHERE table_type IS NOT NULL) USING (table_number)
WHERE table_number IS NOT NULL AND session_id IS NOT NULL GROUP BY 2
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values,
           (SELECT coalesce(max(n), 0)
            FROM (SELECT count({name}) AS n FROM export_rows GROUP BY {name}))
           AS top_value_rows,
           if({data_type == TEXT}, count(*) FILTER ({name}::TEXT = ''), NULL) AS empty_rows,
           if({data_type == TEXT}, max(length({name}::TEXT))::INT, NULL) AS max_length
    FROM export_rows""" for name, data_type in EXPORT_ROWS.fields.items())

DEPENDENCY_ERRORS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS determinant, '{name}' AS dependent, count(*) AS key_values,
           count(*) FILTER (versions > 1) AS violating_values,
           coalesce(sum(minority), 0)::BIGINT AS rows_to_fix
    FROM (SELECT count(*) AS versions, sum(n) - max(n) AS minority
          FROM (SELECT {key}, count(*) AS n FROM export_rows GROUP BY {key}, {name})
          WHERE {key} IS NOT NULL GROUP BY {key})"""
    for key in ("session_id", *NATURAL_KEYS)
    for name in EXPORT_ROWS.columns
    if name != key
)

KEY_VIOLATION_REPORT = f"WITH {CURRENT_CTES} {key_checks_sql('now')}"

CASELESS_DUPLICATES = """
SELECT column_name, lower(rtrim(value, ' ')) AS folded_value, count(*) AS row_count,
       min(id) AS first_id, max(id) AS last_id
FROM (SELECT 'customeremail', customeremail, customerid FROM oltp_customers
      UNION ALL SELECT 'typename', typename, tabletypeid FROM oltp_table_types)
          t(column_name, value, id)
GROUP BY 1, 2 HAVING count(*) > 1
"""

_REPLICA = changed_table_ctes("copy", "received_at < '2025-03-23'")

REPLICA_ORPHANS = f"WITH {_REPLICA}" + " UNION ALL ".join(
    f"""
    SELECT '{table.feed_name}' AS table_name,
           concat_ws(',', {", ".join(table.primary_key)}) AS row_key,
           '{column}' AS column_name, {column} AS missing_id
    FROM copy_{table.name} ANTI JOIN copy_{parent.name} USING ({column})
    WHERE {column} IS NOT NULL"""
    for table in OPERATIONAL_TABLES
    for column, parent in table.foreign_keys.items()
)

RANK_ID_SHIFT = f"""
WITH {CURRENT_CTES},
earlier AS (SELECT customeremail AS email, rank() OVER (ORDER BY customeremail) AS old_id
            FROM oltp_customers WHERE customeremail IS NOT NULL GROUP BY 1),
later AS (SELECT customeremail AS email, rank() OVER (ORDER BY customeremail) AS new_id
          FROM now_customers WHERE customeremail IS NOT NULL GROUP BY 1)
SELECT email, old_id, new_id,
       (SELECT l.email FROM later l WHERE l.new_id = old_id) AS now_points_to,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed'
            WHEN old_id = new_id THEN 'stable' ELSE 'shifted' END AS status
FROM earlier FULL JOIN later USING (email)
"""

BILLING_MISMATCHES = f"""
WITH played AS (
    SELECT sessionid, amountbilled, {seconds_between_sql("starttime", "endtime")} // 60 AS minutes,
           (hourlyrate * 100)::HUGEINT AS cents,
           (SELECT coalesce(sum(servicecost), 0)
            FROM oltp_session_services l JOIN oltp_services USING (serviceid)
            WHERE l.sessionid = s.sessionid) AS extras
    FROM oltp_sessions s JOIN oltp_tables USING (tablenumber) WHERE endtime >= starttime
)
SELECT sessionid, minutes, amountbilled,
       ((sign(cents) * ((abs(cents) * minutes + 30) // 60))::DECIMAL(30, 0) * 0.01
        + extras)::DECIMAL(20, 2) AS expected,
       (amountbilled - expected)::DECIMAL(20, 2) AS difference
FROM played WHERE abs(difference) > 0.50
"""

DOUBLE_BOOKINGS = """
SELECT a.sessionid AS first_id, b.sessionid AS second_id, tablenumber,
       greatest(a.starttime, b.starttime) AS overlap_start,
       least(a.endtime, b.endtime) AS overlap_end
FROM oltp_sessions a JOIN oltp_sessions b USING (tablenumber)
WHERE a.sessionid < b.sessionid AND a.starttime < a.endtime AND b.starttime < b.endtime
  AND overlap_start < overlap_end
"""
