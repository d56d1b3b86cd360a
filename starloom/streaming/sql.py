"""DuckDB reference queries for each streaming job's output after all input is processed."""

from starloom.model.operational import PAYMENTS, SESSIONS
from starloom.plans.ingest.sql import VALIDATED_LINES
from starloom.plans.sql import (
    CURRENT_CTES,
    table_changes_sql,
    date_key,
    parse_timestamp_sql,
    total,
    seconds_between_sql,
)
from starloom.plans.warehouse.sql import CALENDAR_COLUMNS, WITH_LOADED

LOAD_LOG = f"""
WITH {VALIDATED_LINES}
SELECT file_name, count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       {total("if(outcome = 'accepted', payment_amount, 0)")} AS payment_total
FROM judged_lines GROUP BY 1
"""

DISTINCT_PAYMENTS = f"""
SELECT DISTINCT session_id, COLUMNS('^payment_'),
       {date_key(parse_timestamp_sql("payment_date"))} AS payment_date_key
FROM export_rows WHERE payment_date IS NOT NULL
"""

TRACKED_SESSIONS = f"WITH {CURRENT_CTES} SELECT * RENAME (change_id AS last_change_id) FROM now_sessions"

SYNCED_DIM_DATE = f"""{WITH_LOADED}
SELECT {CALENDAR_COLUMNS}, bool_and(streamed) AS from_stream
FROM (SELECT full_date, false AS streamed FROM old_dim_date
      UNION SELECT unnest([starttime, endtime])::DATE, true FROM {table_changes_sql(SESSIONS)}
            WHERE op <> 'D'
      UNION SELECT paymentdate, true FROM {table_changes_sql(PAYMENTS)} WHERE op <> 'D')
WHERE full_date IS NOT NULL GROUP BY full_date
"""

PAYMENT_FACTS = f"""
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY paymentid ORDER BY change_id NULLS FIRST) AS step
    FROM (FROM {table_changes_sql(PAYMENTS)} UNION ALL BY NAME SELECT *, 'I' AS op FROM oltp_payments)
)
SELECT paymentid AS payment_id, sessionid AS session_id,
       {date_key("paymentdate")} AS payment_date_key, paymentamount AS payment_amount,
       paymentstatus AS payment_status, change_id AS source_change_id
FROM events e
WHERE NOT EXISTS (FROM events WHERE paymentid = e.paymentid AND op = 'D' AND step >= e.step)
QUALIFY step = min(step) OVER (PARTITION BY paymentid)
"""

HOURLY_ACTIVITY = f"""
SELECT table_name, date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (delay > 3600) AS late_changes,
       max(delay) AS max_lag_seconds
FROM (SELECT DISTINCT *, {seconds_between_sql("changed_at", "received_at")} AS delay FROM oltp_changes)
GROUP BY 1, 2
"""

PAYMENT_PAIRS = f"""
SELECT s.change_id AS session_change_id, p.change_id AS payment_change_id, sessionid, s.customerid,
       p.paymentid, p.paymentamount, {seconds_between_sql("s.changed_at", "p.changed_at")} AS wait_seconds
FROM {table_changes_sql(SESSIONS)} s JOIN {table_changes_sql(PAYMENTS)} p USING (sessionid, op)
WHERE op = 'I' AND p.changed_at BETWEEN s.changed_at AND s.changed_at + INTERVAL 24 HOUR
"""

OVERDUE_SESSIONS = f"""
WITH events AS {table_changes_sql(SESSIONS)},
openings AS (
    FROM events WHERE op = 'I' AND endtime IS NULL
    QUALIFY change_id = min(change_id) OVER (PARTITION BY sessionid)
)
FROM (SELECT sessionid, tablenumber, changed_at AS opened_at,
             (SELECT first(e.changed_at ORDER BY e.change_id) FROM events e
              WHERE e.sessionid = o.sessionid AND e.change_id > o.change_id
                AND (e.op = 'D' OR e.endtime IS NOT NULL)) AS closed_at
      FROM openings o)
WHERE coalesce(closed_at, (SELECT max(changed_at) FROM events)) > opened_at + INTERVAL 6 HOUR
"""
