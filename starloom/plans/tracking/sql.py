"""DuckDB queries over the tables with the change feed applied."""

from starloom.model import operational
from starloom.model.table import OperationalTable
from starloom.plans.sql import CURRENT_CTES, table_changes_sql, total


def _with_modifiedon_sql(table: OperationalTable) -> str:
    if table.tracked:
        return f"SELECT * EXCLUDE (change_id) FROM now_{table.name}"
    key_condition = " AND ".join(
        f"{column} = n.{column}" for column in table.primary_key
    )
    return f"""
    SELECT * EXCLUDE (change_id, modifiedon), coalesce(
        (SELECT coalesce(c.modifiedon, changed_at) FROM {table_changes_sql(table)} c
         WHERE {key_condition} AND op <> 'D' AND (op = 'I' OR c.modifiedon IS NOT NULL)
         ORDER BY c.change_id DESC LIMIT 1),
        (SELECT s.modifiedon FROM {table.feed_name} s WHERE {key_condition})) AS modifiedon
    FROM now_{table.name} n"""


TRACKED_CUSTOMERS = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.CUSTOMERS)}"
TRACKED_STAFF = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.STAFF)}"
TRACKED_TABLE_TYPES = (
    f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.TABLE_TYPES)}"
)
TRACKED_TABLES = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.TABLES)}"
TRACKED_SERVICES = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.SERVICES)}"
TRACKED_SESSIONS = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.SESSIONS)}"
TRACKED_LINKS = (
    f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.SESSION_SERVICES)}"
)
TRACKED_PAYMENTS = f"WITH {CURRENT_CTES} {_with_modifiedon_sql(operational.PAYMENTS)}"

CHANGE_REPORT = f"WITH {CURRENT_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{table.feed_name}' AS table_name,
           count(*) FILTER (o.{table.primary_key[0]} IS NULL) AS inserted,
           count(*) FILTER (n.{table.primary_key[0]} IS NULL) AS deleted,
           count(change_id) - inserted AS touched,
           count(*) - count(change_id) - deleted AS untouched,
           (SELECT max(modifiedon) FROM ({_with_modifiedon_sql(table)})) AS latest_stamp
    FROM {table.feed_name} o FULL JOIN now_{table.name} n USING ({", ".join(table.primary_key)})"""
    for table in operational.OPERATIONAL_TABLES
)

NET_CHANGES = " UNION ALL ".join(
    f"""
    SELECT table_name, concat_ws(',', {", ".join(table.primary_key)}) AS row_key,
           count(*) AS changes,
           min(change_id) AS first_change_id, max(change_id) AS last_change_id,
           if(first(op ORDER BY change_id) = 'I',
              if(last(op ORDER BY change_id) = 'D', 'none', 'insert'),
              if(last(op ORDER BY change_id) = 'D', 'delete', 'update')) AS net_op
    FROM {table_changes_sql(table)} GROUP BY 1, 2"""
    for table in operational.OPERATIONAL_TABLES
)

INCREMENTAL_EXTRACT = f"""
WITH {CURRENT_CTES}
SELECT sessionid, 'upsert' AS action, amountbilled, modifiedon FROM now_sessions
WHERE modifiedon > (SELECT coalesce(max(modifiedon), '-infinity') FROM oltp_sessions)
UNION ALL
SELECT sessionid, 'delete', NULL, NULL FROM oltp_sessions ANTI JOIN now_sessions USING (sessionid)
"""

CUSTOMER_VERSIONS = f"""
WITH events AS (
    SELECT customerid, customername, customeremail, customerphone, change_id, changed_at, op
    FROM (FROM {table_changes_sql(operational.CUSTOMERS)}
          UNION ALL BY NAME SELECT *, 'I' AS op FROM oltp_customers)
),
turns AS (
    FROM events
    WINDOW w AS (PARTITION BY customerid ORDER BY change_id NULLS FIRST)
    QUALIFY op = 'D' OR lag(op, 1, 'D') OVER w = 'D'
         OR customername IS DISTINCT FROM lag(customername) OVER w
         OR customeremail IS DISTINCT FROM lag(customeremail) OVER w
         OR customerphone IS DISTINCT FROM lag(customerphone) OVER w
)
SELECT customerid, (count(*) FILTER (op <> 'D') OVER w)::INT AS version_no,
       customername, customeremail, customerphone, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(op) OVER w IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY customerid ORDER BY change_id NULLS FIRST)
QUALIFY op <> 'D'
"""

LINK_PRICES = f"""
WITH {CURRENT_CTES}
SELECT l.sessionid, l.serviceid, c.change_id AS price_change_id,
       CASE WHEN c.op IS NULL THEN o.servicecost
            WHEN c.op <> 'D' THEN c.servicecost END AS cost_then,
       n.servicecost AS cost_now
FROM now_session_services l JOIN now_sessions s USING (sessionid)
LEFT JOIN oltp_services o USING (serviceid) LEFT JOIN now_services n USING (serviceid)
LEFT JOIN {table_changes_sql(operational.SERVICES)} c
       ON c.serviceid = l.serviceid AND c.changed_at <= s.starttime
WHERE s.starttime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.sessionid, l.serviceid ORDER BY c.change_id DESC) = 1
"""

_SUMMARY = f"""
SELECT customerid, count(*) AS sessions, {total("amountbilled")} AS billed,
       max(starttime) AS last_start"""

REFRESHED_TOTALS = f"""
WITH {CURRENT_CTES},
     earlier AS ({_SUMMARY} FROM oltp_sessions GROUP BY 1),
     later AS ({_SUMMARY} FROM now_sessions WHERE customerid IS NOT NULL GROUP BY 1)
SELECT n.*, CASE WHEN o.sessions IS NULL THEN 'inserted'
                 WHEN o.sessions = n.sessions AND o.billed = n.billed
                      AND o.last_start IS NOT DISTINCT FROM n.last_start THEN 'unchanged'
                 ELSE 'updated' END AS action
FROM later n LEFT JOIN earlier o USING (customerid)
"""
