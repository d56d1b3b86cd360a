"""DuckDB queries for the normalised tables."""

from starloom.model.operational import MAX_LENGTHS, OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_COLUMN_MAPPING
from starloom.model.table import ID, MONEY, OperationalTable
from starloom.plans.sql import key_checks_sql, parse_timestamp_sql, total


def offered_tables(export: str) -> str:
    """Build an ``offered_<table>`` CTE of candidate rows per table, with a ``rejected`` flag."""
    return f"""
    offered_customers AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY customeremail) AS customerid, *,
               count(*) OVER (PARTITION BY customeremail) > 1 OR length(customeremail) > 255
               OR length(coalesce(customername, '')) > 255
               OR length(coalesce(customerphone, '')) > 50 AS rejected
        FROM (SELECT DISTINCT customer_name AS customername, customer_email AS customeremail,
                     customer_phone AS customerphone FROM {export})
        WHERE customeremail IS NOT NULL
    ),
    offered_staff AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY staffname) AS staffid, *,
               count(*) OVER (PARTITION BY staffname) > 1 OR length(staffname) > 255
               OR length(coalesce(staffrole, '')) > 100 AS rejected
        FROM (SELECT DISTINCT staff_name AS staffname, staff_role AS staffrole FROM {export})
        WHERE staffname IS NOT NULL
    ),
    offered_table_types AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY typename) AS tabletypeid, *,
               length(typename) > 50 AS rejected
        FROM (SELECT DISTINCT table_type AS typename FROM {export}) WHERE typename IS NOT NULL
    ),
    offered_tables AS MATERIALIZED (
        SELECT table_number AS tablenumber, tabletypeid, hourly_rate AS hourlyrate,
               y.rejected OR count(*) OVER (PARTITION BY table_number) > 1 AS rejected
        FROM (SELECT DISTINCT table_number, table_type, hourly_rate FROM {export}),
             offered_table_types y
        WHERE typename = table_type AND table_number IS NOT NULL
    ),
    offered_services AS MATERIALIZED (
        SELECT dense_rank() OVER (ORDER BY servicename) AS serviceid, *,
               count(*) OVER (PARTITION BY servicename) > 1 OR length(servicename) > 100 AS rejected
        FROM (SELECT DISTINCT service_name AS servicename, service_cost AS servicecost
              FROM {export})
        WHERE servicename IS NOT NULL
    ),
    good_tables AS (SELECT tablenumber FROM offered_tables WHERE NOT rejected),
    session_lines AS MATERIALIZED (
        SELECT session_id AS sessionid, customerid, table_number AS tablenumber, staffid,
               {parse_timestamp_sql("start_time")} AS starttime, {parse_timestamp_sql("end_time")} AS endtime,
               total_time_hours AS totaltimehours, amount_billed AS amountbilled,
               c.rejected OR m.rejected AS bad_party,
               (start_time IS NULL) <> (starttime IS NULL)
               OR (end_time IS NULL) <> (endtime IS NULL) AS bad_time
        FROM {export},
             (SELECT DISTINCT customeremail, customerid, rejected FROM offered_customers) c,
             (SELECT DISTINCT staffname, staffid, rejected FROM offered_staff) m
        WHERE customeremail = customer_email AND staffname = staff_name
    ),
    offered_sessions AS MATERIALIZED (
        SELECT * EXCLUDE (bad_party),
               bad_party OR sessionid IS NULL OR count(*) OVER (PARTITION BY sessionid) > 1
               OR EXISTS (FROM session_lines l WHERE l.sessionid = s.sessionid AND l.bad_time)
               OR tablenumber IS NOT NULL AND tablenumber NOT IN (FROM good_tables) AS rejected
        FROM (SELECT DISTINCT * EXCLUDE (bad_time) FROM session_lines) s
    ),
    good_sessions AS (SELECT sessionid FROM offered_sessions WHERE NOT rejected),
    offered_session_services AS MATERIALIZED (
        SELECT session_id AS sessionid, serviceid,
               v.rejected OR session_id IS NULL
               OR session_id NOT IN (FROM good_sessions) AS rejected
        FROM (SELECT DISTINCT session_id, service_name FROM {export}),
             (SELECT DISTINCT servicename, serviceid, rejected FROM offered_services) v
        WHERE servicename = service_name
    ),
    offered_payments AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY session_id NULLS FIRST, payment_date,
                   payment_amount NULLS FIRST, payment_status NULLS FIRST) AS paymentid,
               session_id AS sessionid, ({parse_timestamp_sql("payment_date")})::DATE AS paymentdate,
               payment_amount AS paymentamount, payment_status AS paymentstatus,
               paymentdate IS NULL OR length(coalesce(payment_status, '')) > 50
               OR session_id IS NOT NULL AND session_id NOT IN (FROM good_sessions) AS rejected
        FROM (SELECT DISTINCT session_id, COLUMNS('^payment_') FROM {export})
        WHERE payment_date IS NOT NULL
    )"""


_WITH_CANDIDATES = f"WITH {offered_tables('export_rows')}"

CUSTOMERS = f"{_WITH_CANDIDATES} FROM offered_customers"
STAFF = f"{_WITH_CANDIDATES} FROM offered_staff"
TABLE_TYPES = f"{_WITH_CANDIDATES} FROM offered_table_types"
TABLES = f"{_WITH_CANDIDATES} FROM offered_tables"
SERVICES = f"{_WITH_CANDIDATES} FROM offered_services"
SESSIONS = f"{_WITH_CANDIDATES} FROM offered_sessions"
SESSION_SERVICES = f"{_WITH_CANDIDATES} FROM offered_session_services"
PAYMENTS = f"{_WITH_CANDIDATES} FROM offered_payments"


def _money_sum_sql(table: OperationalTable) -> str:
    return total(
        next(
            (name for name, data_type in table.fields.items() if data_type == MONEY),
            "0",
        )
    )


def _load_totals_sql(table: OperationalTable) -> str:
    id_sums = [
        f"coalesce(sum({name}), 0)"
        for name, data_type in table.fields.items()
        if data_type == ID
    ]
    return f"""
    SELECT '{table.name}' AS table_name, count(*) AS loaded_rows,
           (SELECT count(*) FROM offered_{table.name} WHERE rejected) AS rejected_rows,
           ({" + ".join(id_sums)})::DECIMAL(38, 0) AS id_sum, {_money_sum_sql(table)} AS money_sum
    FROM offered_{table.name} WHERE NOT rejected"""


_TOTALS = " UNION ALL ".join(map(_load_totals_sql, OPERATIONAL_TABLES))

LOAD_TOTALS = _WITH_CANDIDATES + _TOTALS

# Case-folded text sorts case-insensitively. Padding it with the lowest character, NUL, preserves
# that order and gives it the length of its most frequent spelling.
_TEXT_COLUMNS = [
    name for name, target in EXPORT_COLUMN_MAPPING.items() if target in MAX_LENGTHS
]
_SPELLING_COUNTS = ", ".join(
    f"count(*) OVER (PARTITION BY {name}) AS uses_of_{name}" for name in _TEXT_COLUMNS
)
_CASE_FOLDED_COLUMNS = ", ".join(f"""rpad(lower(rtrim({name}, ' ')),
             first(length({name})::INT) OVER (
                 PARTITION BY lower(rtrim({name}, ' ')) ORDER BY uses_of_{name} DESC, {name}),
             chr(0)) AS {name}""" for name in _TEXT_COLUMNS)

CASELESS_LOAD_TOTALS = f"""
WITH folded AS MATERIALIZED (
    SELECT * REPLACE ({_CASE_FOLDED_COLUMNS}) FROM (SELECT *, {_SPELLING_COUNTS} FROM export_rows)
),
{offered_tables("folded")} {_TOTALS}"""

REJECT_TOTALS = _WITH_CANDIDATES + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS rejected_rows, {_money_sum_sql(table)} AS money_sum
        FROM offered_{table.name} WHERE rejected HAVING count(*) > 0"""
    for table in OPERATIONAL_TABLES
)

_REJECTED_FLAGS = " UNION ".join(
    f"SELECT rejected FROM offered_{table.name}" for table in OPERATIONAL_TABLES
)

CONSTRAINT_REPORT = f"""{_WITH_CANDIDATES}
SELECT *, NOT EXISTS (FROM ({_REJECTED_FLAGS}) WHERE rejected) AS published
FROM ({key_checks_sql("offered")})
"""

CASELESS_CUSTOMERS = """
SELECT dense_rank() OVER (ORDER BY email) AS customerid, min(customer_name) AS customername,
       min(customer_email) AS customeremail, min(customer_phone) AS customerphone,
       count(DISTINCT customer_email) AS spellings,
       count(*) OVER (PARTITION BY email) > 1 AS conflict
FROM (SELECT *, lower(rtrim(customer_email, ' ')) AS email FROM export_rows)
WHERE email IS NOT NULL
GROUP BY email, lower(rtrim(customer_name, ' ')), lower(rtrim(customer_phone, ' '))
"""

APPENDED_CUSTOMERS = f"""{_WITH_CANDIDATES}
SELECT *, false AS appended FROM oltp_customers
UNION ALL
SELECT (SELECT coalesce(max(customerid), 0) FROM oltp_customers)
       + row_number() OVER (ORDER BY customeremail),
       customername, customeremail, customerphone, TIMESTAMP '2025-03-02', true
FROM offered_customers ANTI JOIN oltp_customers USING (customeremail)
WHERE NOT rejected
"""

_NATURAL_KEYS = {
    "customers": "customeremail",
    "staff": "staffname",
    "table_types": "typename",
    "services": "servicename",
}


def _id_map(table: OperationalTable) -> str:
    (key,), natural_key = table.primary_key, _NATURAL_KEYS.get(table.name)
    match_condition = f"{natural_key} = i.{natural_key}" if natural_key else "false"
    existing_id_query = (
        f"(SELECT min({key}) FROM {table.feed_name} WHERE {match_condition})"
    )
    used_id_queries = [
        f"SELECT {key} FROM {t.feed_name}"
        for t in OPERATIONAL_TABLES
        if key in t.fields
    ]
    return f"""
    map_{key} AS MATERIALIZED (
        SELECT old, known, coalesce(known,
                   (SELECT coalesce(max({key}), 0) FROM ({" UNION ALL ".join(used_id_queries)}))
                   + row_number() OVER (PARTITION BY known IS NULL ORDER BY old)) AS new
        FROM (SELECT {key} AS old, {existing_id_query}::BIGINT AS known
              FROM offered_{table.name} i WHERE NOT rejected)
    )"""


def _merged_totals_sql(table: OperationalTable) -> str:
    columns = [*table.primary_key, *table.values]
    leading_key = table.primary_key[0]
    id_columns = [name for name in columns if table.fields[name] == ID]
    remapped_columns = [
        f"(SELECT new FROM map_{c} WHERE old = i.{c})" if c in id_columns else c
        for c in columns
    ]
    matched_ids_query = f"SELECT old FROM map_{leading_key} WHERE known IS NOT NULL"
    return f"""
    SELECT '{table.name}' AS table_name, (SELECT count(*) FROM ({matched_ids_query})) AS matched,
           count(*) FILTER (added) AS appended, count(*) AS row_count,
           ({" + ".join(f"coalesce(sum({name}), 0)" for name in id_columns)})::DECIMAL(38, 0) AS id_sum,
           {_money_sum_sql(table)} AS money_sum
    FROM (SELECT {", ".join(columns)}, false AS added FROM {table.feed_name}
          UNION ALL SELECT {", ".join(remapped_columns)}, true FROM offered_{table.name} i
          WHERE NOT rejected AND {leading_key} NOT IN ({matched_ids_query}))"""


_ID_MAPS = ",".join(
    _id_map(table) for table in OPERATIONAL_TABLES if len(table.primary_key) == 1
)

MERGED_EXPORT_TOTALS = f"""{_WITH_CANDIDATES}, {_ID_MAPS}
{" UNION ALL ".join(map(_merged_totals_sql, OPERATIONAL_TABLES))}
"""
