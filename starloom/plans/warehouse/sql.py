"""DuckDB SQL for the warehouse queries. A version's tables are named ``<version>_<table>``."""

from starloom.model import warehouse as model
from starloom.model.table import MONEY, MergePolicy, WarehouseTable
from starloom.plans.sql import (
    CURRENT_CTES,
    FACTS_CTE,
    PAID,
    changed_table_ctes,
    date_key,
    total,
)

CALENDAR_COLUMNS = f"""{date_key("full_date")} AS date_key, full_date,
    year(full_date)::INT AS cal_year, month(full_date)::INT AS cal_month,
    day(full_date)::INT AS cal_day"""


def _source_rows_sql(source: str, version: str) -> dict[WarehouseTable, str]:
    """Return each table's source query. Columns match by position and exclude its surrogate key."""
    return {
        model.DIM_CUSTOMER: f"SELECT COLUMNS('^customer') FROM {source}_customers",
        model.DIM_STAFF: f"SELECT COLUMNS('^staff') FROM {source}_staff",
        model.DIM_TABLE: f"""
            SELECT tablenumber, typename, hourlyrate
            FROM {source}_tables JOIN {source}_table_types USING (tabletypeid)""",
        model.DIM_SERVICE: f"SELECT COLUMNS('^service') FROM {source}_services",
        model.DIM_DATE: f"""
            SELECT {CALENDAR_COLUMNS}
            FROM (SELECT unnest([starttime, endtime])::DATE AS full_date FROM {source}_sessions
                  UNION SELECT paymentdate FROM {source}_payments)
            WHERE full_date IS NOT NULL""",
        model.FACT_SESSION: f"""
            SELECT sessionid, customer_key, table_key, staff_key, {date_key("starttime")},
                   {date_key("endtime")}, totaltimehours, amountbilled
            FROM {source}_sessions, {version}_dim_customer, {version}_dim_table, {version}_dim_staff
            WHERE customer_id = customerid AND table_number = tablenumber AND staff_id = staffid""",
        model.FACT_PAYMENT: f"""
            SELECT paymentid, session_key, {date_key("paymentdate")}, paymentamount, paymentstatus
            FROM {source}_payments, {version}_fact_session WHERE session_id = sessionid""",
        model.FACT_SESSION_SERVICE: f"""
            SELECT session_key, service_key, service_cost
            FROM {source}_session_services, {version}_fact_session, {version}_dim_service
            WHERE session_id = sessionid AND service_id = serviceid""",
    }


def _source_subquery(table: WarehouseTable, query: str) -> str:
    return f"({query}) s({', '.join(c for c in table.columns if c != table.surrogate_key)})"


def full_load_ctes(version: str, source: str) -> str:
    """Build the CTEs for a full load from the tables named ``<source>_<table>``."""
    ctes = []
    for table, query in _source_rows_sql(source, version).items():
        key_expr = f"row_number() OVER (ORDER BY {table.business_key[0]}) AS {table.surrogate_key},"
        select = f"SELECT {key_expr if table.surrogate_key else ''} * FROM {_source_subquery(table, query)}"
        ctes.append(f"{version}_{table.name} AS MATERIALIZED ({select})")
    return ",".join(ctes)


def _merge_ctes(
    version: str, source: str, *prior_versions: str, restate: bool = False
) -> str:
    """Build the CTEs that merge into the last of ``prior_versions``, adding each row's ``action``."""
    ctes = []
    for table, query in _source_rows_sql(source, version).items():
        target = f"{prior_versions[-1]}_{table.name}"
        join_key = ", ".join(table.business_key)
        is_new = f"t.{table.primary_key[0]} IS NULL"
        is_immutable = table.policy is MergePolicy.INSERT_DELETE and not restate
        values = {
            c: f"if({is_new}, s.{c}, t.{c})" if is_immutable else f"s.{c}"
            for c in table.columns
        }
        if surrogate := table.surrogate_key:
            used_keys = " UNION ".join(
                f"SELECT {surrogate} FROM {v}_{table.name}" for v in prior_versions
            )
            values[surrogate] = f"""coalesce(t.{surrogate},
                (SELECT coalesce(max({surrogate}), 0) FROM ({used_keys}))
                + row_number() OVER (PARTITION BY {is_new} ORDER BY s.{join_key}))"""
        is_changed = " OR ".join(f"s.{c} IS DISTINCT FROM t.{c}" for c in table.values)
        action = (
            "'kept'" if is_immutable else f"if({is_changed}, 'updated', 'unchanged')"
        )
        retained = ""
        if table.policy is MergePolicy.UPSERT:
            action = "'matched'"
            retained = f"""UNION ALL SELECT {", ".join(table.columns)}, 'retained'
                FROM {target} ANTI JOIN {_source_subquery(table, query)} USING ({join_key})"""
        ctes.append(f"""
            {version}_{table.name} AS MATERIALIZED (
                SELECT {", ".join(f"{value} AS {name}" for name, value in values.items())},
                       if({is_new}, 'inserted', {action}) AS action
                FROM {_source_subquery(table, query)} LEFT JOIN {target} t USING ({join_key}) {retained}
            )""")
    no_orphans = " AND ".join(
        f"{_dangling(version, table)} = 0" for table in model.WAREHOUSE_TABLES
    )
    return ",".join(
        [*ctes, f"{version}_outcome AS MATERIALIZED (SELECT {no_orphans} AS published)"]
    )


def _dangling(version: str, table: WarehouseTable) -> str:
    orphan_predicates = [
        f"""c.{column} IS NOT NULL
            AND c.{column} NOT IN (SELECT {parent.primary_key[0]} FROM {version}_{parent.name})"""
        for column, parent in table.foreign_keys.items()
    ]
    condition = " OR ".join(orphan_predicates) or "false"
    return f"(SELECT count(*) FROM {version}_{table.name} c WHERE {condition})"


def _control_sums_sql(table: WarehouseTable) -> str:
    key_sum = " + ".join(
        f"coalesce(sum({c}), 0)" for c in table.columns if c.endswith("_key")
    )
    money_column = next(
        (name for name, data_type in table.fields.items() if data_type == MONEY), "0"
    )
    return f"({key_sum})::DECIMAL(38, 0) AS key_sum, {total(money_column)} AS money_sum"


def _totals_sql(version: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, count(*) AS row_count, {_control_sums_sql(table)}
            FROM {version}_{table.name}"""
        for table in model.WAREHOUSE_TABLES
    )


WITH_LOADED = f"WITH {full_load_ctes('old', 'oltp')}"
_WITH_SYNCED = f"{WITH_LOADED}, {CURRENT_CTES}, {_merge_ctes('new', 'now', 'old')}"

LOADED_CUSTOMERS = f"{WITH_LOADED} FROM old_dim_customer"
LOADED_STAFF = f"{WITH_LOADED} FROM old_dim_staff"
LOADED_TABLES = f"{WITH_LOADED} FROM old_dim_table"
LOADED_SERVICES = f"{WITH_LOADED} FROM old_dim_service"
LOADED_DATES = f"{WITH_LOADED} FROM old_dim_date"
LOADED_SESSIONS = f"{WITH_LOADED} FROM old_fact_session"
LOADED_PAYMENTS = f"{WITH_LOADED} FROM old_fact_payment"
LOADED_BRIDGE = f"{WITH_LOADED} FROM old_fact_session_service"
LOADED_TOTALS = f"{WITH_LOADED} {_totals_sql('old')}"

SYNCED_CUSTOMERS = f"{_WITH_SYNCED} FROM new_dim_customer"
SYNCED_STAFF = f"{_WITH_SYNCED} FROM new_dim_staff"
SYNCED_TABLES = f"{_WITH_SYNCED} FROM new_dim_table"
SYNCED_SERVICES = f"{_WITH_SYNCED} FROM new_dim_service"
SYNCED_DATES = f"{_WITH_SYNCED} FROM new_dim_date"
SYNCED_SESSIONS = f"{_WITH_SYNCED} FROM new_fact_session"
SYNCED_PAYMENTS = f"{_WITH_SYNCED} FROM new_fact_payment"
SYNCED_BRIDGE = f"{_WITH_SYNCED} FROM new_fact_session_service"

BOOTSTRAPPED_TOTALS = (
    f"WITH {CURRENT_CTES}, {full_load_ctes('new', 'now')} {_totals_sql('new')}"
)

_MERGE_METRICS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action NOT IN ('inserted', 'retained')) AS matched,
           (SELECT count(*) FROM old_{table.name}) - count(*) FILTER (action <> 'inserted')
               AS deleted,
           {_control_sums_sql(table)}, {_dangling("new", table)} AS dangling, (FROM new_outcome) AS published
    FROM new_{table.name}""" for table in model.WAREHOUSE_TABLES)

_LOADED_MID_MARCH = f"""
WITH {changed_table_ctes("mid", "changed_at < '2025-03-15'")}, {full_load_ctes("old", "mid")}, {CURRENT_CTES}"""

SYNC_REPORT = _WITH_SYNCED + _MERGE_METRICS
SYNC_CHANGES = f"SELECT * EXCLUDE (matched) FROM ({SYNC_REPORT})"

RESTATEMENT_REPORT = f"""
{_LOADED_MID_MARCH}, {_merge_ctes("new", "now", "old", restate=True)} {_MERGE_METRICS}"""


def _sync_run_ctes(run_no: int, condition: str) -> str:
    """Build the CTEs for sync attempt ``try<run_no>`` and the current version after it, ``v<run_no>``."""
    version_ctes = [
        f"""v{run_no}_{table.name} AS MATERIALIZED (
            SELECT * EXCLUDE (action) FROM try{run_no}_{table.name} WHERE (FROM try{run_no}_outcome)
            UNION ALL FROM v{run_no - 1}_{table.name} WHERE NOT (FROM try{run_no}_outcome))"""
        for table in model.WAREHOUSE_TABLES
    ]
    merge_sql = _merge_ctes(
        f"try{run_no}", f"source{run_no}", *(f"v{n}" for n in range(run_no))
    )
    return ",".join(
        [changed_table_ctes(f"source{run_no}", condition), merge_sql, *version_ctes]
    )


REPEATED_SYNC_TOTALS = f"""
WITH {full_load_ctes("v0", "oltp")},
     {_sync_run_ctes(1, "changed_at < '2025-03-10'")}, {_sync_run_ctes(2, "changed_at < '2025-03-20'")},
     {_sync_run_ctes(3, "true")}
""" + " UNION ALL ".join(
    f"SELECT {n} AS run_no, *, (FROM try{n}_outcome) AS published FROM ({_totals_sql(f'v{n}')})"
    for n in (1, 2, 3)
)


def _child_counts_sql(version: str) -> str:
    return f"""(
        SELECT table_name, parent_key, count(*) AS children FROM (
            SELECT unnest(['dim_customer', 'dim_staff', 'dim_table']) AS table_name,
                   unnest([customer_key, staff_key, table_key]) AS parent_key
            FROM {version}_fact_session
            UNION ALL SELECT unnest(['dim_service', 'fact_session']),
                             unnest([service_key, session_key])
            FROM {version}_fact_session_service
            UNION ALL SELECT 'fact_session', session_key FROM {version}_fact_payment
        ) GROUP BY ALL)"""


_DELETED_PARENTS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.surrogate_key} AS parent_key,
               {table.business_key[0]} AS business_id
        FROM old_{table.name} ANTI JOIN new_{table.name} USING ({table.surrogate_key})"""
    for table in (*model.ENTITY_DIMENSIONS, model.FACT_SESSION)
)

RESTRICTED_DELETES = f"""
{_LOADED_MID_MARCH}, {_merge_ctes("new", "now", "old")}
SELECT table_name, business_id, b.children AS children_before,
       coalesce(a.children, 0) AS children_after, a.children IS NOT NULL AS blocked
FROM ({_DELETED_PARENTS})
JOIN {_child_counts_sql("old")} b USING (table_name, parent_key)
LEFT JOIN {_child_counts_sql("new")} a USING (table_name, parent_key)
"""


def _preview_sql(table: WarehouseTable) -> str:
    (key,) = table.business_key
    changed_columns = ", ".join(
        f"if(t.{key} = s.{key} AND t.{c} IS DISTINCT FROM s.{c}, '{c}', NULL)"
        for c in table.values
    )
    return f"""
    SELECT '{table.name}' AS table_name, coalesce(t.{key}, s.{key}) AS business_id,
           CASE WHEN t.{key} IS NULL THEN 'source_only' WHEN s.{key} IS NULL THEN 'target_only'
                ELSE 'matched' END AS label,
           list_sort(list_distinct([{changed_columns}])) AS changed_columns
    FROM old_{table.name} t FULL JOIN new_{table.name} s ON t.{key} = s.{key}"""


DIMENSION_PREVIEW = _WITH_SYNCED + " UNION ALL ".join(
    map(_preview_sql, model.ENTITY_DIMENSIONS)
)

SESSION_MART = f"""
WITH {FACTS_CTE}, used AS (FROM oltp_session_services JOIN oltp_services USING (serviceid))
SELECT sessionid AS session_id, start_month, customername AS customer_name,
       staffname AS staff_name, typename AS table_type, amountbilled AS amount_billed,
       (SELECT count(*) FROM oltp_payments WHERE sessionid = f.sessionid) AS payments,
       (SELECT {total("paymentamount")} FROM oltp_payments
        WHERE sessionid = f.sessionid AND {PAID}) AS paid,
       (SELECT coalesce(list_sort(list(servicename)), []) FROM used
        WHERE sessionid = f.sessionid AND servicename IS NOT NULL) AS service_names,
       (SELECT {total("servicecost")} FROM used WHERE sessionid = f.sessionid) AS service_total
FROM facts f
"""

UNLOADED_ROWS = """
WITH judged AS (
    SELECT sessionid, amountbilled,
           CASE WHEN c.customerid IS NULL THEN 'no_customer'
                WHEN t.tablenumber IS NULL THEN 'no_table'
                WHEN y.tabletypeid IS NULL THEN 'no_table_type'
                WHEN m.staffid IS NULL THEN 'no_staff'
           END AS reason
    FROM oltp_sessions LEFT JOIN oltp_customers c USING (customerid)
    LEFT JOIN oltp_staff m USING (staffid) LEFT JOIN oltp_tables t USING (tablenumber)
    LEFT JOIN oltp_table_types y USING (tabletypeid)
)
FROM (
    SELECT 'oltp_sessions' AS table_name, sessionid::TEXT AS row_key, reason, amountbilled AS amount
    FROM judged
    UNION ALL
    SELECT 'oltp_payments', paymentid::TEXT,
           CASE WHEN j.sessionid IS NULL THEN 'no_session'
                WHEN j.reason IS NOT NULL THEN 'session_dropped' END, paymentamount
    FROM oltp_payments LEFT JOIN judged j USING (sessionid)
    UNION ALL
    SELECT 'oltp_session_services', l.sessionid || ',' || l.serviceid,
           CASE WHEN j.sessionid IS NULL THEN 'no_session'
                WHEN j.reason IS NOT NULL THEN 'session_dropped'
                WHEN v.serviceid IS NULL THEN 'no_service' END, servicecost
    FROM oltp_session_services l LEFT JOIN judged j USING (sessionid)
    LEFT JOIN oltp_services v USING (serviceid)
) WHERE reason IS NOT NULL
"""


def _fact_values_sql(source: str, version: str) -> str:
    is_fact = f"sessionid IN (SELECT session_id FROM {version}_fact_session)"
    return f"""(
        SELECT 'fact_session' AS table_name, sessionid::TEXT AS row_key,
               unnest(['customerid', 'tablenumber', 'staffid', 'start_date', 'end_date',
                       'amountbilled']) AS attribute,
               unnest([customerid::TEXT, tablenumber::TEXT, staffid::TEXT, starttime::DATE::TEXT,
                       endtime::DATE::TEXT, amountbilled::TEXT]) AS value
        FROM {source}_sessions WHERE {is_fact}
        UNION ALL
        SELECT 'fact_payment', paymentid::TEXT,
               unnest(['sessionid', 'paymentdate', 'paymentamount', 'paymentstatus']),
               unnest([sessionid::TEXT, paymentdate::TEXT, paymentamount::TEXT, paymentstatus])
        FROM {source}_payments WHERE {is_fact}
        UNION ALL
        SELECT 'fact_session_service', sessionid || ',' || serviceid, 'servicecost',
               servicecost::TEXT
        FROM {source}_session_services JOIN {source}_services USING (serviceid) WHERE {is_fact})"""


FROZEN_VALUES = f"""{_WITH_SYNCED}
SELECT table_name, row_key, attribute, a.value AS frozen_value, b.value AS current_value
FROM {_fact_values_sql("oltp", "old")} a JOIN {_fact_values_sql("now", "new")} b
USING (table_name, row_key, attribute)
WHERE a.value IS DISTINCT FROM b.value
"""
