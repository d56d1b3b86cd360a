"""Common table expressions shared by the DuckDB queries of several packages."""

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.model.table import OperationalTable

PAID = "lower(trim(paymentstatus, ' ')) = 'paid'"

FACTS_CTE = """
facts AS (
    SELECT s.*, t.tabletypeid, y.typename, c.customername, m.staffname, m.staffrole,
           s.starttime::DATE AS start_date, strftime(s.starttime, '%Y%m')::INT AS start_month
    FROM oltp_sessions s, oltp_customers c, oltp_staff m, oltp_tables t, oltp_table_types y
    WHERE c.customerid = s.customerid AND m.staffid = s.staffid
      AND t.tablenumber = s.tablenumber AND y.tabletypeid = t.tabletypeid
)"""


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(20, 2)"


def date_key(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y%m%d')::INT"


def seconds_between_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) * 0.000001)::BIGINT"


def parse_timestamp_sql(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    is_parseable = f"regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {is_parseable} THEN try_cast({text} AS TIMESTAMP) END"


def table_changes_sql(table: OperationalTable) -> str:
    """Return a subquery of the table's deduplicated changes with a non-null primary key."""
    not_null_filters = [f"{column} IS NOT NULL" for column in table.primary_key]
    condition = " AND ".join([f"table_name = '{table.feed_name}'", *not_null_filters])
    return f"(SELECT DISTINCT * FROM oltp_changes WHERE {condition})"


def changed_table_ctes(prefix: str, condition: str = "true") -> str:
    """Build a ``<prefix>_<table>`` CTE per operational table with the matching changes applied."""

    def build_cte(table: OperationalTable) -> str:
        key = ", ".join(table.primary_key)
        columns = ", ".join([*table.primary_key, *table.values])
        return f"""
        {prefix}_{table.name} AS (
            SELECT {columns}, modifiedon, change_id FROM (
                SELECT {columns}, changed_at AS modifiedon, change_id, op
                FROM {table_changes_sql(table)} WHERE {condition}
                UNION ALL SELECT {columns}, modifiedon, NULL, 'U' FROM {table.feed_name}
            )
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_id DESC NULLS LAST) = 1
                AND op <> 'D'
        )"""

    return ",".join(map(build_cte, OPERATIONAL_TABLES))


def key_checks_sql(prefix: str) -> str:
    """Return a query counting ``bad_rows`` per constraint on the ``<prefix>_<table>`` tables."""
    return " UNION ALL ".join(
        _table_key_checks_sql(prefix, table) for table in OPERATIONAL_TABLES
    )


def _table_key_checks_sql(prefix: str, table: OperationalTable) -> str:
    def is_duplicate(columns: str) -> str:
        return f"count(*) OVER (PARTITION BY {columns}) > 1"

    key = ",".join(table.primary_key)
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.primary_key)
    checks = [("primary", key, f"{is_duplicate(key)} OR {has_null_key}")]
    checks += [("unique", column, is_duplicate(column)) for column in table.unique]
    for column, parent in table.foreign_keys.items():
        parent_exists = (
            f"EXISTS (FROM {prefix}_{parent.name} p WHERE p.{column} = c.{column})"
        )
        checks.append(
            ("foreign", column, f"{column} IS NOT NULL AND NOT {parent_exists}")
        )
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{kind}' AS kind, '{columns}' AS column_names,
                   count(*) AS bad_rows
            FROM (SELECT {is_violation} AS bad FROM {prefix}_{table.name} c) WHERE bad"""
        for kind, columns, is_violation in checks
    )


CURRENT_CTES = changed_table_ctes("now")
