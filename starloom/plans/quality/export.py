"""Diagnose why flat export rows would be rejected, using the export's own column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from starloom.functions.columns import all_matching_names, all_not_null
from starloom.functions.times import parse_timestamp
from starloom.model.operational import MAX_LENGTHS
from starloom.model.staging import EXPORT_COLUMN_MAPPING, TIME_COLUMNS
from starloom.operators.frames import union_all
from starloom.operators.groups import join_groups


def find_invalid_values(export: DataFrame) -> DataFrame:
    """Return each over-length string and unparseable timestamp with its row count."""
    invalid_conditions = {
        name: length(name) > MAX_LENGTHS[target]
        for name, target in EXPORT_COLUMN_MAPPING.items()
        if target in MAX_LENGTHS
    } | {name: parse_timestamp(name).isNull() for name in TIME_COLUMNS}
    problem = when(col("column_name").isin(*TIME_COLUMNS), "unreadable").otherwise(
        "too_long"
    )
    invalid_values = array(
        *(
            when(is_invalid, col(name))
            for name, is_invalid in invalid_conditions.items()
        )
    )
    return (
        export.select(posexplode(invalid_values).alias("column", "bad_value"))
        .dropna()
        .groupBy(
            lit(list(invalid_conditions))[col("column")].alias("column_name"),
            "bad_value",
        )
        .agg(count("*").alias("row_count"))
        .select("column_name", "bad_value", problem.alias("problem"), "row_count")
    )


def find_key_conflicts(export: DataFrame) -> DataFrame:
    """Return the natural keys with conflicting attribute values, and the columns that differ."""
    time_columns = ("start_time", "end_time")
    sessions = export.filter(_is_session()).withColumns(
        {name: parse_timestamp(name) for name in time_columns}
    )
    parent_keys = ("customer_email", "staff_name", "table_number")
    tables = export.filter(all_not_null("table_type"))
    return union_all(
        [
            _find_entity_conflicts(
                "customer",
                export,
                "customer_email",
                ["customer_name", "customer_phone"],
            ),
            _find_entity_conflicts("staff", export, "staff_name", ["staff_role"]),
            _find_entity_conflicts("service", export, "service_name", ["service_cost"]),
            _find_entity_conflicts(
                "table", tables, "table_number", ["table_type", "hourly_rate"]
            ),
            _find_entity_conflicts(
                "session",
                sessions,
                "session_id",
                [*parent_keys, *time_columns, "total_time_hours", "amount_billed"],
            ),
        ]
    )


def find_missing_parents(export: DataFrame) -> DataFrame:
    """Return the sessions and tables that are referenced but never defined, with orphan counts."""
    payment = struct("payment_date", "payment_amount", "payment_status")
    missing_sessions = _count_orphans(
        export,
        "session_id",
        defined_by=_is_session(),
        session_services=col("service_name"),
        payments=when(all_not_null("payment_date"), payment),
    )
    missing_tables = _count_orphans(
        export,
        "table_number",
        defined_by=all_not_null("table_type"),
        sessions=when(_is_session(), col("session_id")),
    )
    return missing_sessions.unionByName(missing_tables)


def _is_session() -> Column:
    """Return whether a row defines a session, which requires a customer and a staff member."""
    return all_not_null("customer_email", "staff_name")


def _find_entity_conflicts(
    entity: str, df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    conflict_conditions = {
        name: expr(f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in attributes
    }
    return (
        df.filter(all_not_null(key))
        .groupBy(key, *attributes)
        .count()
        .groupBy(key)
        .agg(
            count("*").alias("versions"),
            F.sum("count").alias("row_count"),
            all_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter("versions > 1")
        .select(
            lit(entity).alias("entity"), col(key).cast("string").alias("key_value"), "*"
        )
        .drop(key)
    )


def _count_orphans(
    export: DataFrame, parent_key: str, defined_by: Column, **child_keys: Column
) -> DataFrame:
    """Count orphans per missing parent, finding those few first to limit the distinct count."""
    rows = export.filter(all_not_null(parent_key))
    missing_parents = (
        rows.groupBy(parent_key)
        .agg(bool_or(defined_by).alias("defined"))
        .filter("NOT defined")
    )
    return (
        join_groups(rows.filter(~defined_by), missing_parents, [parent_key])
        .groupBy(col(parent_key).alias("missing_id"))
        .agg(
            *(
                count_distinct(child_key).alias(name)
                for name, child_key in child_keys.items()
            )
        )
        .unpivot("missing_id", list(child_keys), "child_table", "orphans")
        .filter("orphans > 0")
        .select("child_table", "missing_id", "orphans")
    )
