"""Build the candidate rows for each normalised table from the flat export.

Every builder returns the table's columns, excluding the audit timestamp, plus a ``reason`` that is
null for valid rows. If a key has multiple versions, all of them are rejected, because keeping one
would hide the conflict. Builders take the export, the result of ``assign_entity_ids`` extended
with the payment ids, and the tables loaded so far.
"""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, isnull, lit

from starloom.functions.columns import (
    any_of,
    first_matching_name,
    all_not_null,
    renamed,
)
from starloom.functions.text import normalise_text, too_long
from starloom.functions.times import date_of, parse_timestamp
from starloom.model.operational import (
    CUSTOMERS,
    PAYMENTS,
    SERVICES,
    SESSION_SERVICES,
    SESSIONS,
    STAFF,
    TABLE_TYPES,
    TABLES,
)
from starloom.model.staging import EXPORT_COLUMN_MAPPING
from starloom.model.table import OperationalTable
from starloom.operators.frames import Tables
from starloom.operators.groups import join_groups, with_group_aggregates
from starloom.operators.numbering import number_rows, rank_keys
from starloom.runtime.parallel import map_concurrently
from starloom.runtime.scratch import materialise

# The export identifies these entities only by natural key. The surrogate id is that key's rank.
NATURAL_KEYS = {
    CUSTOMERS: "customeremail",
    STAFF: "staffname",
    TABLE_TYPES: "typename",
    SERVICES: "servicename",
}

_VERSIONS = "entity_versions"
_TABLE_COLUMNS = ["tablenumber", "typename", "hourlyrate"]


def with_normalised_column_names(export: DataFrame) -> DataFrame:
    """Rename the export's columns to match the normalised tables, as the builders expect."""
    return export.select(*renamed(EXPORT_COLUMN_MAPPING))


def entity_versions(export: DataFrame, table: OperationalTable) -> DataFrame:
    """Return the export's distinct attribute combinations for one entity type."""
    return (
        export.filter(all_not_null(NATURAL_KEYS[table]))
        .select(*table.values)
        .distinct()
    )


def entity_reject_reason(table: OperationalTable) -> Column:
    """Return an aggregate over an entity's versions giving its reject reason, or null if valid."""
    return first_matching_name(
        conflicting_versions=count("*") > 1,
        too_long=bool_or(too_long(table.max_lengths)),
    )


def assign_ids(
    export: DataFrame, table: OperationalTable, caseless: bool = False
) -> DataFrame:
    """Assign surrogate ids to payments or to one entity type's natural keys, including rejects.

    Each natural key also carries its reject ``reason``, so child tables get both in one lookup.
    """

    def sort_key(column: str) -> Column:
        return (
            normalise_text(column)
            if caseless and column in table.max_lengths
            else col(column)
        )

    (id_column,) = table.primary_key
    if table is PAYMENTS:
        # Dates are still strings here, so payments at different times on one day stay distinct.
        payments = (
            export.filter(all_not_null("paymentdate")).select(*table.values).distinct()
        )
        return number_rows(
            payments, [sort_key(column) for column in table.values], id_column
        )
    key = NATURAL_KEYS[table]
    reason = entity_reject_reason(table)
    return rank_keys(
        entity_versions(export, table), key, id_column, sort_key(key), reason=reason
    )


def assign_entity_ids(
    export: DataFrame, tables: Collection[OperationalTable], caseless: bool = False
) -> dict[str, DataFrame]:
    """Run ``assign_ids`` for each of ``tables`` that has a natural key, scanning the export once.

    The scan materialises all distinct entity versions, which builders read instead of the export.
    """
    entity_tables = [table for table in NATURAL_KEYS if table in tables]
    grouping_sets = [
        _TABLE_COLUMNS if table is TABLE_TYPES else table.values
        for table in entity_tables
    ]
    columns = [column for grouping_set in grouping_sets for column in grouping_set]
    versions = materialise(
        export.groupingSets(grouping_sets, *columns).count().drop("count")
    )
    ids = map_concurrently(
        export.sparkSession,
        entity_tables,
        lambda table: assign_ids(versions, table, caseless),
    )
    return {_VERSIONS: versions} | {
        table.name: id_lookup for table, id_lookup in ids.items()
    }


def _build_entities(
    table: OperationalTable, export: DataFrame, ids: Tables, loaded: Tables
) -> DataFrame:
    if table.values == [NATURAL_KEYS[table]]:
        return ids[table.name]
    return entity_versions(ids[_VERSIONS], table).join(
        ids[table.name], NATURAL_KEYS[table]
    )


def _tables(export: DataFrame, ids: Tables, loaded: Tables) -> DataFrame:
    versions = (
        ids[_VERSIONS]
        .filter(all_not_null("tablenumber", "typename"))
        .select(*_TABLE_COLUMNS)
    )
    reason = first_matching_name(
        conflicting_versions=col("versions") > 1, type_rejected=isnotnull("reason")
    )
    return (
        with_group_aggregates(versions, ["tablenumber"], versions=count("*"))
        .join(ids[TABLE_TYPES.name], "typename")
        .select("tablenumber", "tabletypeid", "hourlyrate", reason.alias("reason"))
    )


def _sessions(export: DataFrame, ids: Tables, loaded: Tables) -> DataFrame:
    time_columns = {"start_text": "starttime", "end_text": "endtime"}
    parse_failed = any_of(
        isnotnull(raw) & isnull(parsed) for raw, parsed in time_columns.items()
    )
    versions = (
        export.filter(all_not_null("customeremail", "staffname"))
        .withColumnsRenamed({parsed: raw for raw, parsed in time_columns.items()})
        .withColumns(
            {parsed: parse_timestamp(raw) for raw, parsed in time_columns.items()}
        )
        .groupBy(
            "sessionid",
            "customeremail",
            "staffname",
            "tablenumber",
            *time_columns.values(),
            "totaltimehours",
            "amountbilled",
        )
        .agg(bool_or(parse_failed).alias("unreadable"))
    )
    # Both sides of this join read every column of the versions, so Spark computes them only once.
    invalid_sessions = (
        versions.groupBy("sessionid")
        .agg(
            count("*").alias("versions"), bool_or("unreadable").alias("any_unreadable")
        )
        .filter("versions > 1 OR any_unreadable")
    )
    valid_tables = _tables(export, ids, loaded).filter(isnull("reason"))
    reason = first_matching_name(
        missing_key=isnull("sessionid"),
        unreadable_time=col("unreadable"),
        conflicting_versions=isnotnull("versions"),
        customer_rejected=isnotnull("customer_reason"),
        staff_rejected=isnotnull("staff_reason"),
        table_not_loaded=isnotnull("tablenumber") & isnull("tabletypeid"),
    )
    return (
        join_groups(versions, invalid_sessions, ["sessionid"], "left")
        .join(
            ids[CUSTOMERS.name].withColumnRenamed("reason", "customer_reason"),
            "customeremail",
        )
        .join(ids[STAFF.name].withColumnRenamed("reason", "staff_reason"), "staffname")
        .join(valid_tables.select("tablenumber", "tabletypeid"), "tablenumber", "left")
        .select("sessionid", *SESSIONS.values, reason.alias("reason"))
    )


def _build_links(export: DataFrame, ids: Tables, loaded: Tables) -> DataFrame:
    links = (
        export.filter(all_not_null("servicename"))
        .select("sessionid", "servicename")
        .distinct()
    )
    reason = first_matching_name(
        missing_key=isnull("sessionid"),
        session_not_loaded=col("orphan"),
        service_rejected=isnotnull("reason"),
    )
    return _mark_orphans(links.join(ids[SERVICES.name], "servicename"), loaded).select(
        "sessionid", "serviceid", reason.alias("reason")
    )


def _payments(export: DataFrame, ids: Tables, loaded: Tables) -> DataFrame:
    payments = ids[PAYMENTS.name].withColumn(
        "paymentdate", date_of(parse_timestamp("paymentdate"))
    )
    reason = first_matching_name(
        unreadable_time=isnull("paymentdate"),
        too_long=too_long(PAYMENTS.max_lengths),
        session_not_loaded=col("orphan"),
    )
    return _mark_orphans(payments, loaded).select(
        "paymentid", *PAYMENTS.values, reason.alias("reason")
    )


def _mark_orphans(child_rows: DataFrame, loaded: Tables) -> DataFrame:
    """Add an ``orphan`` flag that is true if the row references a session that was not loaded."""
    sessions = loaded[SESSIONS.name].select("sessionid", lit(False).alias("orphan"))
    joined = child_rows.join(sessions, "sessionid", "left")
    return joined.withColumn("orphan", coalesce("orphan", isnotnull("sessionid")))


BUILDERS: dict[OperationalTable, Callable[[DataFrame, Tables, Tables], DataFrame]] = {
    **{table: partial(_build_entities, table) for table in NATURAL_KEYS},
    TABLES: _tables,
    SESSIONS: _sessions,
    SESSION_SERVICES: _build_links,
    PAYMENTS: _payments,
}
