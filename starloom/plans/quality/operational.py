"""Data quality checks and audits for the normalised operational tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnull, lit

from starloom.functions.columns import first_matching_name, row_key
from starloom.functions.money import TOTAL_TYPE, amount_or_zero
from starloom.functions.text import normalise_text
from starloom.functions.times import seconds_between
from starloom.model.operational import OPERATIONAL_TABLES
from starloom.operators.constraints import (
    FOREIGN,
    UNIQUE,
    build_constraint_report,
    get_constraints,
    materialise_keys,
    find_violating_rows,
)
from starloom.operators.frames import Tables, union_all
from starloom.operators.intervals import find_overlapping_pairs
from starloom.operators.numbering import rank_keys
from starloom.operators.verification import count_violations
from starloom.runtime.parallel import map_concurrently


def key_violation_report(spark: SparkSession, source: Tables) -> DataFrame:
    """Count the rows that violate each primary, unique and foreign key constraint."""
    constraints = get_constraints(OPERATIONAL_TABLES)
    return build_constraint_report(
        spark, constraints, count_violations(source, constraints)
    )


def find_caseless_duplicates(source: Tables) -> DataFrame:
    """Find duplicate values in unique columns, ignoring case and trailing spaces.

    Nulls compare as equal, so multiple nulls in a column count as duplicates.
    """
    return union_all(
        source[constraint.table.name]
        .groupBy(
            lit(*constraint.columns).alias("column_name"),
            normalise_text(*constraint.columns).alias("folded_value"),
        )
        .agg(
            count("*").alias("row_count"),
            F.min(*constraint.table.primary_key).alias("first_id"),
            F.max(*constraint.table.primary_key).alias("last_id"),
        )
        .filter("row_count > 1")
        for constraint in get_constraints(OPERATIONAL_TABLES, UNIQUE)
    )


def find_orphaned_rows(source: Tables) -> DataFrame:
    """Return one row for each foreign key reference with no parent row."""
    key_tables = materialise_keys(source, OPERATIONAL_TABLES)
    return union_all(
        find_violating_rows(key_tables, constraint).select(
            lit(constraint.table.feed_name).alias("table_name"),
            row_key(constraint.table.primary_key).alias("row_key"),
            lit(*constraint.columns).alias("column_name"),
            col(*constraint.columns).alias("missing_id"),
        )
        for constraint in get_constraints(OPERATIONAL_TABLES, FOREIGN)
    )


def rank_id_shift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare ids assigned by email rank between two versions of the customers table.

    ``now_points_to`` is the customer that a fact still holding the old id would resolve to.
    """
    dfs_by_id_column = {"old_id": before_df, "new_id": after_df}

    def rank_emails(id_column: str) -> DataFrame:
        return rank_keys(
            dfs_by_id_column[id_column].selectExpr("customeremail AS email").dropna(),
            "email",
            id_column,
        )

    old_ids_df, new_ids_df = map_concurrently(
        before_df.sparkSession, dfs_by_id_column, rank_emails
    ).values()
    status = first_matching_name(
        added=isnull("old_id"),
        removed=isnull("new_id"),
        stable=col("old_id") == col("new_id"),
        shifted=lit(True),
    )
    return (
        old_ids_df.join(new_ids_df, "email", "full_outer")
        .join(new_ids_df.toDF("now_points_to", "old_id"), "old_id", "left")
        .select("email", "old_id", "new_id", "now_points_to", status.alias("status"))
    )


def find_billing_mismatches(
    source: Tables, tolerance: Decimal = Decimal("0.50")
) -> DataFrame:
    """Find bills that differ from the hourly charge plus services by more than ``tolerance``."""
    service_costs_df = (
        source["session_services"]
        .join(source["services"], "serviceid")
        .groupBy("sessionid")
        .agg(F.sum("servicecost").alias("extras"))
    )
    minutes = floor(floor(seconds_between("starttime", "endtime")) / 60).cast("long")
    expected_amount = F.round(
        col("hourlyrate") * col("minutes") / 60, 2
    ) + amount_or_zero("extras")
    return (
        source["sessions"]
        .filter("endtime >= starttime")
        .join(source["tables"], "tablenumber")
        .select("sessionid", minutes.alias("minutes"), "amountbilled", "hourlyrate")
        .join(service_costs_df, "sessionid", "left")
        .select(
            "sessionid",
            "minutes",
            "amountbilled",
            expected_amount.cast(TOTAL_TYPE).alias("expected"),
        )
        .withColumn(
            "difference", (col("amountbilled") - col("expected")).cast(TOTAL_TYPE)
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_overlapping_sessions(sessions_df: DataFrame) -> DataFrame:
    """Find pairs of closed sessions that overlap in time on the same playing table."""
    return find_overlapping_pairs(
        sessions_df, "sessionid", "tablenumber", "starttime", "endtime"
    )
