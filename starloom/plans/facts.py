"""Session facts for jobs that do not need surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from starloom.functions.times import date_of, month_key
from starloom.operators.frames import Tables


def session_facts(source: Tables) -> DataFrame:
    """Return the sessions whose customer, staff member, table and table type all exist.

    Each row includes the joined attributes plus ``start_date`` and ``start_month``. Column pruning
    means Spark reads and shuffles only the columns used downstream.

    ``tables`` is joined last because jobs group by customer or staff member, and Spark does not
    split the skewed partitions of a join whose partitioning is reused by the next step.
    """

    def drop_audit_column(table_name: str) -> DataFrame:
        return source[table_name].drop("modifiedon")

    return (
        drop_audit_column("sessions")
        .join(drop_audit_column("customers"), "customerid")
        .join(drop_audit_column("staff"), "staffid")
        .join(
            drop_audit_column("tables").join(
                drop_audit_column("table_types"), "tabletypeid"
            ),
            "tablenumber",
        )
        .withColumns(
            {"start_date": date_of("starttime"), "start_month": month_key("starttime")}
        )
    )


def dated_facts(source: Tables) -> DataFrame:
    """Return the session facts with a non-null start time."""
    return session_facts(source).filter(isnotnull("starttime"))
