"""Source-to-target transformations from the operational tables to each warehouse table.

The full load and the sync share these row builders. Each takes the operational tables and the
warehouse tables written so far, and returns the target's columns without its own surrogate key.

Lookups are inner joins, so a row with a null or unmatched foreign key produces no fact. Both sides
of a lookup grow with the data, so no join hints are used. Spark broadcasts a stored dimension whose
files are small, and otherwise splits skewed keys, such as the walk-in account, at run time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, dayofmonth, explode, month, year

from starloom.functions.times import date_key, date_of
from starloom.model import operational
from starloom.model import warehouse as model
from starloom.model.table import WarehouseTable
from starloom.operators.frames import Tables
from starloom.operators.groups import join_groups

# Maps each warehouse table to its operational source table.
SOURCE_TABLES = {
    model.DIM_CUSTOMER: operational.CUSTOMERS,
    model.DIM_STAFF: operational.STAFF,
    model.DIM_TABLE: operational.TABLES,
    model.DIM_SERVICE: operational.SERVICES,
    model.FACT_SESSION: operational.SESSIONS,
    model.FACT_PAYMENT: operational.PAYMENTS,
    model.FACT_SESSION_SERVICE: operational.SESSION_SERVICES,
}


def customer_rows(source: Tables, warehouse: Tables) -> DataFrame:
    return source["customers"].selectExpr(
        "customerid AS customer_id",
        "customername AS customer_name",
        "customeremail AS customer_email",
        "customerphone AS customer_phone",
    )


def staff_rows(source: Tables, warehouse: Tables) -> DataFrame:
    return source["staff"].selectExpr(
        "staffid AS staff_id", "staffname AS staff_name", "staffrole AS staff_role"
    )


def table_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Build playing-table rows, denormalised with the table type name."""
    tables_with_types = join_groups(
        source["tables"], source["table_types"], ["tabletypeid"]
    )
    return tables_with_types.selectExpr(
        "tablenumber AS table_number",
        "typename AS table_type",
        "hourlyrate AS hourly_rate",
    )


def service_rows(source: Tables, warehouse: Tables) -> DataFrame:
    return source["services"].selectExpr(
        "serviceid AS service_id",
        "servicename AS service_name",
        "servicecost AS service_cost",
    )


def date_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Build a row for each session start, session end and payment date, even if no fact uses it."""
    session_dates = source["sessions"].select(
        explode(array(date_of("starttime"), date_of("endtime")))
    )
    return build_date_dimension(
        session_dates.union(source["payments"].select("paymentdate"))
    )


def build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build date dimension rows from a single date column, dropping duplicates and nulls."""
    full_date = col("full_date")
    distinct_dates = dates.toDF("full_date").dropna().distinct()
    return distinct_dates.select(
        date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("cal_year"),
        month(full_date).alias("cal_month"),
        dayofmonth(full_date).alias("cal_day"),
    )


def session_rows(source: Tables, warehouse: Tables) -> DataFrame:
    sessions = source["sessions"].select(
        col("sessionid").alias("session_id"),
        "customerid",
        "tablenumber",
        "staffid",
        date_key("starttime").alias("start_date_key"),
        date_key("endtime").alias("end_date_key"),
        col("totaltimehours").alias("total_time_hours"),
        col("amountbilled").alias("amount_billed"),
    )
    return with_surrogate_keys(
        sessions,
        warehouse,
        customerid=model.DIM_CUSTOMER,
        tablenumber=model.DIM_TABLE,
        staffid=model.DIM_STAFF,
    )


def payment_rows(source: Tables, warehouse: Tables) -> DataFrame:
    payments = source["payments"].select(*payment_columns())
    return with_surrogate_keys(payments, warehouse, session_id=model.FACT_SESSION)


def payment_columns() -> list[Column]:
    """Return the payment columns aliased to their warehouse names, before the session key lookup."""
    return [
        col("paymentid").alias("payment_id"),
        col("sessionid").alias("session_id"),
        date_key("paymentdate").alias("payment_date_key"),
        col("paymentamount").alias("payment_amount"),
        col("paymentstatus").alias("payment_status"),
    ]


def bridge_rows(source: Tables, warehouse: Tables) -> DataFrame:
    """Build session-service bridge rows with the current cost from the service dimension."""
    services = warehouse[model.DIM_SERVICE.name].withColumnRenamed(
        "service_id", "serviceid"
    )
    links = with_surrogate_keys(
        source["session_services"], warehouse, sessionid=model.FACT_SESSION
    )
    return links.join(services, "serviceid").select(*model.FACT_SESSION_SERVICE.columns)


def with_surrogate_keys(
    rows: DataFrame, warehouse: Tables, **parents: WarehouseTable
) -> DataFrame:
    """Replace each business key column named in ``parents`` with the parent table's surrogate key."""
    for column, parent in parents.items():
        key_lookup = warehouse[parent.name].select(
            *parent.business_key, parent.surrogate_key
        )
        rows = rows.join(key_lookup.toDF(column, parent.surrogate_key), column).drop(
            column
        )
    return rows


ROW_BUILDERS: dict[WarehouseTable, Callable[[Tables, Tables], DataFrame]] = {
    model.DIM_CUSTOMER: customer_rows,
    model.DIM_STAFF: staff_rows,
    model.DIM_TABLE: table_rows,
    model.DIM_SERVICE: service_rows,
    model.DIM_DATE: date_rows,
    model.FACT_SESSION: session_rows,
    model.FACT_PAYMENT: payment_rows,
    model.FACT_SESSION_SERVICE: bridge_rows,
}
