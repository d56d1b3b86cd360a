"""Staging schemas for the flat export: one row per session, service and payment, with no constraints."""

from starloom.model.table import DOUBLE, ID, MONEY, TEXT, Table

EXPORT_ROWS = Table(
    "export_rows",
    {
        "session_id": ID,
        "customer_name": TEXT,
        "customer_email": TEXT,
        "customer_phone": TEXT,
        "staff_name": TEXT,
        "staff_role": TEXT,
        "table_number": ID,
        "table_type": TEXT,
        "hourly_rate": MONEY,
        "start_time": TEXT,
        "end_time": TEXT,
        "total_time_hours": DOUBLE,
        "amount_billed": MONEY,
        "service_name": TEXT,
        "service_cost": MONEY,
        "payment_date": TEXT,
        "payment_amount": MONEY,
        "payment_status": TEXT,
    },
)

EXPORT_LINES = Table(
    "export_lines",
    {"line_id": ID, "file_name": TEXT, "line_text": TEXT},
    primary_key=("line_id",),
)

TIME_COLUMNS = ("start_time", "end_time", "payment_date")

# Export columns that identify a customer, staff member, table, table type and service.
NATURAL_KEYS = (
    "customer_email",
    "staff_name",
    "table_number",
    "table_type",
    "service_name",
)

# Maps each export column to its target operational column.
EXPORT_COLUMN_MAPPING = {
    "session_id": "sessionid",
    "customer_name": "customername",
    "customer_email": "customeremail",
    "customer_phone": "customerphone",
    "staff_name": "staffname",
    "staff_role": "staffrole",
    "table_number": "tablenumber",
    "table_type": "typename",
    "hourly_rate": "hourlyrate",
    "start_time": "starttime",
    "end_time": "endtime",
    "total_time_hours": "totaltimehours",
    "amount_billed": "amountbilled",
    "service_name": "servicename",
    "service_cost": "servicecost",
    "payment_date": "paymentdate",
    "payment_amount": "paymentamount",
    "payment_status": "paymentstatus",
}
