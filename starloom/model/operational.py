"""Schemas for the eight normalised operational tables and their change data capture (CDC) feed."""

from pyspark.sql.types import VarcharType

from starloom.model.table import (
    DATE,
    DOUBLE,
    ID,
    MONEY,
    TEXT,
    TIME,
    OperationalTable,
    Table,
)

CUSTOMERS = OperationalTable(
    "customers",
    {
        "customerid": ID,
        "customername": VarcharType(255),
        "customeremail": VarcharType(255),
        "customerphone": VarcharType(50),
        "modifiedon": TIME,
    },
    primary_key=("customerid",),
    unique=("customeremail",),
)

STAFF = OperationalTable(
    "staff",
    {
        "staffid": ID,
        "staffname": VarcharType(255),
        "staffrole": VarcharType(100),
        "modifiedon": TIME,
    },
    primary_key=("staffid",),
)

TABLE_TYPES = OperationalTable(
    "table_types",
    {"tabletypeid": ID, "typename": VarcharType(50), "modifiedon": TIME},
    primary_key=("tabletypeid",),
    unique=("typename",),
    tracked=False,
)

TABLES = OperationalTable(
    "tables",
    {"tablenumber": ID, "tabletypeid": ID, "hourlyrate": MONEY, "modifiedon": TIME},
    primary_key=("tablenumber",),
    foreign_keys={"tabletypeid": TABLE_TYPES},
)

SERVICES = OperationalTable(
    "services",
    {
        "serviceid": ID,
        "servicename": VarcharType(100),
        "servicecost": MONEY,
        "modifiedon": TIME,
    },
    primary_key=("serviceid",),
)

SESSIONS = OperationalTable(
    "sessions",
    {
        "sessionid": ID,
        "customerid": ID,
        "tablenumber": ID,
        "staffid": ID,
        "starttime": TIME,
        "endtime": TIME,
        "totaltimehours": DOUBLE,
        "amountbilled": MONEY,
        "modifiedon": TIME,
    },
    primary_key=("sessionid",),
    foreign_keys={"customerid": CUSTOMERS, "tablenumber": TABLES, "staffid": STAFF},
)

SESSION_SERVICES = OperationalTable(
    "session_services",
    {"sessionid": ID, "serviceid": ID, "modifiedon": TIME},
    primary_key=("sessionid", "serviceid"),
    foreign_keys={"sessionid": SESSIONS, "serviceid": SERVICES},
    tracked=False,
)

PAYMENTS = OperationalTable(
    "payments",
    {
        "paymentid": ID,
        "sessionid": ID,
        "paymentdate": DATE,
        "paymentamount": MONEY,
        "paymentstatus": VarcharType(50),
        "modifiedon": TIME,
    },
    primary_key=("paymentid",),
    foreign_keys={"sessionid": SESSIONS},
)

OPERATIONAL_TABLES = (
    CUSTOMERS,
    STAFF,
    TABLE_TYPES,
    TABLES,
    SERVICES,
    SESSIONS,
    SESSION_SERVICES,
    PAYMENTS,
)

MAX_LENGTHS = {
    column: limit
    for table in OPERATIONAL_TABLES
    for column, limit in table.max_lengths.items()
}

# One record per changed row: the full after-image, or only the key for a delete (op "D").
CHANGE_FEED = Table(
    "oltp_changes",
    {
        "change_id": ID,
        "table_name": TEXT,
        "op": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
        **{
            column.name: column.dataType
            for table in OPERATIONAL_TABLES
            for column in table.schema
            if column.name != table.stamp
        },
        "modifiedon": TIME,
    },
)
