"""Warehouse star schema: five dimensions, two fact tables and a session-service bridge table."""

from starloom.model.table import (
    DATE,
    DOUBLE,
    ID,
    INT,
    MONEY,
    TEXT,
    MergePolicy,
    WarehouseTable,
)

DIM_CUSTOMER = WarehouseTable(
    "dim_customer",
    {
        "customer_key": ID,
        "customer_id": ID,
        "customer_name": TEXT,
        "customer_email": TEXT,
        "customer_phone": TEXT,
    },
    primary_key=("customer_key",),
    unique=("customer_id",),
    business_key=("customer_id",),
    policy=MergePolicy.MIRROR,
)

DIM_STAFF = WarehouseTable(
    "dim_staff",
    {"staff_key": ID, "staff_id": ID, "staff_name": TEXT, "staff_role": TEXT},
    primary_key=("staff_key",),
    unique=("staff_id",),
    business_key=("staff_id",),
    policy=MergePolicy.MIRROR,
)

DIM_TABLE = WarehouseTable(
    "dim_table",
    {"table_key": ID, "table_number": ID, "table_type": TEXT, "hourly_rate": MONEY},
    primary_key=("table_key",),
    unique=("table_number",),
    business_key=("table_number",),
    policy=MergePolicy.MIRROR,
)

DIM_SERVICE = WarehouseTable(
    "dim_service",
    {"service_key": ID, "service_id": ID, "service_name": TEXT, "service_cost": MONEY},
    primary_key=("service_key",),
    unique=("service_id",),
    business_key=("service_id",),
    policy=MergePolicy.MIRROR,
)

DIM_DATE = WarehouseTable(
    "dim_date",
    {
        "date_key": INT,
        "full_date": DATE,
        "cal_year": INT,
        "cal_month": INT,
        "cal_day": INT,
    },
    primary_key=("date_key",),
    business_key=("date_key",),
    policy=MergePolicy.UPSERT,
)

FACT_SESSION = WarehouseTable(
    "fact_session",
    {
        "session_key": ID,
        "session_id": ID,
        "customer_key": ID,
        "table_key": ID,
        "staff_key": ID,
        "start_date_key": INT,
        "end_date_key": INT,
        "total_time_hours": DOUBLE,
        "amount_billed": MONEY,
    },
    primary_key=("session_key",),
    unique=("session_id",),
    foreign_keys={
        "customer_key": DIM_CUSTOMER,
        "table_key": DIM_TABLE,
        "staff_key": DIM_STAFF,
        "start_date_key": DIM_DATE,
        "end_date_key": DIM_DATE,
    },
    business_key=("session_id",),
    policy=MergePolicy.INSERT_DELETE,
)

FACT_PAYMENT = WarehouseTable(
    "fact_payment",
    {
        "payment_key": ID,
        "payment_id": ID,
        "session_key": ID,
        "payment_date_key": INT,
        "payment_amount": MONEY,
        "payment_status": TEXT,
    },
    primary_key=("payment_key",),
    unique=("payment_id",),
    foreign_keys={"session_key": FACT_SESSION, "payment_date_key": DIM_DATE},
    business_key=("payment_id",),
    policy=MergePolicy.INSERT_DELETE,
)

FACT_SESSION_SERVICE = WarehouseTable(
    "fact_session_service",
    {"session_key": ID, "service_key": ID, "service_cost": MONEY},
    primary_key=("session_key", "service_key"),
    foreign_keys={"session_key": FACT_SESSION, "service_key": DIM_SERVICE},
    business_key=("session_key", "service_key"),
    policy=MergePolicy.INSERT_DELETE,
)

ENTITY_DIMENSIONS = (DIM_CUSTOMER, DIM_STAFF, DIM_TABLE, DIM_SERVICE)
DIMENSIONS = (*ENTITY_DIMENSIONS, DIM_DATE)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT_SESSION, FACT_PAYMENT, FACT_SESSION_SERVICE)
