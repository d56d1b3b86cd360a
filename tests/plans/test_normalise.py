"""All names and contact details in these tests are synthetic."""

from starloom.model.operational import CUSTOMERS, OPERATIONAL_TABLES
from starloom.model.staging import EXPORT_ROWS
from starloom.plans.normalise import job, queries, sql
from starloom.plans.normalise.absorb import merge_export, id_map_table_name
from starloom.plans.normalise.customers import append_customers
from starloom.sources.store import Store, quarantine_of
from tests import hall
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.hall import LOADED_AT, format_rows

SECOND_PHONE = ",Bo,bo@example.com,555-9999" + "," * 14
UPPERCASE_EMAIL = ",Bo,BO@example.com ,555-0002" + "," * 14
WALK_IN_PAYMENT = "5" + "," * 15 + "2025-02-04,12.00,Paid"


def test_normalise_produces_expected_tables(hall_tables):
    assert {
        table.name: format_rows(hall_tables[table.name]) for table in OPERATIONAL_TABLES
    } == {
        "customers": [
            "1,Ari,ari@example.com,-",
            "2,Bo,bo@example.com,555-0002",
            "3,Cy,cy@example.com,555-0003",
        ],
        "staff": ["1,Kai,Manager", "2,Lee,Cashier"],
        "table_types": ["1,Pool", "2,Snooker"],
        "tables": ["1,1,10.00", "2,2,15.00", "3,1,12.00"],
        "services": ["1,Cue hire,3.00", "2,Drinks,4.50"],
        "sessions": [
            "1,2,1,1,2025-01-30 18:00:00,2025-01-30 20:00:00,2.0,27.50",
            "2,1,2,2,2025-01-31 23:00:00,2025-02-01 00:30:00,1.5,22.50",
            "3,2,1,2,2025-02-02 12:00:00,-,-,-",
            "4,3,-,1,2025-02-03 15:00:00,2025-02-03 16:00:00,1.0,4.50",
        ],
        "session_services": ["1,1", "1,2", "4,2"],
        "payments": [
            "1,1,2025-01-30,27.50,Paid",
            "2,2,2025-02-01,10.00,Paid",
            "3,2,2025-02-01,12.50,Pending",
            "4,4,2025-02-05,4.50,Paid",
        ],
    }


def test_tables_match_declared_schema_and_share_run_timestamp(hall_tables):
    for table in OPERATIONAL_TABLES:
        assert hall_tables[table.name].schema == table.schema
        assert set(collect_sorted_rows(hall_tables[table.name], "modifiedon")) == {
            (LOADED_AT,)
        }


def test_conflict_rejects_all_versions_and_dependent_rows(spark, store):
    version = job.normalise(
        hall.export(spark, SECOND_PHONE, WALK_IN_PAYMENT), store, LOADED_AT
    )
    assert format_rows(job.reject_report(version)) == [
        "customers,conflicting_versions,2,0.00",
        "payments,session_not_loaded,2,39.50",
        "session_services,session_not_loaded,2,0.00",
        "sessions,customer_rejected,2,27.50",
    ]
    assert collect_sorted_rows(version["customers"], "customerid") == [(1,), (3,)]


def line(**values) -> str:
    return ",".join(str(values.get(column, "")) for column in EXPORT_ROWS.columns)


def test_invalid_rows_get_expected_reject_reasons(spark, store):
    valid_fields = {"customer_email": "new@example.com", "staff_name": "Noa"}
    invalid_lines = [
        line(**valid_fields, service_name="Chalk"),
        line(**valid_fields, session_id=10, start_time="n/a", service_name="Chalk"),
        line(**valid_fields, session_id=11, amount_billed=1),
        line(
            **valid_fields,
            session_id=11,
            amount_billed=2,
            payment_date="2025-01-01",
            payment_amount=4,
        ),
        line(
            **valid_fields,
            session_id=12,
            table_number=7,
            table_type="t" * 51,
            hourly_rate=8,
        ),
        line(session_id=13, customer_email="e" * 256, staff_name="Noa"),
        line(
            session_id=14,
            customer_email="new@example.com",
            staff_name="Two",
            staff_role="a",
        ),
        line(
            staff_name="Two",
            table_number=8,
            table_type="Pool",
            payment_date="2025-02-30",
        ),
        line(
            table_number=8, table_type="Snooker", session_id=1, service_name="s" * 101
        ),
        line(payment_date="2025-01-01", payment_status="p" * 51, payment_amount=16),
    ]
    version = job.normalise(hall.export(spark, *invalid_lines), store, LOADED_AT)
    assert format_rows(job.reject_report(version)) == [
        "customers,too_long,1,0.00",
        "payments,session_not_loaded,1,4.00",
        "payments,too_long,1,16.00",
        "payments,unreadable_time,1,0.00",
        "services,too_long,1,0.00",
        "session_services,missing_key,1,0.00",
        "session_services,service_rejected,1,0.00",
        "session_services,session_not_loaded,1,0.00",
        "sessions,conflicting_versions,2,3.00",
        "sessions,customer_rejected,1,0.00",
        "sessions,missing_key,1,0.00",
        "sessions,staff_rejected,1,0.00",
        "sessions,table_not_loaded,1,0.00",
        "sessions,unreadable_time,1,0.00",
        "staff,conflicting_versions,2,0.00",
        "table_types,too_long,1,0.00",
        "tables,conflicting_versions,2,0.00",
        "tables,type_rejected,1,8.00",
    ]


def test_merge_export_reuses_entities_and_is_idempotent(spark, store, hall_tables):
    store.save(**{table.name: hall_tables[table.name] for table in OPERATIONAL_TABLES})
    new_line = line(session_id=9, customer_email="a@example.com", staff_name="Noa")
    export = hall.export(spark, new_line)
    report = merge_export(export, store, hall.hour(1)).filter(
        "table_name IN ('customers', 'sessions')"
    )
    assert collect_sorted_rows(report, "matched", "appended", "row_count") == [
        (0, 5, 9),
        (3, 1, 4),
    ]
    tables = store.current()
    id_mappings = collect_sorted_rows(
        tables[id_map_table_name("customers")], "incoming_id", "resulting_id"
    )
    assert id_mappings == [(1, 4), (2, 1), (3, 2), (4, 3)]
    last_session = collect_sorted_rows(
        tables["sessions"], "sessionid", "customerid", "staffid", "modifiedon"
    )[-1]
    assert last_session == (9, 4, 3, hall.hour(1))

    rerun_report = merge_export(export.union(export), store, hall.hour(2))
    assert (
        set(collect_sorted_rows(rerun_report, "appended")),
        store.current().number,
    ) == ({(0,)}, tables.number)


def test_reject_reasons_account_for_all_rejected_rows(spark, awkward_dir):
    grouped_rejects = queries.summarise_export_rejects(spark, awkward_dir).groupBy(
        "table_name"
    )
    table_totals = grouped_rejects.sum().toDF(
        "table_name", "rejected_rows", "money_sum"
    )
    table_totals = table_totals.withColumn(
        "money_sum", table_totals.money_sum.cast("decimal(20,2)")
    )
    assert_matches_sql(table_totals, sql.REJECT_TOTALS, awkward_dir)


def test_case_and_trailing_spaces_are_ignored_only_in_caseless_mode(spark, store):
    export = hall.export(spark, UPPERCASE_EMAIL)
    emails = {
        caseless: collect_sorted_rows(
            job.draft_tables(export, store, LOADED_AT, [CUSTOMERS], caseless)[
                "customers"
            ],
            *("customerid", "customeremail"),
        )
        for caseless in (False, True)
    }
    base_emails = ["ari@example.com", "bo@example.com", "cy@example.com"]
    assert emails[False] == list(enumerate(["BO@example.com ", *base_emails], start=1))
    assert emails[True] == list(enumerate(base_emails, start=1))


def test_strict_load_publishes_only_if_all_constraints_pass(spark, store):
    violations_store = Store.fresh(spark, "findings")
    valid_report = job.normalise_strictly(
        hall.export(spark), store, violations_store, LOADED_AT
    )
    assert (
        collect_sorted_rows(valid_report, "bad_rows", "published") == [(0, True)] * 17
    )

    invalid_report = job.normalise_strictly(
        hall.export(spark, WALK_IN_PAYMENT), store, violations_store, LOADED_AT
    )
    assert format_rows(invalid_report.filter("bad_rows > 0 OR published")) == [
        "payments,foreign,sessionid,1,False",
    ]
    assert store.current().number == 1
    assert format_rows(violations_store.current()["payments"]) == [
        "5,5,2025-02-04,12.00,Paid,foreign key payments(sessionid)"
    ]


def test_append_customers_preserves_ids_and_is_idempotent(spark, store, hall_tables):
    store.save(customers=hall_tables["customers"])
    lines = [
        f",{name},{name[0].lower()}@example.com" + "," * 15
        for name in ("Al", "Di", "Dee")
    ]
    export = hall.export(spark, SECOND_PHONE, *lines)
    appended_at = hall.hour(24)

    customers = append_customers(export, store, appended_at)
    assert collect_sorted_rows(
        customers, "customerid", "customername", "modifiedon", "appended"
    ) == [
        (1, "Ari", LOADED_AT, False),
        (2, "Bo", LOADED_AT, False),
        (3, "Cy", LOADED_AT, False),
        (4, "Al", appended_at, True),
    ]
    quarantined = store.current()[quarantine_of("customers")]
    assert collect_sorted_rows(quarantined, "customername") == [("Dee",), ("Di",)]
    assert (
        collect_sorted_rows(append_customers(export, store, appended_at), "appended")
        == [(False,)] * 4
    )
