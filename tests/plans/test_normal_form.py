import random
from itertools import product

from starloom.operators.groups import join_groups
from starloom.plans.quality.normal_form import propose_normal_form
from starloom.plans.quality.queries import discover_normal_form
from tests.compare import collect_sorted_rows

ORDERS_SCHEMA = "order long, shop long, city long, item long, code string, price long, quantity long"


def make_dirty_orders() -> list[tuple]:
    """Generate order lines where (shop, item) determines price, with nulls in about 2% of rows."""
    rng = random.Random(0)
    prices = {
        (shop, item): rng.randrange(9) for shop in range(12) for item in range(15)
    }
    rows = []
    for order in range(400):
        shop = rng.randrange(12)
        for item in rng.sample(range(15), 5):
            price = prices[shop, item]
            quantity = rng.randrange(5)
            row = [order, shop, shop % 4, item, f"item {item}", price, quantity]
            if rng.random() < 0.02:
                row[rng.choice([1, 2, 5])] = None
            rows.append(tuple(row))
    return rows


def test_discovers_tables_and_decomposition_is_lossless(frame, store):
    rows = make_dirty_orders()
    denormalised_df = frame(rows + rows[:50], ORDERS_SCHEMA)
    report = propose_normal_form(denormalised_df, store).collect()

    def get_findings(kind: str) -> dict[tuple, list]:
        return {
            tuple(row.key_columns): row.other_columns
            for row in report
            if row.kind == kind
        }

    tables = get_findings("table")
    assert tables["order",] == ["shop"]
    assert tables["shop",] == ["city"]
    assert tables["item",] == ["code"]
    assert tables["shop", "item"] == ["price"]
    assert ("order", "item") in get_findings("key")

    decomposition = store.current()
    rejoined_df = decomposition["root"]
    lookups = [row for row in report if row.kind == "table" and row.other_columns]
    while lookups:
        lookup = next(
            row for row in lookups if {*row.key_columns} <= {*rejoined_df.columns}
        )
        rejoined_df = join_groups(
            rejoined_df, decomposition[lookup.table_name], lookup.key_columns
        )
        lookups.remove(lookup)
    rejoined_df = rejoined_df.unionByName(decomposition["root_rejected"].drop("reason"))
    assert collect_sorted_rows(
        rejoined_df, *denormalised_df.columns
    ) == collect_sorted_rows(denormalised_df.distinct())
    assert 0 < decomposition.row_count("root_rejected") < 0.03 * len(rows)


def test_finds_three_column_composite_key_and_counts_null_rows(frame, store):
    rng = random.Random(0)
    rows = [(*key, rng.randrange(3)) for key in product(range(8), repeat=3)] + [
        (None, 0, 0, 0)
    ]
    report_df = propose_normal_form(
        frame(rows, "a long, b long, c long, value long"), store
    )
    keys = collect_sorted_rows(
        report_df.filter("kind = 'key'"), "key_columns", "row_count", "null_rows"
    )
    assert keys == [(["a", "b", "c"], 512, 1)]


def test_finds_dependency_with_high_cardinality_determinant(frame, store):
    rng = random.Random(0)
    rows = [
        (line, line % 925, line % 925 % 50, rng.randrange(9)) for line in range(1000)
    ]
    report_df = propose_normal_form(
        frame(rows, "line long, card long, bank long, tip long"), store
    )
    dependencies = collect_sorted_rows(
        report_df.filter("kind = 'dependency'"), "key_columns", "other_columns"
    )
    assert dependencies == [(["card"], ["bank"])]


def test_shuffle_size_does_not_grow_with_candidate_count(
    spark, store, record, many_tasks
):
    row_count = 20_000
    columns = [f"pmod(xxhash64(id, {i}), 1000) AS column_{i}" for i in range(6)]
    with record() as metrics:
        report_df = propose_normal_form(
            spark.range(row_count).selectExpr(*columns), store
        )
    assert report_df.filter("kind = 'key' AND size(key_columns) = 2").count() == 15
    assert metrics.rows_shuffled < 5 * row_count


def test_saturated_membership_filter_gives_same_decomposition(
    frame, store, monkeypatch
):
    monkeypatch.setattr("starloom.operators.membership.MAX_FILTER_WORDS", 1)
    rows = [
        (line, line % 100, line % 100 % 7 + 9 * (line < 60)) for line in range(3000)
    ]
    propose_normal_form(frame(rows, "line long, card long, bank long"), store)
    assert (
        collect_sorted_rows(store.current()["root_rejected"], "line", "card", "bank")
        == rows[:60]
    )
    assert collect_sorted_rows(store.current()["root"]) == [
        row[:2] for row in rows[60:]
    ]


def test_discovers_operational_entities_from_export(spark, sample_dir):
    tables_df = discover_normal_form(spark, sample_dir).filter("table_name LIKE 'by%'")
    foreign_keys = ["customer_email", "staff_name", "table_number"]
    time_columns = ["start_time", "end_time"]
    assert dict(collect_sorted_rows(tables_df, "table_name", "other_columns")) == {
        "by_customer_email": ["customer_name", "customer_phone"],
        "by_staff_name": ["staff_role"],
        "by_table_number": ["table_type", "hourly_rate"],
        "by_service_name": ["service_cost"],
        "by_session_id": [
            *foreign_keys,
            *time_columns,
            "total_time_hours",
            "amount_billed",
        ],
    }


def test_empty_table_is_not_decomposed(frame, store):
    report_df = propose_normal_form(frame([], "a long, b long, c long"), store)
    assert collect_sorted_rows(report_df, "table_name", "key_columns", "row_count") == [
        ("root", ["a", "b", "c"], 0),
        ("root_rejected", ["a", "b", "c"], 0),
    ]
