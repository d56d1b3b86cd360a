"""All customer names and contact details in these tests are synthetic."""

import math
import random
from datetime import datetime
from itertools import product

from starloom.model.operational import OPERATIONAL_TABLES
from starloom.plans.customers import histories, matching
from starloom.sources.inputs import read_snapshot
from starloom.sources.store import Store
from tests.compare import connect, collect_sorted_rows
from tests.hall import format_rows

EXPORT_SCHEMA = "customer_name string, customer_email string, customer_phone string"
ACCOUNTS_SCHEMA = (
    "customerid long, customername string, customeremail string, customerphone string"
)


def test_purge_deletes_full_history_and_is_idempotent(store, hall_tables):
    cutoff = datetime(2025, 2, 1)
    purged_df = histories.purge_inactive_histories(hall_tables, store, cutoff)
    assert format_rows(purged_df) == ["1,2025-01-31 23:00:00,1,0,2,22.50"]
    remaining = store.current()
    row_counts = {name: remaining.row_count(name) for name in remaining}
    assert row_counts == {
        "customers": 2,
        "sessions": 3,
        "session_services": 3,
        "payments": 2,
    }
    assert histories.purge_inactive_histories(remaining, store, cutoff).isEmpty()


def test_subset_is_uniform_ten_percent_sample_with_full_histories(
    spark, store, sample_dir
):
    source = read_snapshot(spark, sample_dir)
    row_counts = collect_sorted_rows(histories.publish_consistent_subset(source, store))
    sampled_ids = [row[0] for row in row_counts]
    all_ids = [id_ for (id_,) in collect_sorted_rows(source["customers"], "customerid")]
    for ids in (all_ids, all_ids[: len(all_ids) // 2], all_ids[len(all_ids) // 2 :]):
        assert (
            abs(len({*ids} & {*sampled_ids}) - len(ids) / 10)
            <= 1.5 * math.sqrt(len(ids)) + 1
        )

    database = connect(sample_dir)
    database.execute(
        f"""
        CREATE VIEW customers AS FROM oltp_customers WHERE customerid IN {sampled_ids};
        CREATE VIEW sessions AS FROM oltp_sessions SEMI JOIN customers USING (customerid);
        CREATE VIEW payments AS FROM oltp_payments SEMI JOIN sessions USING (sessionid);
        CREATE VIEW session_services AS
            FROM oltp_session_services SEMI JOIN sessions USING (sessionid);
        CREATE VIEW services AS FROM oltp_services SEMI JOIN session_services USING (serviceid);
        CREATE VIEW staff AS FROM oltp_staff SEMI JOIN sessions USING (staffid);
        CREATE VIEW tables AS FROM oltp_tables SEMI JOIN sessions USING (tablenumber);
        CREATE VIEW table_types AS FROM oltp_table_types SEMI JOIN tables USING (tabletypeid)"""
    )
    for table in OPERATIONAL_TABLES:
        expected_keys = database.sql(
            f"SELECT {', '.join(table.primary_key)} FROM {table.name} ORDER BY ALL"
        )
        assert (
            collect_sorted_rows(store.current()[table.name], *table.primary_key)
            == expected_keys.fetchall()
        )
    expected = database.sql("""
        SELECT customerid, count(DISTINCT sessionid), count(DISTINCT sessionid || ',' || serviceid),
               count(DISTINCT paymentid)
        FROM customers LEFT JOIN sessions USING (customerid)
        LEFT JOIN session_services USING (sessionid) LEFT JOIN payments USING (sessionid)
        GROUP BY 1 ORDER BY 1""")
    assert row_counts == expected.fetchall()

    repartitioned = {**source, "customers": source["customers"].repartition(3)}
    assert (
        collect_sorted_rows(
            histories.publish_consistent_subset(
                repartitioned, Store.fresh(spark, "again")
            )
        )
        == row_counts
    )


def test_matching_handles_typos_transliteration_and_changed_contacts(frame):
    accounts = [
        (1, "Pepir Rosafim", "pepir@example.com", "+1 555 010 0001"),
        (2, "Nápör Lázűvár", "napor@example.com", "+1 555 010 0002"),
        (3, "Twin Kelatur", "twin.a@example.com", "000-0000"),
        (4, "Twin Kelatur", "twin.b@example.com", None),
        (5, "Anna Lee", None, None),
        (6, "Jonathan Smith", None, None),
        (7, "Nikos Pappas", None, None),
    ]
    expected = {
        ("Пепир Росафим", "new@example.org", "1-555-010-0001"): (
            1,
            "name+phone",
            "match",
        ),
        ("Lazuvar, Napor", "NAPOR@example.org", None): (2, "name+mailbox", "match"),
        ("Pepir Rosfaim", " pepir@example.com", None): (1, "word+email", "match"),
        ("NaporLazuvr", None, "15550100002"): (2, "phone", "match"),
        ("Sibel Lazuvar", None, "15550100002"): (2, "word+phone", "unsure"),
        ("Pepir Rosafin", None, None): (1, "near_name", "unsure"),
        ("Twin Kelatur", None, None): (3, "name", "unsure"),
        ("Twin Kelatur", "twin.b@example.com", None): (4, "name+email", "match"),
        ("Ana Lee", None, None): (5, "near_name", "unsure"),
        ("Smiht Jonatan", None, None): (6, "near_words", "unsure"),
        ("Νίκος Παππάς", None, None): (7, "name", "unsure"),
        ("Nobody Known", "", "000-0000"): (None, None, "new"),
    }
    export_df = frame([*expected, *expected, (None, None, None)], EXPORT_SCHEMA)
    matches = matching.match_customers(
        export_df, frame(accounts, ACCOUNTS_SCHEMA)
    ).collect()
    assert {
        row[:3]: (row.customerid, row.evidence, row.decision) for row in matches
    } == expected
    assert len(matches) == len(expected)


def test_match_keys_are_not_broadcast_even_for_small_inputs(frame, record):
    export_df = frame([("Pepir Rosafin", "pepir@example.com", None)], EXPORT_SCHEMA)
    accounts_df = frame(
        [(1, "Pepir Rosafim", "pepir@example.com", None)], ACCOUNTS_SCHEMA
    )
    with record() as metrics:
        assert collect_sorted_rows(
            matching.match_customers(export_df, accounts_df), "customerid"
        ) == [(1,)]
    joins = [node for node in metrics.operators() if "Join" in node["nodeName"]]
    key_join_strategies = {
        node["nodeName"] for node in joins if "others" in node["simpleString"]
    }
    assert key_join_strategies == {"SortMergeJoin"}


def compute_expected_match_keys(
    name: str | None, email: str | None, phone: str | None
) -> dict[str, set]:
    def get_deletion_variants(text: str) -> set[str]:
        return {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}

    words = (name or "").split()
    return {
        "name": {" ".join(sorted(words))} - {""},
        "near_name": (
            get_deletion_variants("".join(words))
            | get_deletion_variants("".join(sorted(words)))
        )
        - {""},
        "near_words": {
            frozenset(pair)
            for pair in product(*map(get_deletion_variants, words))
            if pair
        },
        "word": set(words),
        "email": {email} - {None},
        "mailbox": {email.partition("@")[0]} if email else set(),
        "phone": {phone} - {None},
    }


def test_matching_equals_brute_force_comparison(frame, many_tasks):
    rng = random.Random(0)

    def make_customer() -> tuple:
        words = ["".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(2)]
        name = rng.choice([" ".join(words)] * 3 + ["walk in", None])
        email = rng.choice(
            [f"m{rng.randrange(60)}@{rng.choice('xy')}.example"] * 2 + [None]
        )
        return name, email, rng.choice([f"555010{rng.randrange(90):02}", None])

    accounts = [(id_, *make_customer()) for id_ in range(150)]
    customers = {make_customer() for _ in range(300)} - {(None, None, None)}
    account_keys = {
        id_: compute_expected_match_keys(*contact) for id_, *contact in accounts
    }
    expected = dict.fromkeys(customers, (None, None, False))
    for customer in customers:
        customer_keys = compute_expected_match_keys(*customer)
        for rule in reversed(matching.MATCH_RULES):
            ids = [
                id_
                for id_ in account_keys
                if all(customer_keys[t] & account_keys[id_][t] for t in rule.traits)
            ]
            if ids:
                expected[customer] = (min(ids), rule.name, len(ids) > 1)

    export_df = frame(customers, EXPORT_SCHEMA)
    matches = matching.match_customers(
        export_df, frame(accounts, ACCOUNTS_SCHEMA)
    ).collect()
    assert {
        row[:3]: (row.customerid, row.evidence, row.ambiguous) for row in matches
    } == expected


def test_matching_precision_and_recall_on_corrupted_records(frame):
    rng = random.Random(0)
    latin, *other_alphabets = "aeiodklmnprst", "аеиодклмнпрст", "αειοδκλμνπρστ"
    transliterations = [
        {},
        {},
        *(str.maketrans(latin, alphabet) for alphabet in other_alphabets),
    ]

    def make_word(syllables: int) -> str:
        return "".join(
            rng.choice(latin[4:]) + rng.choice(latin[:4]) for _ in range(syllables)
        )

    def make_customer() -> tuple[str, str, str]:
        name = f"{rng.choice(given_names)} {make_word(rng.randint(2, 4))}"
        return name, f"{make_word(5)}@example.com", f"555{rng.randrange(10**7):07}"

    def maybe_add_typo(text: str) -> str:
        i = rng.randrange(len(text) - 1)
        a, b = text[i : i + 2]
        return (
            text[:i]
            + rng.choice([a + b, a + b, b + a, a, a + a + b, "e" + b])
            + text[i + 2 :]
        )

    def corrupt_record(name: str, email: str, phone: str) -> tuple:
        words = rng.sample([maybe_add_typo(part) for part in name.split()], 2)
        _, new_email, new_phone = make_customer()
        contacts = [
            *map(
                rng.choice,
                ([email.upper(), new_email, None], [f"({phone})", new_phone]),
            )
        ]
        return (
            " ".join(words).translate(rng.choice(transliterations)).title(),
            *contacts,
        )

    given_names = [make_word(rng.randint(2, 3)) for _ in range(80)]
    accounts = [(id_, *make_customer()) for id_ in range(2000)]
    ground_truth = {corrupt_record(*contact): id_ for id_, *contact in accounts[:1000]}
    export_df = frame(
        [*ground_truth, *(make_customer() for _ in range(1000))], EXPORT_SCHEMA
    )
    matches = matching.match_customers(
        export_df, frame(accounts, ACCOUNTS_SCHEMA)
    ).collect()

    def evaluate_matches(*decisions: str) -> list[bool]:
        return [
            row.customerid == ground_truth.get(row[:3])
            for row in matches
            if row.decision in decisions
        ]

    match_results = evaluate_matches("match")
    candidate_results = evaluate_matches("match", "unsure")
    assert all(match_results) and len(match_results) > 0.5 * len(ground_truth)
    assert sum(candidate_results) > 0.98 * len(ground_truth)
    assert sum(candidate_results) > 0.9 * len(candidate_results)
