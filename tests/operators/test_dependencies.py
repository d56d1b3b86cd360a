import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import unhex

from starloom.operators import dependencies
from tests.compare import collect_sorted_rows

SCHEMA = "a long, b string, c double, d long"
CANDIDATES = {("a",): ["b", "c", "d"], ("a", "b"): ["c"], ("c",): ["a", "b"]}


@pytest.fixture(scope="module")
def records() -> list[dict]:
    rng = random.Random(0)
    keys = [rng.choice([0, 0, None, rng.randrange(40)]) for _ in range(600)]
    texts = ["x", "X", "", None]
    numbers = [0.0, -0.0, 1.5, 2.5, 3.5, None, None]
    return [
        {"a": a, "b": rng.choice(texts), "c": rng.choice(numbers), "d": a} for a in keys
    ]


def compute_expected_counts(records: list[dict], key: tuple, column: str) -> tuple:
    groups = defaultdict(Counter)
    for record in records:
        if None not in (value := tuple(record[name] for name in key)):
            groups[value][record[column]] += 1
    errors = [counts.total() - max(counts.values()) for counts in groups.values()]
    n_rows = sum(counts.total() for counts in groups.values())
    return (
        ",".join(key),
        column,
        len(groups),
        sum(map(bool, errors)),
        sum(errors),
        n_rows,
    )


@pytest.mark.parametrize(
    "group_rows", [0, 20, 1_000], ids=["all_apart", "mixed", "all_together"]
)
def test_dependency_counts_match_brute_force(frame, records, monkeypatch, group_rows):
    monkeypatch.setattr(dependencies, "MAX_GROUP_ROWS", group_rows)
    df = frame([list(record.values()) for record in records], SCHEMA)
    assert collect_sorted_rows(
        dependencies.measure_dependencies(df, CANDIDATES)
    ) == sorted(
        compute_expected_counts(records, key, column)
        for key in CANDIDATES
        for column in CANDIDATES[key]
    )


def test_values_with_separator_or_escape_characters_do_not_collide(frame):
    texts = ["", "a", "\x1f", "a\x1f", "\x1fa", "\x1b", "\x1b-", "\x1b1F", "1F", None]
    records = [
        dict(zip("abc", values)) for values in product(texts, texts, ["FE", "FF"])
    ]
    df = frame(
        [list(record.values()) for record in records], "a string, b string, c string"
    )
    # Neither byte is valid UTF-8.
    df = df.withColumn("c", unhex("c").cast("string"))
    candidates = {("a", "b"): ["c"], ("c",): ["a", "b"]}
    assert collect_sorted_rows(
        dependencies.measure_dependencies(df, candidates)
    ) == sorted(
        compute_expected_counts(records, key, column)
        for key in candidates
        for column in candidates[key]
    )


def test_screening_gives_a_lower_bound_on_errors(frame, records):
    df = frame([list(record.values()) for record in records], SCHEMA)
    screened = dependencies.screen_dependencies(df, list(CANDIDATES), df.columns)
    for key, stats in screened.items():
        for column, lower_bound in stats.fewest_errors.items():
            _, _, n_values, _, n_errors, n_rows = compute_expected_counts(
                records, key, column
            )
            assert (stats.values, stats.rows) == (n_values, n_rows)
            assert lower_bound <= n_errors
    assert screened["c",].fewest_errors["a"] > 0


def test_counts_are_independent_of_bucket_size(frame, records, monkeypatch):
    df = frame([list(record.values()) for record in records], SCHEMA)
    screened = dependencies.screen_dependencies(df, list(CANDIDATES), df.columns)
    monkeypatch.setattr("starloom.operators.blocks.BUCKET_BYTES", 2_000)
    monkeypatch.setattr(dependencies, "MAX_GROUP_ROWS", 20)
    assert (
        dependencies.screen_dependencies(df, list(CANDIDATES), df.columns) == screened
    )
    assert collect_sorted_rows(
        dependencies.measure_dependencies(df, CANDIDATES)
    ) == sorted(
        compute_expected_counts(records, key, column)
        for key in CANDIDATES
        for column in CANDIDATES[key]
    )


def test_composite_determinant_values_do_not_collide(frame):
    texts = ["", ";", ":", ";:", "1:", "1:;:", ";;"]
    df = frame(
        [(*key, 0) for key in product(texts, texts)], "a string, b string, c long"
    )
    result = dependencies.measure_dependencies(df, {("a", "b"): ["c"]})
    assert collect_sorted_rows(result, "key_values") == [(len(texts) ** 2,)]


def test_measure_dependencies_avoids_shuffling_every_row_or_value(spark, record):
    n_rows = 60_000
    df = spark.range(n_rows).selectExpr("id", "id div 3 AS rare", "id % 2 AS frequent")
    candidates = {("rare",): ["id"], ("frequent",): ["id"]}
    with record() as metrics:
        result = collect_sorted_rows(dependencies.measure_dependencies(df, candidates))
    assert result == [
        ("frequent", "id", 2, 2, n_rows - 2, n_rows),
        ("rare", "id", 20_000, 20_000, 40_000, n_rows),
    ]
    assert metrics.rows_shuffled < n_rows / 2
