import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from starloom.operators.numbering import number_by_key, number_rows, rank_keys
from starloom.runtime.session import session_settings
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_row_numbers_follow_sort_order_for_any_partition_count(spark, frame, tasks):
    rng = random.Random(tasks)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 500)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        numbered_df = number_rows(
            frame([(id_,) for id_ in ids], "id long"), ["id"], "n", after=2**40
        )
    assert len(numbered_df.inputFiles()) == tasks
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate(sorted(ids), start=2**40 + 1)
    )


def test_sorts_nulls_first_and_strings_by_code_point(frame):
    sorted_rows = [
        (None, "z"),
        (1, None),
        (1, ""),
        (1, "B"),
        (1, "a"),
        (1, "a "),
        (1, "Ａ"),
        (1, "🎱"),
    ]
    numbered_df = number_rows(
        frame(reversed(sorted_rows), "a long, b string"), ["a", "b"], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "a", "b") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_equal_keys_share_one_rank(frame):
    df = frame([("hot",)] * 90 + [("a",), ("z",), ("z",)], "name string")
    ranked_df = rank_keys(df, "name", "id", rows=F.count("*"))
    assert collect_sorted_rows(ranked_df, "id", "name", "rows") == [
        (1, "a", 1),
        (2, "hot", 90),
        (3, "z", 2),
    ]


def test_number_rows_handles_empty_input(frame):
    numbered_df = number_rows(frame([], "id long"), ["id"], "n")
    assert numbered_df.dtypes == [("id", "bigint"), ("n", "bigint")]
    assert numbered_df.isEmpty()


@pytest.mark.parametrize(
    "likely",
    [
        range(-300, 300),
        [],
        [None] * 50,
        [5] * 90,
        [-(2**63), 2**63 - 1] * 40,
        range(900, 999),
    ],
    ids=["fitting", "none", "nulls", "one_value", "extremes", "elsewhere"],
)
def test_number_by_key_is_independent_of_key_sample(frame, likely):
    ids = [None, -(2**63), *sorted([5, 5, *range(-300, 300, 3)]), 2**63 - 1]
    df, keys_df = (
        frame([(id_,) for id_ in values], "id long") for values in (ids[::-1], likely)
    )
    assert collect_sorted_rows(
        number_by_key(df, "id", "n", keys_df), "n", "id"
    ) == list(enumerate(ids, start=1))


def test_number_by_key_shuffles_once_into_balanced_partitions_without_writing(
    spark, record
):
    keys_df = spark.range(400_000).select((col("id") * col("id")).alias("id"))
    with record() as metrics:
        numbered_df = number_by_key(keys_df.filter("id % 2 = 0"), "id", "n", keys_df)
        stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            F.min("n"), F.max("n"), F.count("*")
        )
        partition_stats = [row[1:] for row in stats_df.collect()]
    assert len(partition_stats) == 8
    assert all(
        last - first + 1 == count and 15_000 < count < 35_000
        for first, last, count in partition_stats
    )
    assert metrics.rows_written == 0
    assert metrics.rows_shuffled < 201_000
