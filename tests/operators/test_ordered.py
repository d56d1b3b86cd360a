import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, rank

from starloom.operators import as_of, ordered
from starloom.operators.groups import with_group_aggregates
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(frame):
    rng = random.Random(0)
    groups = ["hot"] * 6 + ["a", "z", None]
    values = [None, -2, 0, 0, 5, 9]
    data = [
        (rng.choice(groups), step, rng.choice(values))
        for step in rng.sample(range(999), 300)
    ]
    return frame(data, "group string, step long, value long")


def test_skewed_group_is_split_across_ranges(rows):
    ranged_df = ordered.split_into_ranges(rows, ["group"], ["step"])
    assert (
        ranged_df.filter("group = 'hot'")
        .select(ordered.RANGE_COLUMN)
        .distinct()
        .count()
        >= 5
    )


@pytest.mark.parametrize(
    ("operator", "plain", "value"),
    [
        (ordered.running_sum, F.sum, "coalesce(value, 0)"),
        (ordered.running_max, F.max, "value * step"),
        (ordered.previous_value, lag, "value"),
        (ordered.next_value, lead, "value"),
    ],
)
def test_range_partitioned_windows_match_native_windows(rows, operator, plain, value):
    ranged_df = ordered.split_into_ranges(rows, ["group"], ["step"])
    actual_df = operator(ranged_df, ["group"], ["step"], expr(value), "result")
    window = Window.partitionBy("group").orderBy("step")
    expected_df = rows.withColumn("result", plain(expr(value)).over(window))
    assert collect_sorted_rows(actual_df, "step", "result") == collect_sorted_rows(
        expected_df, "step", "result"
    )


def test_rank_within_matches_native_rank(rows):
    actual_df = ordered.rank_within(rows, ["group"], col("value"), "rank")
    expected_df = rows.withColumn(
        "rank", rank().over(Window.partitionBy("group").orderBy("value"))
    )
    assert collect_sorted_rows(actual_df, "step", "rank") == collect_sorted_rows(
        expected_df, "step", "rank"
    )


def test_group_aggregates_match_native_window(rows):
    actual_df = with_group_aggregates(rows, ["group"], size=count("*"))
    expected_df = rows.withColumn("size", count("*").over(Window.partitionBy("group")))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("entries", [12, 10 * as_of.MAX_INLINE_HISTORY])
def test_as_of_join_returns_effective_entry(frame, entries):
    rng = random.Random(entries)
    history = [
        (rng.choice([1, 1, 2]), rng.randrange(20, 300), n) for n in range(entries)
    ]
    probes = [(id_, rng.choice([1, 1, 2, 3]), rng.randrange(300)) for id_ in range(200)]
    probes += [(200 + n, key, time) for key, time, n in history[:10]]
    joined_df = as_of.as_of_join(
        frame(probes, "id long, key long, time long"),
        frame(history, "key long, time long, entry long"),
        *("key", "time", "entry"),
    )
    assert collect_sorted_rows(joined_df, "id", "entry") == [
        (id_, max((n for k, t, n in history if k == key and t <= time), default=None))
        for id_, key, time in probes
    ]
