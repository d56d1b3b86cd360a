import random
from collections import Counter

from starloom.operators.profiling import find_heavy_hitters, profile_columns
from starloom.operators.spellings import canonicalise_spellings
from tests.compare import collect_sorted_rows


def test_profile_columns_handles_empty_input(frame):
    assert collect_sorted_rows(profile_columns(frame([], "n double, s string"))) == [
        ("n", 0, 0, 0, None, None),
        ("s", 0, 0, 0, 0, None),
    ]


def test_heavy_hitter_counts_are_within_error_bound_on_long_tail_data(frame):
    values = [-1] * 9_000 + [-2] * 400 + [-3] * 199 + [None] * 5_000
    values += range(40_000 - len(values))
    random.Random(0).shuffle(values)
    df = frame([(value,) for value in values], "id long").repartition(5)
    estimates = {
        int(value): count
        for _, value, count in collect_sorted_rows(find_heavy_hitters(df, ["id"]))
    }
    assert set(estimates) == {-1, -2}
    assert all(
        abs(count - Counter(values)[value]) < 100 for value, count in estimates.items()
    )


def test_canonicalises_to_most_frequent_spelling(frame):
    rows = [("Pool", "b"), ("Pool", "B"), ("POOL  ", None), (" pool", "é"), (None, "e")]
    assert collect_sorted_rows(
        canonicalise_spellings(frame(rows, "x string, y string"), ["x", "y"])
    ) == [
        (None, "e"),
        (" pool", "é"),
        ("Pool", None),
        ("Pool", "B"),
        ("Pool", "B"),
    ]
