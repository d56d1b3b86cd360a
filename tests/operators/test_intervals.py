import random
from datetime import date, datetime
from itertools import combinations

import pytest

from starloom.operators import intervals
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("run_bits", [1, intervals._RUN_BITS])
def test_overlapping_pairs_match_brute_force(frame, many_tasks, monkeypatch, run_bits):
    monkeypatch.setattr(intervals, "_RUN_BITS", run_bits)
    rng = random.Random(0)
    starts = [rng.randrange(400) for _ in range(250)]
    rows = [
        (
            id_,
            rng.choice([1, 1, 1, 2, None]),
            start,
            start + rng.choice([-1, 0, 1, 1, 2, 5, 300]),
        )
        for id_, start in enumerate(starts)
    ]
    df = frame(
        [*rows, (998, 1, None, 5), (999, 1, 5, None)],
        "id long, at long, a long, b long",
    )
    assert collect_sorted_rows(
        intervals.find_overlapping_pairs(df, "id", "at", "a", "b")
    ) == [
        (left_id, right_id, left_key, max(a, c), min(b, d))
        for (left_id, left_key, a, b), (right_id, right_key, c, d) in combinations(
            rows, 2
        )
        if left_key is not None and left_key == right_key and max(a, c) < min(b, d)
    ]


def test_coverage_splits_at_midnight_and_counts_overlaps_once(frame):
    rows = [
        (1, datetime(2024, 3, 9, 23), datetime(2024, 3, 11)),
        (1, datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)),
        (1, datetime(2024, 3, 10, 3), datetime(2024, 3, 10, 4)),
        (2, datetime(2024, 3, 10, 1, 0, 0, 1), datetime(2024, 3, 10, 1, 0, 0, 999_999)),
        (3, datetime(2024, 3, 10, 1, 0, 0, 999_999), datetime(2024, 3, 10, 1, 0, 1)),
        (3, datetime(2024, 3, 10), None),
    ]
    df = frame(rows, "place long, a timestamp_ntz, b timestamp_ntz")
    assert collect_sorted_rows(
        intervals.compute_daily_coverage(df, "place", "a", "b")
    ) == [
        (1, date(2024, 3, 9), 1, 3_600, 1),
        (1, date(2024, 3, 10), 3, 86_400, 2),
        (3, date(2024, 3, 10), 1, 1, 1),
    ]
