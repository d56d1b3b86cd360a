import random

import pytest

from starloom.operators.pruning import MAX_RANGES, KeySet, filter_by_key_sets
from starloom.runtime.scratch import materialise
from tests.compare import collect_sorted_rows

SPARSE_KEYS = random.Random(0).sample(range(-(10**6), 10**6), 300)


@pytest.mark.parametrize(
    "keys", [[], [None], [3, 3, 4], SPARSE_KEYS, [-(2**63), 0, 2**63 - 1]]
)
def test_key_set_filter_matches_semi_join(frame, keys):
    key_set = KeySet.of(frame([(key,) for key in keys], "id long"))
    df = frame([(key,) for key in [*keys, *keys, None, 5, 10**7]], "id long")
    assert len(key_set.ranges) <= MAX_RANGES
    assert collect_sorted_rows(key_set.narrow(df)) == sorted(
        (key,) for key in keys * 2 if key is not None
    )


def test_scan_skips_data_between_distant_keys(spark, frame, record):
    df = materialise(spark.range(100_000, numPartitions=20))
    key_set = KeySet.of(frame([(7,), (99_990,)], "id long"))
    with record() as metrics:
        assert key_set.narrow(df).count() == 2
    assert metrics.rows_read < 11_000


def test_row_matching_multiple_key_sets_is_returned_once(frame):
    df = frame([(1, 1), (1, 2), (2, 1), (2, 2), (None, 1)], "a long, b long")
    key_sets = [KeySet.of(frame([(1,)], f"{column} long")) for column in "ab"]
    assert collect_sorted_rows(filter_by_key_sets(df, key_sets)) == [
        (None, 1),
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert collect_sorted_rows(filter_by_key_sets(df, [])) == []
