import random

import pyarrow as pa
import pytest

from starloom.operators.blocks import BYTES, apply_in_buckets, deserialise_blocks
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize(
    "lengths", [[0], [0] * 30 + [1, 200_000]], ids=["empty", "mostly_empty"]
)
def test_rows_are_shuffled_unchanged_to_their_assigned_buckets(frame, lengths):
    rng = random.Random(0)
    rows = [(number, rng.randbytes(rng.choice(lengths))) for number in range(-100, 100)]

    def assign_buckets(batch):
        yield 0, batch, batch["number"].to_numpy() % 7

    def process_bucket(bucket_key, blocks):
        numbers, contents = deserialise_blocks(blocks, [pa.int64(), BYTES])
        columns = [
            numbers,
            contents.cast(pa.binary()),
            pa.repeat(bucket_key[1], len(numbers)),
        ]
        return pa.table(columns, ["number", "content", "bucket"])

    schema = "number long, content binary"
    df = frame(rows, schema).repartition(8)
    bucketed = apply_in_buckets(
        df, assign_buckets, process_bucket, f"{schema}, bucket long", 7
    )
    assert collect_sorted_rows(bucketed) == [
        (number, content, number % 7) for number, content in rows
    ]
