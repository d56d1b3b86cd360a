"""Shuffle rows in compressed blocks, for jobs that group one table by many different keys.

Each task assigns its rows to buckets and emits one Spark row per bucket, holding a columnar block.
This shuffles a fraction of the bytes of individual rows and leaves Spark few rows to sort.
The bucket count scales with the data while bucket size does not, so each is processed in memory.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate uncompressed size of each input chunk and each bucket.
BUCKET_BYTES = 48 << 20

BYTES = pa.large_binary()

# (grouping ID, rows, bucket ID per row). Columns must be integer or binary, with no nulls.
BucketAssignment = tuple[int, pa.Table, np.ndarray]

_BUCKETS_PER_TASK = 4


def estimate_bucket_count(size_bytes: int) -> int:
    """Return the number of buckets needed for ``size_bytes`` of data."""
    return size_bytes // BUCKET_BYTES + 1


def apply_in_buckets(
    df: DataFrame,
    assign_buckets: Callable[[pa.Table], Iterable[BucketAssignment]],
    process_bucket: Callable[[tuple, pa.Table], pa.Table],
    schema: str,
    num_buckets: int,
) -> DataFrame:
    """Run ``assign_buckets`` on each input chunk, then ``process_bucket`` per grouping and bucket.

    ``process_bucket`` receives the (grouping ID, bucket ID) pair and the blocks to pass to
    ``deserialise_blocks``, and returns rows matching ``schema``. ``num_buckets`` is the expected
    total across all groupings and only affects the number of tasks.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            for grouping_id, table, bucket_ids in assign_buckets(chunk):
                if table.num_rows:
                    yield _serialise_blocks(grouping_id, table, bucket_ids)

    num_tasks = max(
        2 * df.sparkSession.sparkContext.defaultParallelism,
        num_buckets // _BUCKETS_PER_TASK,
    )
    return (
        df.mapInArrow(build_blocks, "grouping long, bucket long, pieces array<binary>")
        .repartition(min(num_tasks, num_buckets), "grouping", "bucket")
        .groupBy("grouping", "bucket")
        .applyInArrow(process_bucket, schema)
    )


def deserialise_blocks(
    blocks: pa.Table, data_types: Sequence[pa.DataType]
) -> Iterator[pa.Array]:
    """Yield a bucket's columns one at a time, given the types they were serialised with."""
    payloads = (
        pa.input_stream(pa.py_buffer(b"".join(frames)), compression="zstd").read()
        for frames in zip(*blocks["pieces"].to_pylist(), strict=True)
    )
    for data_type in data_types:
        if data_type == BYTES:
            offsets = np.append(
                0, np.frombuffer(next(payloads), np.int32).cumsum(dtype=np.int64)
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(next(payloads))]
            yield pa.Array.from_buffers(BYTES, len(offsets) - 1, buffers)
        else:
            yield pa.array(np.frombuffer(next(payloads), str(data_type)))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, size_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        size_bytes += batch.nbytes
        if size_bytes >= BUCKET_BYTES:
            chunk = pa.Table.from_batches(pending).combine_chunks()
            pending = []
            size_bytes = 0
            yield chunk
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def _serialise_blocks(
    grouping_id: int, table: pa.Table, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialise ``table`` into one compressed block per bucket.

    An integer column uses one buffer; a binary column uses two, for lengths and data.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max())), kind="stable"
    )
    buckets, sizes = np.unique(bucket_ids, return_counts=True)
    bounds = np.append(0, sizes.cumsum())
    codec = pa.Codec("zstd")

    def compress_slices(
        values: np.ndarray | pa.Buffer, splits: np.ndarray
    ) -> list[bytes]:
        return [
            codec.compress(values[a:b], asbytes=True)
            for a, b in pairwise(splits.tolist())
        ]

    buffers = []
    for column in table.columns:
        column = column.take(order).combine_chunks()
        if pa.types.is_integer(column.type):
            buffers.append(compress_slices(column.to_numpy(), bounds))
        else:
            _, offsets, data = column.cast(BYTES).buffers()
            offsets = np.frombuffer(offsets, np.int64, len(column) + 1)
            buffers += [
                compress_slices(np.diff(offsets).astype(np.int32), bounds),
                compress_slices(data, offsets[bounds]),
            ]
    return pa.record_batch(
        {
            "grouping": np.full(len(buckets), grouping_id, np.int64),
            "bucket": buckets.astype(np.int64),
            "pieces": pa.array(zip(*buffers, strict=True), pa.list_(pa.binary())),
        }
    )
