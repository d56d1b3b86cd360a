"""Build word shingle sets and find shared shingles using vertical partitioning.

Shingles are range-partitioned by a 64-bit hash into *fragments*. Each task receives one fragment of
every set and counts the sets that contain each shingle. Most shingles in a corpus occur once; they
cannot contribute to an overlap and are dropped. The rest are shuffled back to one task per set.
Both shuffles pack the segments of many sets into a single row.

A shingle that occurs in very many documents would skew its fragment. A first pass over all documents
finds these hot (``crowded``) shingles, and they are partitioned by document instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    desc,
    inline,
    lit,
    pmod,
    xxhash64,
)

from starloom.llm.batches import (
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from starloom.llm.shuffles import checkpoint, get_shuffle_partitions

# A task holds one fragment in memory at a time, and processes several only if they exceed MAX_TASKS.
SHINGLES_PER_FRAGMENT = 2_000_000
MAX_TASKS = 50_000
# A shingle is hot if at least this many documents in one batch contain it. The most frequent are
# broadcast; any others are counted in their fragments like regular shingles.
HOT_SHINGLE_BATCH_THRESHOLD = 6
MAX_CROWDED = 250_000

_SEGMENT_HEADER_DTYPE = np.dtype([("key", "V12"), ("size", "i4"), ("held", "i4")])
_SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "i8"), ("count", "i4")])
_SUMMARY_SCHEMA = "key binary, size long, crowded array<long>, holders array<long>"
_PACKET_SCHEMA = "address int, crowded boolean, holders binary, items binary"
_SHARED_SHINGLES_SCHEMA = (
    "key binary, size long, shingles array<long>, counts array<int>"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShingleSets:
    """``members`` has every row's ``id``, ``text_hash``, and the ``key`` and ``size`` of its set.

    ``shared`` has one row per distinct set that may overlap another, with its shared ``shingles``.
    ``counts`` holds the frequency of each shingle, which is consistent across sets.
    """

    members: DataFrame
    shared: DataFrame


def build_shingle_sets(
    docs: DataFrame, width: int, id_column: str, text_column: str
) -> ShingleSets:
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)

    @arrow_udf(_SUMMARY_SCHEMA)
    def summarise(texts: pa.Array) -> pa.Array:
        return _summarise_texts(texts, width)

    texts = docs.select(id_column, text_column).toDF("id", "text")
    summaries = texts.select("id", xxhash64("text"), summarise("text"))
    members = checkpoint(
        summaries.toDF("id", "text_hash", "s").select("id", "text_hash", "s.*")
    )
    total_shingles = members.agg(F.sum("size")).first()[0] or 0
    n_fragments = max(
        get_shuffle_partitions(docs), total_shingles // SHINGLES_PER_FRAGMENT
    )
    hot_shingles = spark.sparkContext.broadcast(_collect_hot_shingles(members))

    def partition_sets(batches: Batches) -> Batches:
        for batch in batches:
            yield from _partition_shingle_sets(
                batch, width, n_fragments, hot_shingles.value
            )

    def count_shingles(batches: Batches) -> Batches:
        return _count_fragment_shingles(batches, n_fragments, hot_shingles.value)

    doc_partition = pmod(xxhash64("id", "text"), lit(n_fragments)).alias("home")
    packets = texts.select("text", doc_partition).mapInArrow(
        partition_sets, _PACKET_SCHEMA
    )
    shared = _shuffle_and_apply(
        _shuffle_and_apply(packets, n_fragments, count_shingles, _PACKET_SCHEMA),
        n_fragments,
        _reassemble_sets,
        _SHARED_SHINGLES_SCHEMA,
    )
    return ShingleSets(members.drop("crowded", "holders"), shared)


def _shuffle_and_apply(
    packets: DataFrame,
    n_partitions: int,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Repartition packets evenly by ``address`` and apply ``func`` once to each address's packets."""

    def apply_per_address(batches: Batches) -> Batches:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                [*find_run_starts(batch["address"].to_numpy()), len(batch)]
            )
        )
        for _, group in groupby(slices, lambda batch: batch["address"][0].as_py()):
            yield from func(group)

    partitioned = packets.repartitionById(
        min(n_partitions, MAX_TASKS), col("address") % MAX_TASKS
    )
    if n_partitions > MAX_TASKS:
        partitioned = partitioned.sortWithinPartitions("address")
    return partitioned.mapInArrow(apply_per_address, schema)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, deduplicated per text and sorted ascending, and their text indices."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    token_hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]

    # Zero-pad every text, so that one with too few words produces a single padded shingle.
    word_indices = np.arange(len(text_indices))
    positions = word_indices + text_indices * (width - 1)
    padded = np.zeros(len(text_indices) + len(texts) * (width - 1), np.uint64)
    padded[positions] = token_hashes[encoded.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    is_start = (
        word_indices <= np.maximum(offsets[:-1], offsets[1:] - width)[text_indices]
    )
    positions = positions[is_start]
    text_indices = text_indices[is_start].astype(np.int32)
    shingles = np.zeros(len(positions), np.uint64)
    for step in range(width):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + padded[step:][positions]
    shingles = pd.util.hash_array(shingles).view(np.int64)

    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = text_indices[order]
    distinct = find_run_starts(shingles, text_indices)
    return shingles[distinct], text_indices[distinct]


def _fingerprint_sets(
    shingles: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the size of each text's shingle set and a 96-bit fingerprint that identifies it."""
    sums = np.zeros((2, n_texts), np.uint64)
    np.add.at(sums[0], text_indices, shingles.view(np.uint64))
    np.add.at(sums[1], text_indices, pd.util.hash_array(shingles))
    fingerprints = np.zeros(n_texts, _SEGMENT_HEADER_DTYPE)
    fingerprints["key"] = np.ascontiguousarray(sums.T).view("V16").ravel().astype("V12")
    fingerprints["size"] = np.bincount(text_indices, minlength=n_texts)
    return fingerprints


def _summarise_texts(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's set key and size, reporting each hot shingle on its first text only."""
    shingles, text_indices = hash_shingles(texts, width)
    fingerprints = _fingerprint_sets(shingles, text_indices, len(texts))
    run_starts = find_run_starts(shingles)
    doc_counts = np.diff(run_starts, append=len(shingles))
    hot_indices = np.flatnonzero(doc_counts >= HOT_SHINGLE_BATCH_THRESHOLD)
    hot_indices = hot_indices[np.argsort(text_indices[run_starts[hot_indices]])]
    hot_per_text = np.bincount(
        text_indices[run_starts[hot_indices]], minlength=len(texts)
    )
    columns = {
        "key": pa.array(fingerprints["key"].tolist(), pa.binary()),
        "size": pa.array(fingerprints["size"], pa.int64()),
        "crowded": build_list_array(shingles[run_starts[hot_indices]], hot_per_text),
        "holders": build_list_array(doc_counts[hot_indices], hot_per_text),
    }
    return pa.record_batch(columns).to_struct_array()


def _collect_hot_shingles(members: DataFrame) -> pd.Series:
    """Collect the reported document counts of the most frequent shingles, indexed by shingle."""
    batch_counts = members.select(inline(arrays_zip("crowded", "holders")))
    totals = batch_counts.groupBy("crowded").agg(F.sum("holders").alias("holders"))
    top = totals.orderBy(desc("holders"), "crowded").limit(MAX_CROWDED).toArrow()
    return pd.Series(top["holders"].to_numpy(), top["crowded"].to_numpy())


@dataclass(frozen=True)
class _Segments:
    """Shingle set segments: each header in ``holders`` covers the next ``held`` of the ``items``."""

    holders: np.ndarray
    items: np.ndarray

    def take(self, indices: np.ndarray) -> "_Segments":
        headers = self.holders[indices]
        shifts = (
            lengths_to_offsets(self.holders["held"])[indices]
            - lengths_to_offsets(headers["held"])[:-1]
        )
        shifts = np.repeat(shifts, headers["held"])
        return _Segments(headers, self.items[shifts + np.arange(len(shifts))])

    def without_copies(self) -> "_Segments":
        is_first = ~pd.Index(self.holders["key"].tolist(), dtype=object).duplicated()
        return _Segments(
            self.holders[is_first],
            self.items[np.repeat(is_first, self.holders["held"])],
        )

    def repeats(self) -> pd.Series:
        """Return the count of each shingle that occurs in more than one set."""
        sorted_items = np.sort(self.items)
        return (
            pd.Series(
                sorted_items[1:][sorted_items[1:] == sorted_items[:-1]]
            ).value_counts(sort=False)
            + 1
        )

    def counted(self, counts: pd.Series) -> "_Segments":
        """Keep only the shingles present in ``counts`` and attach their counts."""
        positions = counts.index.get_indexer(self.items)
        headers = self.holders.copy()
        matched = np.flatnonzero(positions >= 0)
        headers["held"] = np.diff(
            np.searchsorted(matched, lengths_to_offsets(headers["held"]))
        )
        items = np.zeros(len(matched), _SHINGLE_COUNT_DTYPE)
        items["shingle"] = self.items[matched]
        items["count"] = counts.to_numpy().clip(max=2**31 - 1)[positions[matched]]
        return _Segments(headers[headers["held"] > 0], items)

    def packets(self, partition_ids: np.ndarray, crowded: bool) -> pa.RecordBatch:
        """Serialise the segments into one row per partition, given each segment's partition id."""
        order = np.argsort(partition_ids, kind="stable")
        sorted_segments = self.take(order)
        run_starts = find_run_starts(partition_ids[order])
        return pa.record_batch(
            {
                "address": pa.array(partition_ids[order[run_starts]], pa.int32()),
                "crowded": np.full(len(run_starts), crowded),
                "holders": _serialise_slices(sorted_segments.holders, run_starts),
                "items": _serialise_slices(
                    sorted_segments.items,
                    lengths_to_offsets(sorted_segments.holders["held"])[run_starts],
                ),
            }
        )


def _partition_shingle_sets(
    batch: pa.RecordBatch, width: int, n_fragments: int, crowded: pd.Series
) -> Batches:
    """Partition each set's regular shingles by hash range and its hot shingles by document."""
    shingles, text_indices = hash_shingles(batch["text"], width)
    fingerprints = _fingerprint_sets(shingles, text_indices, len(batch))
    doc_partitions = batch["home"].to_numpy()
    hot_mask = crowded.index.get_indexer(shingles) >= 0
    set_keys = pd.DataFrame(
        {"key": fingerprints["key"].tolist(), "home": doc_partitions}
    )
    text_indices = text_indices.astype(np.min_scalar_type(len(batch)))
    # Deduplicate only within a target partition, so a retry sends each task the same data.
    for is_hot, dedup_columns in (False, ["key"]), (True, ["key", "home"]):
        selected = np.flatnonzero(
            ~set_keys.duplicated(dedup_columns).to_numpy()[text_indices]
            & (hot_mask == is_hot)
        )
        selected = selected[np.argsort(text_indices[selected], kind="stable")]
        items = shingles[selected]
        item_text_indices = text_indices[selected]
        partition_ids = (
            doc_partitions[item_text_indices]
            if is_hot
            else _hash_range_index(items, n_fragments)
        )
        run_starts = find_run_starts(item_text_indices, partition_ids)
        headers = fingerprints[item_text_indices[run_starts]]
        headers["held"] = np.diff(run_starts, append=len(items))
        yield _Segments(headers, items).packets(partition_ids[run_starts], is_hot)


def _count_fragment_shingles(
    batches: Batches, n_fragments: int, crowded: pd.Series
) -> Batches:
    """Emit each segment's shared shingles with their counts, partitioned by set key."""
    regular, hot = _read_segments(batches, np.dtype("i8"))
    regular = regular.without_copies()
    counted = {False: regular.counted(regular.repeats()), True: hot.counted(crowded)}
    for is_hot, segments in counted.items():
        partition_ids = _hash_range_index(
            segments.holders["key"].astype("V8").view("i8"), n_fragments
        )
        yield segments.packets(partition_ids, is_hot)


def _reassemble_sets(batches: Batches) -> Batches:
    """Merge the segments of each set into a single row."""
    segments = _concat_segments(_read_segments(batches, _SHINGLE_COUNT_DTYPE))
    segments = segments.take(np.argsort(segments.holders["key"]))
    run_starts = find_run_starts(segments.holders["key"])
    lengths = np.add.reduceat(segments.holders["held"], run_starts)
    yield pa.record_batch(
        {
            "key": pa.array(segments.holders["key"][run_starts].tolist(), pa.binary()),
            "size": pa.array(segments.holders["size"][run_starts], pa.int64()),
            "shingles": build_list_array(segments.items["shingle"].copy(), lengths),
            "counts": build_list_array(segments.items["count"].copy(), lengths),
        }
    )


def _read_segments(batches: Batches, item_dtype: np.dtype) -> list[_Segments]:
    """Read a task's regular and hot segments, deduplicating the hot segments of identical sets."""
    hot = _Segments(np.zeros(0, _SEGMENT_HEADER_DTYPE), np.zeros(0, item_dtype))
    regular = [hot]
    for batch in batches:
        regular.append(
            _deserialise_segments(batch.filter(pc.invert(batch["crowded"])), item_dtype)
        )
        hot = _concat_segments(
            [hot, _deserialise_segments(batch.filter(batch["crowded"]), item_dtype)]
        ).without_copies()
    return [_concat_segments(regular), hot]


def _concat_segments(parts: list[_Segments]) -> _Segments:
    return _Segments(
        *map(np.concatenate, zip(*((part.holders, part.items) for part in parts)))
    )


def _hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal ranges of the 64-bit hash space."""
    return ((hashes >> 32) + (1 << 31)) * n_ranges >> 32


def _serialise_slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
    )


def _deserialise_segments(packets: pa.RecordBatch, item_dtype: np.dtype) -> _Segments:
    headers, items = (
        b"".join(packets[name].to_pylist()) for name in ("holders", "items")
    )
    return _Segments(
        np.frombuffer(headers, _SEGMENT_HEADER_DTYPE), np.frombuffer(items, item_dtype)
    )
