"""Bloom filter cascades: exact set membership tests for keys from a known universe.

Level 0 holds the member keys, level 1 the non-members that are false positives at level 0, level 2
the members that are false positives at level 1, and so on until a level has no false positives. A
key is a member if it passes an odd number of consecutive levels, starting at level 0 (Larisch et
al., "CRLite", 2017).
"""

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from starloom.llm.shuffles import checkpoint

# A level is a tuple of (number of hash functions, bit array).
Level = tuple[int, np.ndarray]

# Levels are broadcast. This limit allows on the order of a hundred million member keys.
MAX_LEVEL_BYTES = 256 << 20
_MIN_HASHES = 6


def build_cascade(members_df: DataFrame, universe_df: DataFrame) -> list[Level]:
    """Build the cascade levels from two DataFrames, each with one non-null string column.

    The universe may contain duplicate keys. The cascade grows linearly with the number of members
    and only logarithmically with the size of the universe.
    """
    included_df = checkpoint(members_df.toDF("key").distinct())
    excluded_df = universe_df.toDF("key")
    levels: list[Level] = []
    while n_keys := included_df.count():
        # Use enough hash functions to get about as many false positives as the level has keys.
        n_hashes = max(_MIN_HASHES, ceil(log2(excluded_df.count() / n_keys + 1)))
        depth = len(levels)
        levels.append(
            _build_level(
                included_df, depth, n_hashes, ceil(n_keys * n_hashes / log(2) / 8)
            )
        )
        false_positives_df = _filter_by_level(excluded_df, depth, levels[-1])
        if depth == 0:
            false_positives_df = false_positives_df.distinct().join(
                included_df, "key", "left_anti"
            )
        included_df, excluded_df = checkpoint(false_positives_df), included_df
    return levels


def contains(levels: list[Level], keys: pa.Array) -> np.ndarray:
    """Return a membership mask for ``keys``, exact for members and for keys in the universe."""
    values = _as_bytes(keys)
    is_member = np.zeros(len(values), bool)
    candidates = np.arange(len(values))
    for depth, level in enumerate(levels):
        candidates = candidates[_level_might_contain(level, depth, values[candidates])]
        is_member[candidates] = depth % 2 == 0
    return is_member


def _build_level(keys_df: DataFrame, depth: int, n_hashes: int, n_bytes: int) -> Level:
    if n_bytes > MAX_LEVEL_BYTES:
        raise ValueError(
            f"the list needs a filter of {n_bytes} bytes; apply it in parts"
        )
    n_words = n_bytes // 8 + 1

    def compute_bit_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word_indices, masks in _iter_probes(
                _as_bytes(batch["key"]), depth, n_hashes, n_words
            ):
                yield pa.record_batch({"word": word_indices, "bits": masks})

    masks_df = keys_df.mapInArrow(compute_bit_masks, "word long, bits long")
    nonzero_words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bit_array = np.zeros(n_words, np.int64)
    bit_array[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return n_hashes, bit_array


def _filter_by_level(keys_df: DataFrame, depth: int, level: Level) -> DataFrame:
    broadcast_level = keys_df.sparkSession.sparkContext.broadcast(level)

    @arrow_udf("boolean")
    def might_contain(batch: pa.Array) -> pa.Array:
        return pa.array(
            _level_might_contain(broadcast_level.value, depth, _as_bytes(batch))
        )

    return keys_df.where(might_contain("key"))


def _level_might_contain(level: Level, depth: int, values: np.ndarray) -> np.ndarray:
    n_hashes, bit_array = level
    matches = np.ones(len(values), bool)
    for word_indices, masks in _iter_probes(values, depth, n_hashes, len(bit_array)):
        matches &= bit_array[word_indices] & masks != 0
    return matches


def _iter_probes(
    values: np.ndarray, depth: int, n_hashes: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and bit masks for each hash function.

    Hashes are seeded by depth, so a collision at one level does not carry over to the next.
    """
    hashes = pd.util.hash_array(values, hash_key=f"{depth:016}", categorize=False)
    for _ in range(n_hashes):
        hashes = pd.util.hash_array(hashes)
        word_indices, bit_positions = np.divmod(
            (hashes % np.uint64(64 * n_words)).astype(np.int64), 64
        )
        yield word_indices, 1 << bit_positions


def _as_bytes(keys: pa.Array) -> np.ndarray:
    return keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
