"""Pre-filter rows with a Bloom filter, without a shuffle, so only possible matches need a join."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, lit, pmod

from starloom.runtime.scratch import materialise_with_metrics

# Cap the broadcast filter at 8 MB. Overfilling it only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 20

_HASHES_PER_WORD = 2
# The six hash bits at each offset select one bit in the hash's filter word.
_BIT_OFFSETS = (40, 46, 52, 58)


def might_contain_any(members: DataFrame, hashes: Sequence[Column]) -> Column:
    """Return whether any of the 64-bit ``hashes`` might be in the single-column ``members`` table.

    Occasional false positives are possible; false negatives are not. Spark aggregates the members
    into Bloom filter words, and only those are collected to the driver.
    """
    hashes_df, metrics = materialise_with_metrics(members.toDF("hash"), size=count("*"))
    num_words = min(metrics["size"] // _HASHES_PER_WORD + 1, MAX_FILTER_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    word_masks = (
        hashes_df.groupBy(pmod("hash", lit(num_words)))
        .agg(expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    broadcast_words = members.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("boolean")
    def probe_filter(*columns: pa.Array) -> pa.Array:
        probe_hashes = np.stack([column.to_numpy() for column in columns])
        word = broadcast_words.value[probe_hashes % num_words]
        bit_matches = [
            word >> (probe_hashes >> offset & 63) & 1 for offset in _BIT_OFFSETS
        ]
        return pa.array(np.all(bit_matches, axis=0).any(axis=0))

    return probe_filter(*hashes)
