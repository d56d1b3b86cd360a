"""Split-block Bloom filters stored as tables of 64-bit words and probed with built-in functions.

A 64-bit hash selects one word and one bit in each of its four 16-bit lanes, so a probe is a single
lookup. The table is sparse: all-zero words are not stored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
)

from starloom.llm.columns import unused_column_names
from starloom.llm.shuffles import checkpoint, checkpoint_with_metrics, salted_join

LANES = 4
# Maximum number of words in a broadcast filter (16 MB when stored as rows).
BROADCAST_WORDS = 1 << 20


def bloom_word_index(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, 4 * LANES) % n_words


def bloom_bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(LANES)
    )
    one = lit(1).cast("long")
    masks = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def might_contain(word_bits: Column, key_hash: Column) -> Column:
    """Check whether a word has all the bits for a hash set. A missing (null) word counts as 0."""
    return (
        bitwise_not(coalesce(word_bits, lit(0))).bitwiseAND(bloom_bit_mask(key_hash))
        == 0
    )


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, lookup_df: DataFrame, id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and possible matches of the hashes in ``lookup_df``.

    Only possible matches need further processing. The single-column ``lookup_df`` is broadcast as
    a fixed-size Bloom filter to avoid shuffling the rows. If more than half of the filter's bits
    are set, this falls back to a salted join, checkpointed so that it runs only once.
    """
    hash_col, word_col, bits_col = unused_column_names(rows, "hashed", "word", "bits")
    hashed_df = rows.withColumn(hash_col, key_hash)
    lookup_df = lookup_df.toDF(hash_col)
    key = col(hash_col)
    by_word = lookup_df.groupBy(bloom_word_index(key, BROADCAST_WORDS).alias(word_col))
    bloom_df, metrics = checkpoint_with_metrics(
        by_word.agg(bit_or(bloom_bit_mask(key)).alias(bits_col)),
        ones=F.sum(bit_count(bits_col)),
    )
    if (metrics["ones"] or 0) <= 32 * BROADCAST_WORDS:
        same_word = bloom_word_index(key, BROADCAST_WORDS) == col(word_col)
        probed_df = hashed_df.join(broadcast(bloom_df), same_word, "left")
        hit = might_contain(col(bits_col), key)
    else:
        flags_df = lookup_df.distinct().withColumn(bits_col, lit(True))
        probed_df = checkpoint(
            salted_join(hashed_df, flags_df, [hash_col], [id_column], "left")
        )
        hit = isnotnull(bits_col)
    return probed_df.filter(~hit).drop(hash_col, word_col, bits_col), probed_df.filter(
        hit
    ).drop(hash_col, word_col, bits_col)
