"""Line-level deduplication across documents, for boilerplate such as menus, footers and notices.

Each task inserts its line hashes into two Bloom filters, *seen once* and *seen twice*, which are
then merged per shard. Only hashes in the seen-twice filter are counted. Those that occur in enough
documents are verified against the actual line text, and one document is chosen to keep the line.
As a result, text is shuffled only for documents that contain a duplicate line.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    col,
    collect_set,
    count_distinct,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.batches import build_list_array, find_run_starts
from starloom.llm.bloom import (
    BROADCAST_WORDS,
    LANES,
    bloom_bit_mask,
    might_contain,
    split_by_bloom_filter,
    bloom_word_index,
)
from starloom.llm.columns import (
    WHITESPACE,
    Keep,
    ascii_lower,
    let,
    select_survivor,
    unused_column_names,
    coalesce_text,
)
from starloom.llm.shuffles import (
    checkpoint,
    salted_join,
    get_shuffle_partitions,
    with_salted_aggregates,
)

# Three lines per 64-bit word gives a false positive rate of about 1% for unique lines.
LINES_PER_WORD = 3
WORDS_PER_SHARD = 1 << 22

_LINE_POSITION_COLUMNS = ["id", "text_hash", "at"]
_PARTIAL_FILTER_SCHEMA = (
    "shard int, places array<long>, once array<long>, twice array<long>"
)


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Keep = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lower-casing A-Z. A line of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is retained only
    in the one with the smallest or largest id, depending on ``keep``.

    A null or empty text counts as one empty line and is left unchanged. Duplicate rows count as one
    document and all get the same result. Rows that tie on the surviving id all keep the line, and a
    null id is chosen only if every document containing the line has a null id. Lines and texts are
    compared in full, regardless of length.
    """
    text = coalesce_text(text_column)
    (match_column,) = unused_column_names(docs, "marked")
    matches = col(match_column)

    def select_with_doc_key(df: DataFrame, lines: Column) -> DataFrame:
        return df.select(id_column, xxhash64(text), lines).toDF(
            "id", "text_hash", "lines"
        )

    def find_frequent_lines(lines: DataFrame, key_column: str) -> DataFrame:
        doc_count = count_distinct(struct("id", "text_hash"))
        survivor = select_survivor(keep, col("id"), lit(0))
        counted = with_salted_aggregates(
            lines,
            [key_column],
            _LINE_POSITION_COLUMNS,
            holders=doc_count,
            first=survivor,
        )
        return counted.filter(col("holders") >= min_documents)

    def join_line_numbers(df: DataFrame, line_numbers: DataFrame) -> DataFrame:
        condition = col(id_column).eqNullSafe(matches["id"]) & (
            xxhash64(text) == matches["text_hash"]
        )
        return df.join(
            line_numbers.select(struct("*").alias(match_column)), condition, "left"
        )

    split_docs = select_with_doc_key(docs, split(text, "\n"))
    lines = split_docs.select("*", posexplode("lines").alias("at", "line"))
    trimmed = btrim("line", lit(WHITESPACE))
    long_lines = lines.filter(length(trimmed) >= min_chars)
    dedup_key = ascii_lower(trimmed)
    hashes = checkpoint(
        long_lines.select(*_LINE_POSITION_COLUMNS, xxhash64(dedup_key).alias("hashed"))
    )
    candidates = checkpoint(
        _collect_line_numbers(
            find_frequent_lines(_find_candidate_duplicates(hashes), "hashed")
        )
    )

    candidate_hashes = candidates.select("text_hash")
    clean_docs, candidate_docs = split_by_bloom_filter(
        docs, xxhash64(text), candidate_hashes, id_column
    )
    candidate_docs = checkpoint(join_line_numbers(candidate_docs, candidates))
    matched_docs = candidate_docs.filter(matches.isNotNull())
    candidate_lines = select_with_doc_key(
        matched_docs, _select_lines(text, matches["lines"])
    ).select("*", inline("lines"))
    confirmed = find_frequent_lines(
        candidate_lines.withColumn("line", dedup_key), "line"
    )
    docs_to_dedup = join_line_numbers(
        matched_docs.drop(match_column),
        _collect_line_numbers(confirmed.filter("NOT id <=> first.id")),
    )

    retained_line_numbers = array_except(
        sequence(lit(0), _line_count(text) - 1), matches["lines"]
    )
    deduped_text = array_join(_select_lines(text, retained_line_numbers)["line"], "\n")
    output_columns = {
        text_column: when(matches.isNull(), col(text_column)).otherwise(deduped_text),
        "n_lines": _line_count(text).cast("long"),
        "n_dropped": zeroifnull(array_size(matches["lines"])).cast("long"),
    }
    unchanged_docs = candidate_docs.filter(matches.isNull()).union(
        clean_docs.withColumn(match_column, lit(None))
    )
    return (
        docs_to_dedup.union(unchanged_docs)
        .withColumns(output_columns)
        .drop(match_column)
    )


def _line_count(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n"))) + 1


def _select_lines(text: Column, line_numbers: Column) -> Column:
    def extract_lines(lines: Column) -> Column:
        return transform(
            line_numbers, lambda i: struct(i.alias("at"), lines[i].alias("line"))
        )

    return let(split(text, "\n"), extract_lines)


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("id", "text_hash").agg(collect_set("at").alias("lines"))


def _find_candidate_duplicates(lines: DataFrame) -> DataFrame:
    """Return all lines whose hash occurs more than once, plus a few Bloom filter false positives."""
    line_hash = col("hashed")
    n_words = lines.count() // LINES_PER_WORD + 1
    indexed = lines.withColumn("word", bloom_word_index(line_hash, n_words))
    duplicate_filter = checkpoint(
        build_duplicate_filter(
            indexed.select("word", bloom_bit_mask(line_hash)), n_words
        )
    )
    if duplicate_filter.count() <= BROADCAST_WORDS:
        joined = indexed.join(broadcast(duplicate_filter), "word")
    else:
        joined = salted_join(
            indexed, duplicate_filter, ["word"], _LINE_POSITION_COLUMNS
        )
    return checkpoint(
        joined.filter(might_contain(col("bits"), line_hash)).select(*lines.columns)
    )


def build_duplicate_filter(entries: DataFrame, n_words: int) -> DataFrame:
    """Build the seen-twice Bloom filter from (word index, bit mask) entries.

    Returns the ``bits`` set by at least two entries for each ``word``. Words with an empty lane
    cannot match any hash and are omitted.
    """
    n_shards = max(get_shuffle_partitions(entries), n_words // WORDS_PER_SHARD)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _build_partial_filters(
                batch[0].to_numpy(), batch[1].to_numpy(), n_shards
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, n_words // n_shards + 1), np.int64)
        shard = 0
        for batch in batches:
            shard = batch["shard"][0].as_py()
            arrays = (
                batch[name].flatten().to_numpy() for name in ("places", "once", "twice")
            )
            offsets, new_once, new_twice = _merge_filter_words(*arrays)
            twice[offsets] |= new_twice | once[offsets] & new_once
            once[offsets] |= new_once
        offsets = np.flatnonzero(twice.view(np.uint16).reshape(-1, LANES).all(axis=1))
        yield pa.record_batch(
            {"word": offsets * n_shards + shard, "bits": twice[offsets]}
        )

    partial_filters = entries.toDF("word", "bits").mapInArrow(
        build_partials, _PARTIAL_FILTER_SCHEMA
    )
    return partial_filters.repartitionById(n_shards, "shard").mapInArrow(
        merge_partials, "word long, bits long"
    )


def _build_partial_filters(
    words: np.ndarray, bits: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build sparse seen-once and seen-twice filters for a batch, with one row per affected shard."""
    words, once, twice = _merge_filter_words(words, bits, np.zeros_like(bits))
    offsets, shard_ids = np.divmod(words, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    target_shards, lengths = np.unique(shard_ids, return_counts=True)
    columns = {"places": offsets, "once": once, "twice": twice}
    list_arrays = {
        name: build_list_array(values[order], lengths)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": pa.array(target_shards, pa.int32()), **list_arrays}
    )


def _merge_filter_words(
    words: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries by word index, adding to ``twice`` any bit set in multiple ``once`` masks."""
    order = np.argsort(words)
    words = words[order]
    once = once[order]
    twice = twice[order]
    # Segmented suffix scan: double the stride until each word's first entry aggregates its whole run.
    stride = 1
    while (same_word := words[stride:] == words[:-stride]).any():
        shifted_once = once[stride:] * same_word
        twice[:-stride] |= twice[stride:] * same_word | once[:-stride] & shifted_once
        once[:-stride] |= shifted_once
        stride *= 2
    run_starts = find_run_starts(words)
    return words[run_starts], once[run_starts], twice[run_starts]
