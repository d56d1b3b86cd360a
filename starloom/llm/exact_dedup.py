"""Exact deduplication using a 128-bit content hash, verified byte for byte.

Only hashes are shuffled to find duplicate groups; texts are shuffled only if their hash repeats.
To limit skew, large groups are aggregated map-side and the results are joined back on a salted key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from starloom.llm.bloom import split_by_bloom_filter
from starloom.llm.columns import (
    Keep,
    select_survivor,
    unused_column_names,
    coalesce_text,
)
from starloom.llm.shuffles import compute_salt, with_row_ids


def md5_digest(text: Column) -> Column:
    return unhex(md5(text))


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Keep = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = md5_digest,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` for each row's group of identical texts.

    Exactly one row per group is marked as kept: the one with the smallest or largest id. Null text
    is treated as empty, and texts are compared in full regardless of length. Null ids rank last.
    Duplicate rows all count towards the group size, and only one is kept if ids tie. Different
    texts whose ``content_hash`` collides remain in separate groups.
    """
    (result_col,) = unused_column_names(docs, "verdict")
    marked_df = _add_dedup_result(
        docs, result_col, keep, id_column, text_column, content_hash
    )
    output_columns = {
        name: col(result_col)[name] for name in ("keep_id", "group_size", "kept")
    }
    return marked_df.withColumns(output_columns).drop(result_col)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Keep = "smallest",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with the schema unchanged."""
    (result_col,) = unused_column_names(docs, "verdict")
    marked_df = _add_dedup_result(
        docs, result_col, keep, id_column, text_column, md5_digest
    )
    return marked_df.filter(col(result_col)["kept"]).drop(result_col)


def _add_dedup_result(
    docs: DataFrame,
    result_col: str,
    keep: Keep,
    id_column: str,
    text_column: str,
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    doc_id = col(id_column)
    text = coalesce_text(text_column)
    digest = content_hash(text)
    duplicate_digests_df = (
        docs.select(digest.alias("digest"))
        .groupBy("digest")
        .count()
        .filter("count > 1")
    )
    lookup_df = duplicate_digests_df.select(xxhash64("digest"))
    unique_df, candidates_df = split_by_bloom_filter(
        docs, xxhash64(digest), lookup_df, id_column
    )
    candidates_df, row_id_col = with_row_ids(candidates_df)
    salt = compute_salt(candidates_df, [row_id_col])

    groups_df = candidates_df.groupBy(
        digest.alias("digest"), text.alias("content")
    ).agg(
        select_survivor(keep, doc_id, col(row_id_col)).alias("best"),
        count("*").alias("size"),
        collect_set(salt).alias("salts"),
    )
    # Carry the group's text into the join only when it is needed to resolve a hash collision.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = groups_df.withColumn("content", when(has_collision, col("content")))
    salted_df = groups_df.withColumn("salt", explode("salts")).drop("salts")

    group = col(result_col)
    same_salted_key = (digest == group["digest"]) & (salt == group["salt"])
    same_content = coalesce(group["content"] == text, lit(True))
    joined_df = candidates_df.join(
        salted_df.select(struct("*").alias(result_col)), same_salted_key & same_content
    )
    group_result = _verdict(
        group["best"]["id"], group["size"], group["best"]["tie"] == col(row_id_col)
    )
    unique_result = _verdict(doc_id, lit(1).cast("long"), lit(True))
    return unique_df.withColumn(result_col, unique_result).union(
        joined_df.withColumn(result_col, group_result).drop(row_id_col)
    )


def _verdict(keep_id: Column, group_size: Column, is_kept: Column) -> Column:
    return struct(
        keep_id.alias("keep_id"), group_size.alias("group_size"), is_kept.alias("kept")
    )
