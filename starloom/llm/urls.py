"""Apply URL allowlists and blocklists without joining or shuffling the pages.

Each URL has a few candidate rule keys: a parent domain of its host followed by a prefix of its path.
The candidate keys of all pages form the universe of a Bloom filter cascade, which identifies the
rules among them with no false positives. A second cascade, over the rules only, identifies block rules.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from starloom.llm.batches import limit_arrow_batch_size, build_list_array
from starloom.llm.cascade import build_cascade, contains
from starloom.llm.columns import ascii_lower, unused_column_names, coalesce_text
from starloom.llm.shuffles import checkpoint

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host`` and ``path``, the best matching ``rule`` or null, and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule matches
    its host and all subdomains by path prefix. The longest rule takes precedence; ties go to the
    longer host, then to ``block``. Hosts are compared after ASCII lower-casing.

    A null URL, or one without ``://``, has an empty host and path. Unmatched pages get ``default``.
    The verdict depends only on the row's full URL, so duplicate rows get the same result. A null rule
    path is treated as empty; rules with no host or verdict, or whose path lacks a leading slash, are
    ignored. ``pages`` is read several times and must return the same URLs each time.
    """
    limit_arrow_batch_size(pages.sparkSession)
    rule_lookup = checkpoint(_build_rule_lookup(rules))
    url = coalesce_text(url_column)
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    candidate_keys = _candidate_rule_keys(rule_lookup)
    rule_cascade = build_cascade(
        rule_lookup.select("key"), parsed.select(explode(candidate_keys))
    )
    block_cascade = build_cascade(
        rule_lookup.filter("blocks").select("key"), rule_lookup.select("key")
    )
    cascades = pages.sparkSession.sparkContext.broadcast((rule_cascade, block_cascade))

    @arrow_udf("array<struct<key: string, blocks: boolean>>")
    def match_rules(candidates: pa.Array) -> pa.Array:
        is_rule = contains(cascades.value[0], candidates.flatten())
        matched_keys = candidates.flatten().filter(is_rule)
        verdicts = pa.record_batch(
            {"key": matched_keys, "blocks": contains(cascades.value[1], matched_keys)}
        )
        row_indices = np.repeat(
            np.arange(len(candidates)), pc.list_value_length(candidates)
        )[is_rule]
        return build_list_array(
            verdicts.to_struct_array(),
            np.bincount(row_indices, minlength=len(candidates)),
        )

    def build_precedence_key(rule: Column) -> Column:
        host_length = F.length(substring_index(rule["key"], "/", 1))
        return struct(F.length(rule["key"]), host_length, rule.alias("rule"))

    (rule_column,) = unused_column_names(parsed, "deciding")
    best_match = array_max(
        transform(match_rules(candidate_keys), build_precedence_key)
    )["rule"]
    with_rule = parsed.withColumn(rule_column, best_match)
    matched_rule = col(rule_column)
    rule_verdict = when(matched_rule["blocks"], "block").otherwise("allow")
    verdict = when(matched_rule.isNull(), default).otherwise(rule_verdict)
    return with_rule.withColumns(
        {"rule": matched_rule["key"], "verdict": verdict}
    ).drop(rule_column)


def _build_rule_lookup(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = coalesce_text("path")
    well_formed = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    valid_rules = rules.filter(well_formed & col("verdict").isin("allow", "block"))
    return valid_rules.groupBy(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(bool_or(col("verdict") == "block").alias("blocks"))


def _candidate_rule_keys(rule_lookup: DataFrame) -> Column:
    """Build keys by truncating ``host`` and ``path`` to each rule's label count and path length."""
    shapes = sorted(
        rule_lookup.select("labels", "path_length").distinct().collect()
    ) or [(1, 0)]
    shapes_array = expr(
        f"array({', '.join(f'array({labels}, {length})' for labels, length in shapes)})"
    )

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape[0])
        return concat(domain, left("path", shape[1]))

    return array_distinct(transform(shapes_array, build_key))
