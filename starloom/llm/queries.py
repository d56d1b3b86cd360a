"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline_outer,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starloom.llm import exact_dedup, line_dedup, mixing, quality, sharding, urls
from starloom.llm.columns import coalesce_text, word_count
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.license_scan import scan_licenses
from starloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from starloom.llm.tokenising import Tokeniser
from starloom.operators.frames import literal_rows

SHARDS = 8

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# The training mixture samples half of all tokens, rebalancing sources most and topics least.
MIXTURE_SHARE = 0.5
TOPIC_TARGET = mixing.TemperatureTarget(0.9)
METADATA_TARGETS = {
    "lang": mixing.TemperatureTarget(0.7),
    "source": mixing.TemperatureTarget(0.5),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    metrics = {
        "n_words": word_count,
        "word_chars": quality.word_chars,
        "n_symbols": quality.symbol_count,
        "n_dup_lines": quality.duplicate_line_count,
        "n_repeat_words": quality.repeated_word_count,
    }
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    failed = quality.TOO_SHORT.rejects(n_words) | quality.REPETITIVE.rejects(
        n_repeats, n_words
    )
    quality_df = quality.apply_quality_rules(
        read_documents(spark, data_dir), report=metrics
    )
    return quality_df.select("doc_id", *metrics, failed.alias("base_failed"), "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest (newest) id as kept."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    digest = sha2(coalesce_text("text"), 256).alias("text_sha256")
    marked_df = exact_dedup.mark_exact_duplicates(docs_df, keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability in the training mixture and whether it was sampled."""
    text = coalesce_text("text")
    derived_columns = {"topic": mixing.infer_topic(text), "n_tokens": word_count(text)}
    docs_df = read_documents(spark, data_dir).withColumns(derived_columns)
    mixture_df = mixing.calibrate_mixture(
        docs_df, {"topic": TOPIC_TARGET, **METADATA_TARGETS}, MIXTURE_SHARE
    )
    return mixture_df.select(
        "doc_id", "source", "lang", *derived_columns, "probability", "sampled"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, clustering by source, language and size.

    ``law`` names the balancing strategy, ``rows``: shard row counts differ by at most one. Changing
    the shard count requires a full reshard, so ``grown_shard`` is null.
    """
    text = coalesce_text("text")
    text_stats = {
        "size": octet_length(text).cast("long") + 1,
        "text_crc32": crc32(text),
    }
    docs_df = read_documents(spark, data_dir).withColumns(text_stats)
    docs_df = docs_df.select("doc_id", "source", "lang", *text_stats)
    sharded_df = sharding.assign_shards(
        docs_df, ["source", "lang", "size"], SHARDS, ties=["text_crc32", "doc_id"]
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", *text_stats, strategy, "shard", "slot", grown_shard, "curve_index"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.75)."""
    return JaccardJoin(read_documents(spark, data_dir)).components()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after keeping shared lines only in the newest one containing them."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    digest = sha2(coalesce_text("text"), 256).alias("kept_sha256")
    deduplicated_df = line_dedup.drop_repeated_lines(docs_df, keep="largest")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and whether the URL rules allow or block it."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    verdicts_df = urls.apply_url_rules(
        pages_df, literal_rows(spark, URL_RULES, urls.RULE_SCHEMA)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    return Tokeniser(spark).encode(docs_df)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus regex match counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return scan_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licence match with its coefficient and position; nulls if a document has none."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.select("doc_id", inline_outer("licenses"))
