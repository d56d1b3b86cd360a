"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last filter rows without changing the schema. See the operators' docstrings for how nulls,
empty and very long texts, ties and duplicate rows are handled. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import exact_dedup, mixing, quality
from starloom.llm.columns import unused_column_names, coalesce_text
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.queries import (
    METADATA_TARGETS,
    MIXTURE_SHARE,
    TOPIC_TARGET,
    read_documents,
)
from starloom.llm.tokenising import Tokeniser
from starloom.runtime.scratch import new_scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null is treated as empty text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group."""
    return JaccardJoin(docs).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture by topic, language and source; null is its own category."""
    (topic_col,) = unused_column_names(docs, "topic")
    labelled_df = docs.withColumn(topic_col, mixing.infer_topic(coalesce_text("text")))
    targets = {topic_col: TOPIC_TARGET, **METADATA_TARGETS}
    return mixing.sample_mixture(labelled_df, targets, MIXTURE_SHARE).drop(topic_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``n_tokens``; null or empty text has no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    """
    return Tokeniser(spark).encode(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written to Parquet for the next stage, and its intermediate tables are
    then deleted.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(output_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
    return docs
