"""SentencePiece encoding and decoding, with very long documents distributed across tasks.

A document longer than one chunk is split at fixed offsets, even inside words. The state at a chunk
boundary is the piece that spans it. Each chunk yields a matrix of best scores between its two
boundary states, an associative max-plus scan over the matrices resolves every boundary state, and
each chunk is then backtraced independently. The ids match those from encoding the whole text at once.
"""

import os
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_list,
    flatten,
    length,
    md5,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from starloom.llm.batches import limit_arrow_batch_size
from starloom.llm.columns import unused_column_names, coalesce_text
from starloom.llm.max_plus import viterbi_decode
from starloom.llm.piece_model import PieceModel, parse_model_args
from starloom.llm.shuffles import checkpoint, get_shuffle_partitions

CHUNK_CHARS = 16_384
DEFAULT_MODEL = "piece_bpe_32k.model"

# Chunks overlap by a margin, so that each contains every piece that spans one of its boundaries.
_CHUNK_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "entry": pa.int32(), "leave": pa.int32()}
)
_CHUNKS_SCHEMA = "array<struct<text: string, entry: int, leave: int>>"
_ENCODED_SCHEMA = "ids array<int>, round_trip boolean"


class Tokeniser:
    """Tokeniser for a unigram or BPE model file, loaded from ``TOKENIZER_DIR`` by default."""

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model_args = parse_model_args(path.read_bytes())
        self._margin = model_args["longest"]
        self._model = spark.sparkContext.broadcast(model_args)
        limit_arrow_batch_size(spark)

    def encode(
        self,
        docs: DataFrame,
        *,
        chunk_chars: int = CHUNK_CHARS,
        text_column: str = "text",
    ) -> DataFrame:
        """Replace the text with its token ``ids``, without BOS or EOS tokens, and add ``n_tokens``.

        ``round_trip`` indicates whether the ids decode back to the text, which the model's
        normalisation or an unknown character may prevent.

        Each input row, including duplicates, produces one output row; no id column is required.
        Null or empty text has no ids. Ties between unigram segmentations are broken arbitrarily.
        """
        if chunk_chars < self._margin:
            raise ValueError(
                f"a chunk must hold the longest piece, {self._margin} characters"
            )
        (result_column,) = unused_column_names(docs, "encoded")
        needs_chunking = length(coalesce_text(text_column)) > chunk_chars
        # Single-chunk documents have no internal boundaries, so they skip the scan.
        encoded = self._function(_encode_texts, _ENCODED_SCHEMA)(text_column)
        short_docs = (
            docs.filter(~needs_chunking)
            .withColumn(result_column, encoded)
            .drop(text_column)
        )
        long_docs = self._encode_in_chunks(
            docs.filter(needs_chunking), result_column, chunk_chars, text_column
        )
        ids = col(result_column)["ids"]
        round_trip = col(result_column)["round_trip"]
        results = {
            "ids": ids,
            "n_tokens": size(ids).cast("long"),
            "round_trip": round_trip,
        }
        return short_docs.union(long_docs).withColumns(results).drop(result_column)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, returning null for a null array.

        Null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to
        U+FFFD. SentencePiece represents a space as U+2581, so that character decodes to a space.
        """
        return self._function(PieceModel.decode, "string")(ids)

    def _encode_in_chunks(
        self, docs: DataFrame, result_column: str, chunk_chars: int, text_column: str
    ) -> DataFrame:
        split_texts = partial(
            _split_into_chunks, chunk_chars=chunk_chars, margin=self._margin
        )
        split_udf = self._function(split_texts, _CHUNKS_SCHEMA)
        # Only the first chunk carries the other columns; the result column holds the text's MD5 for now.
        packed = docs.withColumn(result_column, md5(text_column))
        packed = packed.select(
            struct("*").dropFields(text_column).alias("rest"), text_column
        )
        numbered = packed.toDF("rest", "text").withColumn(
            "row", monotonically_increasing_id()
        )
        chunks = numbered.select(
            "row", "rest", posexplode(split_udf("text")).alias("at", "chunk")
        )
        chunks = checkpoint(
            chunks.withColumn("rest", when(col("at") == 0, col("rest")))
        )
        partitioned = chunks.repartition(get_shuffle_partitions(docs), "row", "at")

        matrix = self._function(_compute_transfer_matrices, "array<array<double>>")(
            "chunk"
        )
        matrix_chains = (
            partitioned.withColumn("part", matrix)
            .groupBy("row")
            .agg(_collect_ordered_parts().alias("parts"))
        )
        boundary_states = posexplode(
            arrow_udf(_decode_boundary_states, "array<array<int>>")("parts")
        )
        states = checkpoint(
            matrix_chains.select("row", boundary_states.alias("at", "states"))
        )

        backtrace = self._function(_backtrace, "array<int>")(
            struct("chunk.*", "states")
        )
        encoded_chunks = partitioned.join(states, ["row", "at"]).withColumn(
            "part", backtrace
        )
        encoded_docs = encoded_chunks.groupBy("row").agg(
            any_value("rest", True).alias("rest"),
            flatten(_collect_ordered_parts()).alias("ids"),
        )
        round_trip = md5(self.decode("ids")) == col("rest")[result_column]
        output_row = col("rest").withField(
            result_column, struct("ids", round_trip.alias("round_trip"))
        )
        return encoded_docs.select(output_row.alias("whole")).select("whole.*")

    def _function(
        self, func: Callable[[PieceModel, pa.Array], pa.Array], return_type: str
    ) -> Callable[[Column | str], Column]:
        broadcast_model = self._model

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = PieceModel(**broadcast_model.value)
            return (func(model, batch) for batch in batches)

        return arrow_udf(process_batches, return_type)


def _collect_ordered_parts() -> Column:
    return sort_array(collect_list(struct("at", "part")))["part"]


def _encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    ids = model.segment(model.normalise(texts))
    round_trip = pc.equal(model.decode(ids), texts.fill_null(""))
    return pa.record_batch({"ids": ids, "round_trip": round_trip}).to_struct_array()


def _split_into_chunks(
    model: PieceModel, texts: pa.Array, chunk_chars: int, margin: int
) -> pa.Array:
    def iter_chunks(text: str) -> Iterator[tuple[str, int, int]]:
        for start, end in pairwise(
            [*range(0, max(len(text), 1), chunk_chars), len(text)]
        ):
            offset = max(start - margin, 0)
            yield text[offset : end + margin], start - offset, end - offset

    return pa.array(
        [list(iter_chunks(text)) for text in model.normalise(texts)],
        pa.list_(_CHUNK_ARROW_TYPE),
    )


def _compute_transfer_matrices(model: PieceModel, chunks: pa.Array) -> pa.Array:
    # Cache the matrices: long runs of one character have the most states and produce identical chunks.
    transfer_matrix = cache(model.transfer_matrix)
    matrices = [transfer_matrix(**chunk).tolist() for chunk in chunks.to_pylist()]
    return pa.array(matrices, pa.list_(pa.list_(pa.float64())))


def _decode_boundary_states(matrix_chains: pa.Array) -> pa.Array:
    paths = (
        viterbi_decode([np.array(matrix) for matrix in chain.as_py()])
        for chain in matrix_chains
    )
    return pa.array(
        [list(pairwise(path)) for path in paths], pa.list_(pa.list_(pa.int32()))
    )


def _backtrace(model: PieceModel, chunks: pa.Array) -> pa.Array:
    return model.segment(
        [
            model.stretch(c["text"], c["entry"], c["leave"], *c["states"])
            for c in chunks.to_pylist()
        ]
    )
