"""Secret detection using regex patterns and a conditional random field (CRF).

The patterns match common credential formats. The CRF assigns each token a BIO (begin, inside,
outside) tag based on its shape, context and file type, catching formats that the patterns miss.
A scan is a single pass over the texts with no shuffle.
"""

import re
from collections.abc import Sequence
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftrightunsigned,
    xxhash64,
)

from starloom.llm import crf
from starloom.llm.batches import to_arrow_data_type, limit_arrow_batch_size
from starloom.llm.columns import coalesce_text
from starloom.llm.secret_examples import Example, generate_synthetic_example
from starloom.llm.secret_features import TokenBatch

TRAINING_ROWS = 2000
EXCERPT_CHARS = 160

# Maps each kind to a regex that captures the secret, and the minimum length of that secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "crf")

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


def scan_secrets(
    docs_df: DataFrame,
    tagger: crf.Crf | None = None,
    *,
    whole_matches: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans sorted by start, then kind.

    Offsets are in code points and the end is exclusive. All pattern matches are included, plus any
    tagger spans they do not cover, which get kind ``crf``. If no ``tagger`` is given, one is
    trained on ``docs_df``. The result depends only on a row's full text, so duplicate rows get the
    same spans. Null or empty text has no secrets.

    For an assignment, the span covers only the value, which is the part to redact. With
    ``whole_matches`` it starts at the name instead and covers all of ``token = value``.
    """
    tagger = tagger or train_tagger(docs_df, text_column=text_column)
    limit_arrow_batch_size(docs_df.sparkSession)
    params_bc = docs_df.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )
    arrow_type = to_arrow_data_type(_SPANS_SCHEMA)

    @arrow_udf(_SPANS_SCHEMA)
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_secrets(texts, crf.Crf(*params_bc.value), whole_matches), arrow_type
        )

    return docs_df.withColumn("secrets", find_secrets_udf(text_column))


def train_tagger(
    docs_df: DataFrame,
    *,
    rows: int = TRAINING_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    text_column: str = "text",
) -> crf.Crf:
    """Train a tagger on ``rows`` examples made by injecting synthetic secrets into corpus excerpts.

    At most ``rows`` excerpts of ``excerpt_chars`` characters, taken from anywhere in their texts,
    are collected to the driver. Real secrets in an excerpt are labelled by the patterns. Excerpts
    are selected by lowest hash, so the tagger does not depend on row order or partitioning.
    """
    excerpts_df = docs_df.select(
        sample_excerpt(coalesce_text(text_column), excerpt_chars).alias("excerpt")
    )
    unit_hash = shiftrightunsigned(xxhash64("excerpt"), 11) / 2.0**53
    sample_df = excerpts_df.filter(
        unit_hash < 2 * rows / max(excerpts_df.count(), 1)
    ).distinct()
    excerpts = [
        row.excerpt for row in sample_df.orderBy(unit_hash).limit(rows).collect()
    ] or [""]
    rng = Random(0)
    examples = (
        generate_synthetic_example(excerpts[i % len(excerpts)], rng)
        for i in range(rows)
    )
    return fit_tagger(
        [
            (text, [span[1:] for span in find_pattern_spans(text)] + spans)
            for text, spans in examples
        ]
    )


def sample_excerpt(text: Column, max_chars: int) -> Column:
    """Extract up to ``max_chars`` characters at a hash-derived offset; short texts are kept whole.

    Words truncated at either end are dropped, since no pattern would label a partial secret.
    """
    start = pmod(xxhash64(text), greatest(length(text) - max_chars, lit(0)) + 1)
    padded_excerpt = concat(lit(" "), text, lit(" ")).substr(
        start + 1, lit(max_chars + 2)
    )
    return regexp_extract(padded_excerpt, r"(?s)\s(.*)\s", 1)


def fit_tagger(examples: Sequence[Example]) -> crf.Crf:
    """Fit a tagger on texts labelled with the start and end offsets of their secrets."""
    tokens = TokenBatch(pa.array([text for text, _ in examples]))
    starts, ends = tokens.spans(slice(None))
    bounds = np.searchsorted(tokens.owners, np.arange(len(examples) + 1))
    tags = np.full(len(starts), crf.OUTSIDE)
    for (_, spans), lo, hi in zip(examples, bounds, bounds[1:]):
        for start, end in spans:
            overlaps = (ends[lo:hi] > start) & (starts[lo:hi] < end)
            token_indices = lo + np.flatnonzero(overlaps)
            tags[token_indices] = crf.INSIDE
            tags[token_indices[:1]] = crf.BEGIN
    return crf.fit(list(tokens.features()), tags, tokens.owners)


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def find_secrets(
    texts: pa.Array, tagger: crf.Crf, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans for each text in a batch."""
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    raw_texts = texts.fill_null("").cast(pa.large_binary())
    combined_pattern = "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
    for i in np.flatnonzero(pc.match_substring_regex(raw_texts, combined_pattern)):
        spans_by_text[i] = find_pattern_spans(
            raw_texts[i].as_py().decode(errors="replace"), whole_matches
        )

    tokens = TokenBatch(texts)
    tags = tagger.decode(tagger.scores(tokens.features()), tokens.owners)
    first_tokens = np.flatnonzero(tags == crf.BEGIN)
    last_tokens = np.flatnonzero(
        (tags != crf.OUTSIDE) & (np.append(tags[1:], crf.OUTSIDE) != crf.INSIDE)
    )
    (starts, _), (_, ends) = tokens.spans(first_tokens), tokens.spans(last_tokens)
    for i, start, end in zip(tokens.owners[first_tokens], starts, ends):
        spans_by_text[i].append(("crf", int(start), int(end)))
    return [_drop_covered_spans(spans) for spans in spans_by_text]


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    """Sort the spans and drop any tagger span contained in a pattern match."""
    result, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    ):
        if kind in SECRET_PATTERNS or end > max_end:
            result.append((kind, start, end))
            max_end = max(max_end, end)
    return result
