"""Licence detection using the Dice coefficient of word bigrams.

A licence is usually a small part of its document, so every *passage* (consecutive sentences or
lines) is a candidate. A coefficient of ``t`` requires the smaller bigram set to be at least
``t / (2 - t)`` times the size of the larger. This bound first prunes most documents, based on the
bigrams they share with each template, and then most templates for each passage. The scan runs in a
single pass with no shuffle.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starloom.llm.batches import (
    to_arrow_data_type,
    limit_arrow_batch_size,
    bytes_to_texts,
    texts_to_bytes,
)
from starloom.llm.license_templates import TEMPLATES

_SENTENCE_PATTERN = re.compile(r"\S.*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_ASCII_NORMALISATION_TABLE = np.array(
    [ord(c.lower() if c.isalnum() else " ") for c in map(chr, range(128))], np.uint8
)
_TYPOGRAPHIC_MARKS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]"
_EPSILON = 1e-9
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: long, end: long>>"


class LicenseMatch(NamedTuple):
    license: str
    dice: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``licenses`` array of matches (``license``, ``dice``, ``start``, ``end``) in text order.

    ``templates`` maps each licence to its template texts. Matching ignores case, punctuation, line
    wrapping and the "licence"/"license" spelling. Each passage is assigned its most similar
    template, with ties broken by name. Where passages overlap, the one that matches the most text
    is kept. Offsets are in code points, and ``end`` is exclusive.

    Each row is scanned independently on its full text, so duplicate rows get the same result. Null
    and empty texts have no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    limit_arrow_batch_size(docs.sparkSession)
    matcher = TemplateMatcher(templates, threshold)
    arrow_type = to_arrow_data_type(_MATCHES_SCHEMA)

    @arrow_udf(_MATCHES_SCHEMA)
    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(matcher.find_all(texts), arrow_type)

    return docs.withColumn("licenses", find_licenses(text_column))


def normalised_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into lower-cased words without punctuation; a text with none gives ``[""]``."""
    data, offsets = texts_to_bytes(
        pc.replace_substring_regex(texts, _TYPOGRAPHIC_MARKS, " ")
    )
    lowered = bytes_to_texts(
        np.append(_ASCII_NORMALISATION_TABLE, np.arange(128, 256, dtype=np.uint8))[
            data
        ],
        offsets,
    )
    normalised = pc.replace_substring(lowered, "licenc", "licens")
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))


class TemplateMatcher:
    """Match texts against the bigram sets of licence templates, which are sorted by size."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], threshold: float
    ) -> None:
        bigram_sets = [
            (name, frozenset(pairwise(words)))
            for name, texts in templates.items()
            for words in normalised_words(pa.array(texts, pa.string())).to_pylist()
            if len(words) > 1
        ]
        self._templates = sorted(bigram_sets, key=lambda entry: len(entry[1]))
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold) - _EPSILON
        self._sizes = np.array([len(bigrams) for _, bigrams in self._templates])
        vocabulary = sorted(
            {word for _, bigrams in bigram_sets for pair in bigrams for word in pair}
        )
        word_to_id = {word: i for i, word in enumerate(vocabulary)}
        self._vocabulary = pa.array(vocabulary, pa.large_string())
        self._index = pd.DataFrame(
            [
                (word_to_id[first] * len(vocabulary) + word_to_id[second], template_id)
                for template_id, (_, bigrams) in enumerate(self._templates)
                for first, second in bigrams
            ],
            columns=["bigram", "template"],
            dtype=np.int64,
        )

    def find_all(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        """Return the licence matches for each text in a batch."""
        matches: list[list[LicenseMatch]] = [[] for _ in range(len(texts))]
        raw = texts.cast(pa.large_binary())
        for row_index, template_ids in self._candidates(texts).groupby("text")[
            "template"
        ]:
            text = raw[row_index].as_py().decode(errors="replace")
            matches[row_index] = self.find(text, template_ids.tolist())
        return matches

    def find(self, text: str, template_ids: Sequence[int]) -> list[LicenseMatch]:
        """Return the best non-overlapping matches among ``template_ids``, which must be sorted."""
        selected, covered = [], np.zeros(len(text), bool)
        for _, match in sorted(self._matches(text, template_ids)):
            if not covered[match.start : match.end].any():
                covered[match.start : match.end] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _candidates(self, texts: pa.Array) -> pd.DataFrame:
        """Return the (``text``, ``template``) pairs that share enough bigrams to allow a match."""
        word_lists = normalised_words(texts)
        row_indices = pc.list_parent_indices(word_lists).to_numpy()
        word_ids = (
            pc.index_in(word_lists.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero(
            (word_ids[:-1] >= 0)
            & (word_ids[1:] >= 0)
            & (row_indices[:-1] == row_indices[1:])
        )
        bigrams = (
            word_ids[starts].astype(np.int64) * len(self._vocabulary)
            + word_ids[starts + 1]
        )
        text_bigrams = pd.DataFrame(
            {"text": row_indices[starts], "bigram": bigrams}
        ).drop_duplicates()
        overlaps = (
            text_bigrams.merge(self._index)
            .groupby(["text", "template"], as_index=False)
            .size()
        )
        return overlaps[
            overlaps["size"] >= self._ratio * self._sizes[overlaps["template"]]
        ]

    def _matches(
        self, text: str, template_ids: Sequence[int]
    ) -> Iterator[tuple[float, LicenseMatch]]:
        """Yield a sort key and the best match for each matching passage; lower keys are better."""
        sizes = self._sizes[list(template_ids)].tolist()
        templates = [self._templates[template_id] for template_id in template_ids]
        known_bigrams = frozenset().union(*(template for _, template in templates))
        for start, end, bigrams in _iter_candidate_passages(
            text, known_bigrams, sizes[-1] / self._ratio
        ):
            lo = bisect_left(sizes, len(bigrams) * self._ratio)
            hi = bisect_right(sizes, len(bigrams) / self._ratio)
            scored = [
                (
                    2 * len(bigrams & template) / (len(bigrams) + len(template)),
                    name,
                    template,
                )
                for name, template in templates[lo:hi]
            ]
            if matches := [entry for entry in scored if entry[0] >= self._threshold]:
                dice, name, template = min(
                    matches, key=lambda entry: (-entry[0], entry[1])
                )
                yield -len(bigrams & template) * dice, LicenseMatch(
                    name, dice, start, end
                )


def _iter_candidate_passages(
    text: str, known_bigrams: frozenset, max_bigrams: float
) -> Iterator[tuple[int, int, set]]:
    """Yield passages of at most ``max_bigrams`` bigrams whose first sentence has a known bigram.

    A passage also ends before the third occurrence of a sentence, as the text is only repeating.
    """
    matches = list(_SENTENCE_PATTERN.finditer(text))
    word_lists = normalised_words(
        pa.array([match[0] for match in matches], pa.string())
    ).to_pylist()
    sentences = [
        (match.span(), words)
        for match, words in zip(matches, word_lists)
        if words != [""]
    ]
    for first, ((start, _), first_words) in enumerate(sentences):
        next_word = sentences[first + 1][1][:1] if first + 1 < len(sentences) else []
        if known_bigrams.isdisjoint(pairwise(first_words + next_word)):
            continue
        bigrams = set()
        sentence_counts = Counter()
        previous_word = []
        for last in range(first, len(sentences)):
            (_, end), words = sentences[last]
            sentence_counts[tuple(words)] += 1
            bigrams.update(pairwise(previous_word + words))
            if len(bigrams) > max_bigrams or sentence_counts[tuple(words)] > 2:
                break
            previous_word = words[-1:]
            yield start, end, bigrams
