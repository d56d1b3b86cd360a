"""Vectorised tokenisation and feature extraction for the secret tagger.

A token is a run of letters, digits and ``+/_-``, or any other single visible character. Everything
operates on the batch's UTF-8 bytes to avoid creating a Python object per token.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.batches import texts_to_bytes
from starloom.llm.crf import FEATURES_PER_TEMPLATE

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _JOINER, _NOT_ASCII, _MARK = (
    1 << bit for bit in range(7)
)
_LENGTH_BINS = np.digitize(np.arange(65), [2, 4, 6, 9, 13, 17, 21, 28, 36, 37, 45, 64])
_TRANSITION_COUNT_BINS = np.digitize(np.arange(65), [1, 2, 3, 5, 8, 13, 21])
_CONTEXT_SIZE = 4


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[128:] = _NOT_ASCII
    for flag, characters in (
        (_LOWER, string.ascii_lowercase),
        (_UPPER, string.ascii_uppercase),
        (_DIGIT, string.digits),
        (_NOT_HEX, set(string.ascii_letters) - set(string.hexdigits)),
        (_JOINER, "+/_-"),
        (_MARK, set(string.punctuation) - set("+/_-")),
    ):
        byte_classes[list(map(ord, characters))] |= flag
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class TokenBatch:
    """The tokens of a batch of texts, in order. ``owners`` holds each token's text index."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = texts_to_bytes(texts)
        self._kinds = _BYTE_CLASSES[self._data]
        in_word = self._kinds & (_MARK - 1) > 0
        continues_token = np.zeros(len(in_word) + 1, bool)
        continues_token[1:-1] = in_word[1:] & in_word[:-1]
        continues_token[self._offsets] = False
        self._starts = np.flatnonzero((self._kinds > 0) & ~continues_token[:-1])
        self._ends = np.flatnonzero((self._kinds > 0) & ~continues_token[1:]) + 1
        self._counts = np.diff(np.searchsorted(self._starts, self._offsets))
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self._counts)

    def spans(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected tokens' start and end offsets within their texts, in code points."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        offsets = (
            self._offsets[self.owners[indices]],
            self._starts[indices],
            self._ends[indices],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos) for pos in offsets
        )
        return start - text_start, end - text_start

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of feature ids per template: token shape, context and file type."""
        lengths = self._ends - self._starts
        char_classes = np.bitwise_or.reduceat(self._kinds, self._starts).astype(
            np.int16
        )
        shape = char_classes * 16 + _LENGTH_BINS[np.minimum(lengths, 64)].astype(
            np.int16
        )
        prefix = self._letters(self._starts, np.minimum(lengths, 3))
        suffix = self._letters(
            self._ends - np.minimum(lengths, 3), np.minimum(lengths, 3)
        )
        is_adjacent = self._neighbour(self._ends, -1) == self._starts
        yield from (np.zeros_like(shape), char_classes, shape, prefix, suffix)
        yield char_classes * 8 + _TRANSITION_COUNT_BINS[np.minimum(self._churn(), 64)]
        yield char_classes * 4 + is_adjacent * 2 + self._neighbour(is_adjacent, 1)
        yield from (
            self._neighbour(suffix, -lag) for lag in range(1, _CONTEXT_SIZE + 1)
        )
        yield from (
            self._neighbour(prefix, 1),
            self._neighbour(shape, -1),
            self._neighbour(shape, 1),
        )
        yield char_classes * 16 + self._file_kinds(char_classes == _MARK)[self.owners]

    def _churn(self) -> np.ndarray:
        """Count the transitions between lowercase, uppercase and digits within each token."""
        classes = self._kinds & (_LOWER | _UPPER | _DIGIT)
        changes = np.flatnonzero(
            (classes[1:] != classes[:-1]) & (classes[1:] * classes[:-1] > 0)
        )
        tokens = np.searchsorted(self._starts, changes, side="right") - 1
        return np.bincount(
            tokens[changes + 1 < self._ends[tokens]], minlength=len(self._starts)
        )

    def _file_kinds(self, is_punctuation: np.ndarray) -> np.ndarray:
        """Bucket each text by punctuation density and line length to separate code from prose."""
        punctuation_counts = np.bincount(
            self.owners[is_punctuation], minlength=len(self._counts)
        )
        line_counts = (
            np.diff(np.searchsorted(np.flatnonzero(self._data == 10), self._offsets))
            + 1
        )
        density = np.digitize(
            punctuation_counts / np.maximum(self._counts, 1), [0.2, 0.35, 0.5]
        )
        return density * 4 + np.digitize(self._counts / line_counts, [8, 20])

    def _letters(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash up to four bytes from each start offset into a case-insensitive feature id."""
        padded = np.concatenate([self._data | 0x20, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(self._data), "<u4", padded, strides=1)
        packed_bytes = windows[starts] << (32 - 8 * lengths).astype(np.uint32)
        return (packed_bytes % np.uint32(FEATURES_PER_TEMPLATE - 3)).astype(np.int16)

    def _neighbour(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` tokens away in the same text, or 0 if out of bounds."""
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        target, source = (left, right) if offset > 0 else (right, left)
        shifted = np.zeros_like(values)
        shifted[target] = values[source] * (self.owners[target] == self.owners[source])
        return shifted
