"""Executor-side SentencePiece tokenisation for whole batches and for chunks of a long text."""

import re
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import build_list_array, bytes_to_texts, texts_to_bytes

SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# Appending these bytes to a serialised model overrides its normaliser settings: no character map,
# no leading space and no whitespace removal. The model then accepts pre-normalised text.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

Span = tuple[int, int]


def parse_model_args(serialised: bytes) -> dict[str, Any]:
    """Return the ``PieceModel`` constructor arguments as plain values that can be broadcast."""
    model = SentencePieceProcessor(model_proto=serialised)
    ids = range(model.vocab_size())
    pieces = [model.id_to_piece(piece_id) for piece_id in ids]

    def decode_piece(piece_id: int) -> bytes:
        if model.is_byte(piece_id):
            return bytes.fromhex(pieces[piece_id][3:5])
        if model.is_control(piece_id) or model.is_unknown(piece_id):
            return model.decode([piece_id]).encode()
        return pieces[piece_id].replace(SPACE, " ").encode()

    try:
        model.nbest_encode_as_ids("a", 2)
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
    except RuntimeError:
        # Only unigram models support n-best encoding.
        scores = None
    return {
        "serialised": serialised,
        "longest": max(map(len, pieces)),
        "splits_words": not any(map(_WORD_START.search, pieces)),
        "scores": scores,
        "surfaces": pa.array(map(decode_piece, ids), pa.large_binary()),
    }


class PieceModel:
    """A SentencePiece unigram model (with ``scores``) or BPE model (without).

    ``splits_words`` means that no piece crosses the start of a word. Every segmentation then has a
    boundary there, so words can be encoded independently.
    """

    def __init__(
        self,
        serialised: bytes,
        longest: int,
        splits_words: bool,
        scores: np.ndarray | None,
        surfaces: pa.Array,
    ) -> None:
        self._normaliser = SentencePieceProcessor(model_proto=serialised)
        self._segmenter = SentencePieceProcessor(
            model_proto=serialised + _NO_NORMALISATION
        )
        self._longest = longest
        self._splits_words = splits_words
        self._scores, self._surfaces = scores, surfaces

    def normalise(self, texts: pa.Array) -> list[str]:
        raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return [
            self._normaliser.normalize(text.decode(errors="replace"))
            for text in raw_texts
        ]

    def segment(self, normalised_texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, encoding each distinct word in the batch only once."""
        data, offsets = texts_to_bytes(pa.array(normalised_texts, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            b0, b1, b2 = SPACE.encode()
            spaces = np.flatnonzero(
                (data[:-2] == b0) & (data[1:-1] == b1) & (data[2:] == b2)
            )
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = bytes_to_texts(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self._segmenter.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        encoded_words = ids.take(words.indices)
        token_offsets = encoded_words.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ]
        return build_list_array(encoded_words.values, np.diff(token_offsets))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        safe_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._segmenter.unk_id()
        )
        lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        piece_bytes = build_list_array(self._surfaces.take(safe_ids), lengths)
        raw_texts = pc.binary_join(
            piece_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        dummy_prefix = " " if self._normaliser.normalize("a").startswith(SPACE) else ""
        texts = [
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in raw_texts
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)

    def states(self, text: str, boundary: int) -> list[Span]:
        """Return the candidate piece spans covering the character at ``boundary``.

        At the end of the text, the only candidate is an empty span.
        """
        if boundary == len(text):
            return [(boundary, boundary)]
        unk_id = self._segmenter.unk_id()
        return [
            (start, end)
            for start in range(max(boundary - self._longest + 1, 0), boundary + 1)
            for end in range(boundary + 1, min(start + self._longest, len(text)) + 1)
            if end - start == 1
            or self._segmenter.piece_to_id(text[start:end]) != unk_id
        ]

    def transfer_matrix(self, text: str, entry: int, leave: int) -> np.ndarray:
        """Return the best score from each state at offset ``entry`` to each state at ``leave``.

        Unigram models score by log probability. A BPE encoding is the only sequence in which every
        contiguous run of pieces re-encodes to itself, so such a run scores 0 and any other -inf.
        Whole words in the middle add the same constant to every element and are skipped.
        """
        text, leave = self._without_middle(text, entry, leave)
        encode = cache(lambda start, end: self._segmenter.encode(text[start:end]))

        def score_transition(source: Span, target: Span) -> float:
            if source[1] > target[0]:
                return -np.inf
            if self._scores is not None:
                return self._scores[encode(source[0], target[0])].sum()
            head = encode(*source)
            tail = encode(*target)
            path = encode(source[0], target[1])
            pieces_intact = all(
                b - a <= 1 or len(encode(a, b)) == 1 for a, b in (source, target)
            )
            ends_match = (
                path[: len(head)] == head and path[len(path) - len(tail) :] == tail
            )
            return 0.0 if pieces_intact and ends_match else -np.inf

        sources = self.states(text, entry)
        targets = self.states(text, leave)
        return np.array(
            [[score_transition(src, dst) for dst in targets] for src in sources]
        )

    def stretch(
        self, text: str, entry: int, leave: int, entry_idx: int, exit_idx: int
    ) -> str:
        """Return the substring a chunk must encode, given the indices of its boundary states."""
        start = self.states(text, entry)[entry_idx][0]
        end = self.states(text, leave)[exit_idx][0]
        # A run of unknown characters maps to one id, emitted by the chunk where the run starts.
        unk_ids = [self._segmenter.unk_id()]
        while (
            0 < start < end
            and self._segmenter.encode(text[start - 1 : start + 1]) == unk_ids
        ):
            start += 1
        return text[start:end]

    def _without_middle(self, text: str, entry: int, leave: int) -> tuple[str, int]:
        limit = max(leave - self._longest, 0)
        match = self._splits_words and _WORD_START.search(
            text, entry + self._longest, limit
        )
        if not match:
            return text, leave
        middle_end = len(text[: text.rindex(SPACE, 0, limit)].rstrip(SPACE))
        return text[: match.start()] + text[middle_end:], leave - (
            middle_end - match.start()
        )
