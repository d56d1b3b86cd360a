import os
import random
import struct
from itertools import pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm.max_plus import viterbi_decode
from starloom.llm.tokenising import DEFAULT_MODEL, Tokeniser
from tests.llm.corpus import to_multiset, generate_text


@pytest.fixture(scope="module")
def tokeniser(spark):
    return Tokeniser(spark)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def make_unigram_model(scores):
    """Serialise a unigram model with the given scores. The first piece is the unknown token."""
    entries = [
        b"\x0a"
        + bytes([len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    entries[0] += b"\x18\x02"
    return b"".join(b"\x0a" + bytes([len(entry)]) + entry for entry in entries)


@pytest.mark.parametrize("length", [1, 2, 5, 6])
def test_viterbi_decode_finds_highest_scoring_path(length):
    rng = np.random.default_rng(length)
    sizes = rng.integers(1, 4, length + 1)
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def score_path(path):
        return sum(matrix[step] for matrix, step in zip(matrices, pairwise(path)))

    assert tuple(viterbi_decode(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@pytest.mark.parametrize("chunk_chars", [16, 101])
def test_chunked_encoding_matches_whole_text_encoding(
    docs_of, tokeniser, library, chunk_chars
):
    rng = random.Random(chunk_chars)
    parts = [
        "the",
        "tion",
        " ",
        "  ",
        "a",
        "=",
        "\n",
        "😀",
        "𐍈",
        "漢",
        "<s>",
        "<0x41>",
        "12",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(60)]
    texts += [
        generate_text(1, 400),
        generate_text(2, 200).replace(" ", ""),
        "a" * 333,
        " " * 120,
        "-" * 130,
    ]
    encoded = tokeniser.encode(docs_of(texts), chunk_chars=chunk_chars)
    rows = encoded.select("doc_id", "ids", tokeniser.decode("ids")).collect()
    assert sorted(map(tuple, rows)) == [
        (i, library.encode(t), t) for i, t in enumerate(texts)
    ]


def test_unigram_model_yields_most_likely_segmentation(spark, docs_of, tmp_path):
    rng = random.Random(1)
    pieces = [
        "<unk>",
        "▁",
        "▁a",
        *"abcd",
        "ab",
        "bc",
        "cd",
        "da",
        "abc",
        "bcda",
        "cdab",
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        make_unigram_model({piece: -rng.uniform(1, 5) for piece in pieces})
    )
    model = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices(["abcd", "ab", "cd", "??", " "], k=80)) for _ in range(30)
    ]
    encoded = Tokeniser(spark, str(path)).encode(docs_of(texts), chunk_chars=7)
    for doc_id, ids in encoded["doc_id", "ids"].collect():
        expected_ids = model.encode(texts[doc_id])
        assert model.decode(ids) == model.decode(expected_ids)
        assert sum(map(model.get_score, ids)) == pytest.approx(
            sum(map(model.get_score, expected_ids))
        )


def test_decode_handles_null_special_and_invalid_ids(frame, tokeniser, library):
    id_lists = [
        None,
        [],
        [1, 264, 2],
        [264, 0],
        [264, None],
        [264, 10**6],
        [264, 3 + 0xFF],
    ]
    decoded = frame([(ids,) for ids in id_lists], "ids array<int>").select(
        tokeniser.decode("ids")
    )
    unknown = library.decode([264, 0])
    assert [row[0] for row in decoded.collect()] == [
        None,
        "",
        "a",
        *[unknown] * 3,
        "a\ufffd",
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokeniser, library):
    encoded = tokeniser.encode(odd_docs)
    assert to_multiset(encoded.drop("ids", "n_tokens", "round_trip")) == to_multiset(
        odd_docs.drop("text", "ids")
    )
    rows = encoded.collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    expected = [library.encode(row.text or "") for row in odd_docs.collect()]
    assert sorted(row.ids for row in rows) == sorted(expected)
    assert tokeniser.encode(no_docs.select("text")).count() == 0
