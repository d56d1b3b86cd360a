"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import crf
from starloom.llm.secret_examples import generate_synthetic_example
from starloom.llm.secret_scan import (
    sample_excerpt,
    find_secrets,
    find_pattern_spans,
    scan_secrets,
    train_tagger,
)
from tests.llm.corpus import to_multiset, generate_text


@pytest.fixture(scope="module")
def tagger(docs_of):
    return train_tagger(docs_of([generate_text(seed) for seed in range(300)]))


def make_random_crf(rng):
    transitions = rng.normal(size=(3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = -np.inf
    return crf.Crf(np.zeros(0), transitions)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(30):
        model, scores = make_random_crf(rng), rng.normal(size=(5, 3)) * [0, 1, 1]
        path_scores = {
            tags: scores[range(5), tags].sum()
            + sum(map(model.transitions.item, pairwise((0, *tags, 0))))
            for tags in product(range(3), repeat=5)
        }
        assert tuple(model.viterbi(scores)) == max(path_scores, key=path_scores.get)


def test_pruned_decoding_matches_full_viterbi():
    rng = np.random.default_rng(2)
    for _ in range(30):
        model, scores = make_random_crf(rng), rng.normal(-5, 4, (200, 3)) * [0, 1, 1]
        expected = [
            tag for sequence in np.split(scores, 10) for tag in model.viterbi(sequence)
        ]
        assert model.decode(scores, np.arange(200) // 20).tolist() == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ('😀 Api_Key" : "abc.12"', [("assign", 14, 20)]),
        ("token=short", []),
        ("ſecret=abcdefgh", []),
        ("secret=token=abcdef", [("assign", 7, 19)]),
        ("token=" + "a" * 24, [("assign", 6, 30), ("hex", 6, 30)]),
        (
            "AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16 + " " + "f" * 23,
            [("access", 21, 41)],
        ),
    ],
)
def test_finds_pattern_spans(text, expected):
    assert find_pattern_spans(text) == expected


def test_excerpts_respect_word_boundaries_and_vary_in_offset(docs_of):
    long_texts = [
        " ".join(f"{doc_index}:{i}" for i in range(100)) for doc_index in range(300)
    ]
    docs = docs_of(["", "short text", "x" * 41, *long_texts])
    excerpts = dict(docs.select("text", sample_excerpt(docs.text, 40)).collect())
    assert [excerpts[text] for text in ("", "short text", "x" * 41)] == [
        "",
        "short text",
        "",
    ]
    assert all(
        f" {excerpts[text]} " in f" {text} " and 20 < len(excerpts[text]) <= 40
        for text in long_texts
    )
    assert {int(excerpts[text].rpartition(":")[2]) // 10 for text in long_texts} == set(
        range(10)
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    rng = Random(99)
    examples = [
        generate_synthetic_example(generate_text(1000 + seed, 80), rng)
        for seed in range(500)
    ]
    results = find_secrets(pa.array([text for text, _ in examples]), tagger)
    true_spans = {(i, *span) for i, (_, spans) in enumerate(examples) for span in spans}
    predictions = {
        (i, *span[1:]): span[0] for i, spans in enumerate(results) for span in spans
    }
    crf_spans = {span for span, kind in predictions.items() if kind == "crf"}
    assert len(true_spans & predictions.keys()) >= 0.95 * len(true_spans)
    assert len(true_spans & crf_spans) >= 0.95 * len(crf_spans) >= 0.5 * len(true_spans)


def test_detects_unseen_secret_formats_and_ignores_benign_text(tagger):
    secrets = {
        "é DEPLOY_KEY := {} # rotate": "Zx81Qm4Tt7Lp02Vv9KdR5sWb",
        "curl -H 'X-Auth: {}' localhost": "pat_9fK2mQ7xLw3ZpB8vTn5RcY1dHs6J",
    }
    benign_texts = [
        "Reset your password today.",
        "id: 123e4567-e89b-12d3-a456-426614174000",
    ]
    benign_texts.append(generate_text(7, 9000))
    texts = [
        template.format(secret) for template, secret in secrets.items()
    ] + benign_texts
    results = find_secrets(pa.array(texts), tagger)
    detected = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, results)
    ]
    assert detected == [[secret] for secret in secrets.values()] + [[]] * len(
        benign_texts
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, docs_of, tagger):
    scanned = scan_secrets(odd_docs.withColumn("secrets", odd_docs.text), tagger)
    assert to_multiset(
        scanned.filter("size(secrets) = 0").drop("secrets")
    ) == to_multiset(odd_docs)
    long_text = generate_text(1, 50_000) + " passwd=hunter22"
    (span,) = scan_secrets(docs_of([long_text]), tagger).first().secrets
    assert tuple(span) == ("assign", len(long_text) - 8, len(long_text))
    assert scan_secrets(no_docs).collect() == []
