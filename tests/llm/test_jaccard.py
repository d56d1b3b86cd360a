import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.llm import shingles
from starloom.llm.jaccard import JaccardJoin
from tests.llm.corpus import ascii_lower, to_multiset, generate_text, words


def shingle_set(text, width=5):
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force(rows, threshold=0.75, width=5):
    shingle_sets = [shingle_set(row.text, width) for row in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j] and len(a & b) >= threshold * len(a | b):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for row, label in zip(rows, labels):
        ids_by_label[label] += [] if row.doc_id is None else [row.doc_id]
    return Counter(
        (
            row.doc_id,
            len(doc_shingles),
            min(ids_by_label[label], default=None),
            labels.count(label),
        )
        for row, doc_shingles, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_texts(seed, count):
    """Generate chains and clusters of near-duplicates, many just above or below the threshold."""
    rng = random.Random(seed)
    token_lists = [
        generate_text(seed + i, length).split()
        for i, length in enumerate((6, 12, 30, 60, 90))
    ]
    while len(token_lists) < count:
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(tokens) + 1)
            new_tokens = rng.choices(["ab", "AB", "cd"], k=rng.randint(0, 2))
            tokens[position : position + rng.randint(0, 1)] = new_tokens
        token_lists.append(tokens)
    return [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in token_lists]


SMALL_BOUNDS = {"MAX_CROWDED": 3, "MAX_TASKS": 3, "SHINGLES_PER_FRAGMENT": 500}


@pytest.mark.parametrize(
    "threshold, width, bounds", [(0.75, 5, {}), (0.5, 2, SMALL_BOUNDS)]
)
def test_components_match_brute_force(
    docs_of, many_tasks, monkeypatch, threshold, width, bounds
):
    for name, value in bounds.items():
        monkeypatch.setattr(shingles, name, value)
    docs = docs_of(make_near_duplicate_texts(width, 500))
    components = JaccardJoin(docs, threshold=threshold, width=width).components()
    assert to_multiset(components) == brute_force(docs.collect(), threshold, width)


def test_links_match_all_similar_shingle_set_pairs(docs_of):
    texts = [*make_near_duplicate_texts(1, 120), "a b c d e f g", "a b c d e f g h"]
    join = JaccardJoin(docs_of(texts))
    shingle_sets = {
        bytes(key): shingle_set(texts[doc_id])
        for doc_id, key in join.classes().collect()
    }
    actual = {
        frozenset((shingle_sets[bytes(a)], shingle_sets[bytes(b)])): score
        for a, b, score in join.links().collect()
    }
    pairs = combinations(set(shingle_sets.values()), 2)
    similarities = {frozenset((a, b)): len(a & b) / len(a | b) for a, b in pairs}
    assert actual == {
        pair: score for pair, score in similarities.items() if score >= 0.75
    }
    assert 0.75 in actual.values()


def test_large_cluster_avoids_all_pairs_comparison(docs_of, monkeypatch):
    base_tokens = generate_text(1, 100).split()
    shared_passage = generate_text(2, 60)
    near_duplicates = [
        " ".join([*base_tokens[: n % 100], f"edit{n}", *base_tokens[n % 100 + 1 :]])
        for n in range(1000)
    ]
    overlapping_texts = [
        f"{generate_text(n, 13 + n % 12)} own{n} {shared_passage}"
        for n in range(3, 1003)
    ]
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components = JaccardJoin(docs_of(near_duplicates + overlapping_texts)).components()
    assert to_multiset(components.select("component_size")) == {
        (1000,): 1000,
        (1,): 1000,
    }
    assert sum(pair_counts) < 20 * len(near_duplicates)


def test_finds_links_missed_by_centre_pairing(docs_of, monkeypatch):
    original_pairs_with_centres = JaccardJoin._pairs_with_centres

    def sample_centre_pairs(join, postings):
        return original_pairs_with_centres(join, postings).filter(
            "hash(left, right) % 3 = 0"
        )

    monkeypatch.setattr(JaccardJoin, "_pairs_with_centres", sample_centre_pairs)
    docs = docs_of(make_near_duplicate_texts(7, 300))
    assert to_multiset(JaccardJoin(docs).components()) == brute_force(docs.collect())


def test_handles_edge_case_documents(odd_docs):
    join = JaccardJoin(odd_docs)
    expected = brute_force(odd_docs.collect())
    assert to_multiset(join.components()) == expected
    duplicates = [
        row
        for row in odd_docs.collect()
        if row.doc_id is None and row.source == "books"
    ]
    assert to_multiset(join.survivors()) == to_multiset(
        set(odd_docs.collect()) - set(duplicates)
    )


def test_handles_empty_input_and_empty_texts(docs_of, no_docs):
    assert JaccardJoin(no_docs).components().count() == 0
    assert JaccardJoin(docs_of([None, "", ""])).survivors().count() == 3
