import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from starloom.llm import bloom, line_dedup
from starloom.llm.line_dedup import drop_repeated_lines, build_duplicate_filter
from tests.llm.corpus import ascii_lower, to_multiset, generate_text


def brute_force(rows, choose_doc_id, min_documents=5):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            docs_by_line[normalise(line)].add((row.doc_id, row.text))

    def should_keep(line, doc_id):
        docs = docs_by_line[normalise(line)]
        canonical_id = choose_doc_id(
            (id_ for id_, _ in docs if id_ is not None), default=None
        )
        return (
            len(normalise(line)) < 40
            or len(docs) < min_documents
            or doc_id == canonical_id
        )

    results = Counter()
    for row in rows:
        lines = (row.text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, row.doc_id)]
        results[
            row.doc_id,
            row.text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


@pytest.mark.parametrize(
    "keep, choose, words", [("smallest", min, 1 << 20), ("largest", max, 2)]
)
def test_line_dedup_matches_brute_force(
    docs_of, many_tasks, monkeypatch, keep, choose, words
):
    for module in bloom, line_dedup:
        monkeypatch.setattr(module, "BROADCAST_WORDS", words)
    rng = random.Random(1)
    lines = [generate_text(seed, 9) for seed in range(150)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
    ]
    formatters = [str, str, str.capitalize, " {}\r".format, "{}\u00a0".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=rng.randint(0, 9))
        )
        for _ in range(250)
    ]
    docs = docs_of(texts)
    deduplicated = drop_repeated_lines(docs, keep=keep)[
        "doc_id", "text", "n_lines", "n_dropped"
    ]
    assert to_multiset(deduplicated) == brute_force(docs.collect(), choose)


def test_bloom_filter_contains_all_duplicates_with_few_false_positives(spark):
    values = spark.range(30_000, numPartitions=3).union(spark.range(300))
    id_hash = xxhash64("id")
    word_index = bloom.bloom_word_index(id_hash, 10_000).alias("word")
    bloom_filter = build_duplicate_filter(
        values.select(word_index, bloom.bloom_bit_mask(id_hash)), 10_000
    )
    probed = spark.range(30_000).select("id", word_index).join(bloom_filter, "word")
    candidate_ids = {
        row.id
        for row in probed.filter(bloom.might_contain(col("bits"), id_hash)).collect()
    }
    assert candidate_ids >= set(range(300))
    assert len(candidate_ids) < 600


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated = drop_repeated_lines(odd_docs, min_documents=2)
    expected = brute_force(odd_docs.collect(), min, min_documents=2)
    assert (
        to_multiset(deduplicated["doc_id", "text", "n_lines", "n_dropped"]) == expected
    )
    assert deduplicated.columns == [*odd_docs.columns, "n_lines", "n_dropped"]
    assert drop_repeated_lines(no_docs).count() == 0


def test_drops_all_duplicate_lines_from_a_very_long_document(docs_of):
    line = generate_text(1, 12)
    docs = docs_of([line, f"{line}\n" * 100_000 + "end"])
    deduplicated = drop_repeated_lines(docs, min_documents=2)["text", "n_dropped"]
    assert to_multiset(deduplicated) == to_multiset([(line, 0), ("end", 100_000)])
