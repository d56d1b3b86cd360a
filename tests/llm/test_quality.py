import random
from collections import Counter

from pyspark.sql.functions import length, raise_error, when

from starloom.llm import quality
from starloom.llm.columns import word_count
from starloom.llm.quality import DEFAULT_RULES, RuleEstimate, QualityRule
from tests.llm.corpus import to_multiset, generate_text, words

QUALITY_METRICS = {
    "n_words": word_count,
    "word_chars": quality.word_chars,
    "n_symbols": quality.symbol_count,
    "n_dup_lines": quality.duplicate_line_count,
    "n_repeat_words": quality.repeated_word_count,
}

# Synthetic low-quality texts, each designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repetitive": f"{generate_text(2, 40)} {generate_text(3, 20)} {generate_text(2, 40)}",
    "symbols": " | ".join(generate_text(4).split()),
    "word_length": " ".join(word * 9 for word in generate_text(5).split()),
    "duplicate_lines": "\n".join(
        f"menu\nhome\n{generate_text(seed, 9)}" for seed in range(9)
    ),
    "shouting": generate_text(6).upper(),
    "few_distinct_words": " ".join(
        random.Random(7).choices(generate_text(7, 9).split(), k=90)
    ),
}


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(docs_of, odd_docs):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "b# ", "\n", "é😀\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(150)]
    for docs in (
        docs_of([*texts, "a " * 8, "a " * 9, *LOW_QUALITY_TEXTS.values()]),
        odd_docs,
    ):
        for text, *metrics in quality.apply_quality_rules(
            docs, [], report=QUALITY_METRICS
        )["text", *QUALITY_METRICS].collect():
            assert tuple(metrics) == brute_force(text)


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(docs_of):
    docs = docs_of(
        [*LOW_QUALITY_TEXTS.values(), generate_text(8, 20), generate_text(9, 5000)]
    )
    for rules in DEFAULT_RULES, DEFAULT_RULES[::-1]:
        rows = quality.apply_quality_rules(docs, rules).orderBy("doc_id").collect()
        assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None, None]
        assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [
            True,
            True,
        ]


def test_rules_short_circuit_after_first_rejection(docs_of):
    def raise_if_short(text):
        return when(length(text) < 9, raise_error("not skipped")).otherwise(0)

    rules = [
        quality.TOO_SHORT,
        QualityRule("trap", (raise_if_short,), lambda value: value > 0),
    ]
    assert (
        quality.drop_rejected(docs_of(["short", generate_text(1)]), rules).count() == 1
    )


def test_rules_are_ordered_by_rejections_per_second():
    a, b, c, d = DEFAULT_RULES[:4]
    estimates = [
        RuleEstimate(a, 0.0, 2),
        RuleEstimate(b, 0.5, 10),
        RuleEstimate(c, 0.1, 1),
        RuleEstimate(d, 0, 1),
    ]
    assert quality.order_rules(estimates) == [c, b, d, a]


def test_estimates_rejection_rate_and_cost_from_a_sample(docs_of):
    docs = docs_of(
        [generate_text(seed, 10 if seed % 4 else 30) for seed in range(2000)]
    )
    (estimate,) = quality.estimate_rules(docs, [quality.TOO_SHORT], sample_rows=400)
    assert 0.65 < estimate.rejected_share < 0.85
    assert estimate.seconds > 0


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    filtered = quality.drop_rejected(odd_docs)
    assert to_multiset(filtered) == to_multiset(
        row for row in odd_docs.collect() if len(words(row.text)) >= 20
    )
    assert quality.apply_quality_rules(no_docs).count() == 0
