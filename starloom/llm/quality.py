"""Rule-based quality filtering as a short-circuit cascade, in built-in functions only.

Each rule is timed and counted on a sample. The rules then run in falling order of rejections per
second, inside one expression that stops at the first rejection and computes a measure only when a
rule first needs it. The order decides the cost of a run, never which documents stay.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    col,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.columns import WHITESPACE, WORD, let, coalesce_text, word_count, words
from starloom.llm.shuffles import checkpoint

Metric = Callable[[Column], Column]

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 8
# Smaller differences between the times of two jobs are noise.
_MIN_SECONDS = 0.005


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    squeezed = reduce(lambda rest, space: replace(rest, lit(space)), WHITESPACE, text)
    return length(squeezed).cast("long")


def symbol_count(text: Column) -> Column:
    return regexp_count(text, lit("[#*$%&|<>]")).cast("long")


def capital_count(text: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}")).cast("long")


def distinct_word_count(text: Column) -> Column:
    return size(array_distinct(words(text))).cast("long")


def line_count(text: Column) -> Column:
    """Lines that hold a word."""
    return size(_non_blank_lines(text)).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    return let(_non_blank_lines(text), _duplicate_count).cast("long")


def repeated_word_count(text: Column) -> Column:
    """Words inside a window of eight that the text holds twice or more, the first one included."""

    def covered(tokens: Column) -> Column:
        starts = let(sort_array(_build_ngrams(tokens)), _repeated_ngram_starts)
        return when(
            _may_have_repeated_ngrams(tokens), let(starts, _covered_word_count)
        ).otherwise(0)

    return let(words(text), covered).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _duplicate_count(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _may_have_repeated_ngrams(tokens: Column) -> Column:
    """Whether two windows hash alike. Most texts are settled by this, without spelling them out."""

    def doubled(reach: int, hashes: Column) -> Column:
        count = greatest(size(hashes) - reach, lit(0))
        firsts = F.slice(hashes, 1, count)
        seconds = F.slice(hashes, reach + 1, count)
        return zip_with(firsts, seconds, lambda a, b: shiftleft(a, reach).bitwiseXOR(b))

    hashes = transform(tokens, lambda word: xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(doubled, 1 << power))
    return let(hashes, _duplicate_count) > 0


def _build_ngrams(tokens: Column) -> Column:
    def window(at: Column) -> Column:
        spelt = array_join(F.slice(tokens, at, REPEAT_WINDOW), " ")
        return struct(spelt.alias("words"), at.alias("at"))

    last = greatest(size(tokens) - REPEAT_WINDOW + 1, lit(1))
    return transform(sequence(lit(1), last), window)


def _repeated_ngram_starts(ordered: Column) -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before = get(ordered, index - 1)
        after = get(ordered, index + 1)
        return (window["words"] == before["words"]) | (
            window["words"] == after["words"]
        )

    return sort_array(F.filter(ordered, has_twin)["at"])


def _covered_word_count(starts: Column) -> Column:
    gaps = transform(starts, lambda at, index: at - get(starts, index - 1))
    gains = transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW)))
    return aggregate(gains, lit(0), lambda total, gain: total + gain)


@dataclass(frozen=True)
class QualityRule:
    """``rejects`` gets the values of ``measures`` in order. A null answer rejects nothing."""

    name: str
    measures: tuple[Metric, ...]
    rejects: Callable[..., Column]


TOO_SHORT = QualityRule("too_short", (word_count,), lambda n: n < 20)
REPETITIVE = QualityRule(
    "repetitive", (repeated_word_count, word_count), lambda r, n: 100 * r > 30 * n
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols", (symbol_count, word_count), lambda symbols, n: 4 * symbols > n
    ),
    QualityRule(
        "word_length",
        (word_chars, word_count),
        lambda chars, n: ~chars.between(2 * n, 15 * n),
    ),
    QualityRule(
        "duplicate_lines",
        (duplicate_line_count, line_count),
        lambda copies, n: 2 * copies > n,
    ),
    QualityRule(
        "shouting",
        (capital_count, word_chars),
        lambda capitals, chars: 2 * capitals > chars,
    ),
    # The vocabulary of prose grows at least with the root of its length; keyword lists stay below.
    QualityRule(
        "few_distinct_words",
        (distinct_word_count, word_count),
        lambda d, n: d * d < 3 * n,
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """The share of the sample that a rule rejects, and the time it adds to a scan of the sample."""

    rule: QualityRule
    rejected_share: float
    seconds: float


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS,
    text_column: str = "text",
) -> list[RuleEstimate]:
    """Run each rule by itself on a uniform sample of about ``sample_rows`` documents."""
    texts = docs.select(coalesce_text(text_column).alias("text"))
    share = min(1.0, sample_rows / max(texts.count(), 1))
    sample = checkpoint(texts.sample(share, seed=0).repartition(2))

    def trial(rejected: Column) -> tuple[float, float]:
        job = sample.agg(avg(rejected.cast("int")))
        began = perf_counter()
        return job.collect()[0][0] or 0.0, perf_counter() - began

    scan = min(trial(col("text") == "")[1] for _ in range(2))
    trials = {
        rule: trial(_first_failed_rule([rule], col("text"), {}).isNotNull())
        for rule in rules
    }
    return [
        RuleEstimate(rule, rejected, max(seconds - scan, _MIN_SECONDS))
        for rule, (rejected, seconds) in trials.items()
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Most rejections per second first; rules that rejected nothing follow, cheapest first."""
    ranked = sorted(estimates, key=lambda e: (-e.rejected_share / e.seconds, e.seconds))
    return [estimate.rule for estimate in ranked]


def apply_quality_rules(
    docs: DataFrame,
    cascade: Sequence[QualityRule] | None = None,
    *,
    report: Mapping[str, Metric] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``kept``, and ``rejected_by``: the first rule of the cascade to reject the document.

    Without a ``cascade`` the default rules are estimated and ordered on ``docs``. ``report`` names
    measures to add as columns for every document; the rules reuse them. Each row is judged by its
    whole text alone, so repeated rows agree. A null text counts as empty, which is too short.
    """
    text, report = coalesce_text(text_column), report or {}
    known = {measure: col(name) for name, measure in report.items()}
    rejection = _first_failed_rule(
        _resolve_rules(docs, cascade, text_column), text, known
    )
    measured = docs.withColumns(
        {name: measure(text) for name, measure in report.items()}
    )
    return measured.withColumn("rejected_by", rejection).withColumn(
        "kept", isnull("rejected_by")
    )


def drop_rejected(
    docs: DataFrame,
    cascade: Sequence[QualityRule] | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """The rows that ``judge`` keeps, with their columns unchanged."""
    rules = _resolve_rules(docs, cascade, text_column)
    return docs.filter(
        _first_failed_rule(rules, coalesce_text(text_column), {}).isNull()
    )


def _resolve_rules(
    docs: DataFrame, cascade: Sequence[QualityRule] | None, text_column: str
) -> Sequence[QualityRule]:
    if cascade is None:
        return order_rules(estimate_rules(docs, text_column=text_column))
    return cascade


def _first_failed_rule(
    rules: Sequence[QualityRule], text: Column, known: Mapping[Metric, Column]
) -> Column:
    """The name of the first rule to reject ``text``, given the measures that are already known."""
    if not rules:
        return lit(None).cast("string")
    rule = rules[0]
    needed = next((measure for measure in rule.measures if measure not in known), None)
    if needed:
        return let(
            needed(text),
            lambda value: _first_failed_rule(rules, text, {**known, needed: value}),
        )
    rejected = rule.rejects(*(known[measure] for measure in rule.measures))
    return when(rejected, rule.name).otherwise(
        _first_failed_rule(rules[1:], text, known)
    )
