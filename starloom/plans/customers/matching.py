"""Match an export's customers to existing accounts.

Matching uses a ranked list of rules, each naming the attributes that two records must share. Both
sides emit one blocking key per way to satisfy a rule, and the accounts are aggregated to one row
per key before the join. The result is identical to an all-pairs comparison, but no candidate pairs
are generated, even for a name or phone shared by a large fraction of the accounts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    md5,
    nullif,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from starloom.functions.names import tokenise_name, with_one_letter_dropped
from starloom.functions.text import normalise_email, normalise_phone
from starloom.model.operational import CUSTOMERS
from starloom.operators.groups import join_groups
from starloom.runtime.parallel import run_concurrently
from starloom.runtime.scratch import materialise

# Minimum name similarity for a rule to match two records without manual review.
ANY_NAME, SIMILAR_NAME, NEVER = 0.0, 0.8, math.inf


@dataclass(frozen=True)
class MatchRule:
    """The attributes two records must share, and the name similarity needed to confirm a match."""

    traits: tuple[str, ...]
    settled_by: float

    @property
    def name(self) -> str:
        return "+".join(self.traits)


# Ordered from strongest to weakest. The attributes are defined in ``_blocking_attributes``.
# An email or phone alone is not conclusive, as family members may share it.
MATCH_RULES = (
    MatchRule(("name", "email", "phone"), ANY_NAME),
    MatchRule(("word", "email", "phone"), ANY_NAME),
    MatchRule(("name", "email"), ANY_NAME),
    MatchRule(("name", "phone"), ANY_NAME),
    MatchRule(("email", "phone"), ANY_NAME),
    MatchRule(("name", "mailbox"), ANY_NAME),
    MatchRule(("word", "email"), SIMILAR_NAME),
    MatchRule(("word", "phone"), SIMILAR_NAME),
    MatchRule(("email",), SIMILAR_NAME),
    MatchRule(("phone",), SIMILAR_NAME),
    MatchRule(("word", "mailbox"), NEVER),
    MatchRule(("name",), NEVER),
    MatchRule(("near_name",), NEVER),
    MatchRule(("near_words",), NEVER),
)

_CONTACT_COLUMNS = ["customer_name", "customer_email", "customer_phone"]
_MATCH_KEY = ["first", "others", "rule_no"]


def match_customers(export: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each distinct customer in the export with the account meeting the strongest rule.

    ``decision`` is ``match`` if exactly one account satisfies that rule and the name similarity
    meets its threshold, ``new`` if no account satisfies any rule, and ``unsure`` otherwise. Ties
    are flagged as ``ambiguous`` and report the lowest id. ``name_similarity`` ranges from 0 to 1.
    """
    customers = export.select(*_CONTACT_COLUMNS).dropna("all").distinct()
    record_hash = unhex(md5(to_json(struct(*_CONTACT_COLUMNS))))
    accounts = accounts.select("customerid", *CUSTOMERS.values).toDF(
        "customerid", *_CONTACT_COLUMNS
    )
    incoming, existing = run_concurrently(
        export.sparkSession,
        lambda: _clean_contacts(customers.withColumn("record", record_hash)),
        lambda: _clean_contacts(accounts),
    )

    accounts_by_key = (
        _build_match_keys(existing, "customerid")
        .groupBy(*_MATCH_KEY)
        .agg(F.min("customerid").alias("lowest"), F.max("customerid").alias("highest"))
    )
    # Spark estimates the size of the keys from their source records, but each record explodes into
    # about a hundred keys. Force a sort-merge join to avoid broadcasting millions of them.
    best_matches = (
        join_groups(
            _build_match_keys(incoming, "record"),
            accounts_by_key.hint("merge"),
            _MATCH_KEY,
        )
        .groupBy("record", "rule_no")
        .agg(
            F.min("lowest").alias("customerid"),
            expr("min(lowest) < max(highest) AS ambiguous"),
        )
        .groupBy("record")
        .agg(F.min(struct("rule_no", "customerid", "ambiguous")).alias("best"))
        .select("record", "best.*")
    )
    account_names = existing.selectExpr(
        "customerid", "customer_name AS account_name", "words AS account_words"
    )
    rule_no = col("rule_no")
    similarity = _name_similarity(col("words"), col("account_words"))
    threshold = get(lit([rule.settled_by for rule in MATCH_RULES]), rule_no)
    is_match = (zeroifnull(similarity) >= threshold) & ~col("ambiguous")
    decision = when(rule_no.isNull(), "new").when(is_match, "match").otherwise("unsure")
    return incoming.join(
        best_matches.join(account_names, "customerid"), "record", "left"
    ).select(
        *_CONTACT_COLUMNS,
        "customerid",
        "account_name",
        get(lit([rule.name for rule in MATCH_RULES]), rule_no).alias("evidence"),
        similarity.alias("name_similarity"),
        coalesce("ambiguous", lit(False)).alias("ambiguous"),
        decision.alias("decision"),
    )


def _clean_contacts(records: DataFrame) -> DataFrame:
    cleaned_columns = {
        "words": tokenise_name("customer_name"),
        "email": normalise_email("customer_email"),
        "phone": normalise_phone("customer_phone"),
    }
    return materialise(records.withColumns(cleaned_columns))


def _blocking_attributes() -> dict[str, Column]:
    """Return each blocking attribute as an array. Records match on it if their arrays overlap."""
    words, email = col("words"), col("email")
    variants = array_distinct(array(*_name_variants(words)))
    return {
        "name": array(nullif(array_join(sort_array(words), " "), lit(""))),
        "near_name": array_remove(
            flatten(transform(variants, with_one_letter_dropped)), ""
        ),
        "near_words": _fuzzy_name_keys(words),
        "word": words,
        "email": array(email),
        "mailbox": array(nullif(substring_index(email, "@", 1), lit(""))),
        "phone": array("phone"),
    }


def _fuzzy_name_keys(words: Column) -> Column:
    """Build keys shared by names whose first and last words are each one edit apart, in any order.

    The number of keys is quadratic in word length, so names over the maximum account name length
    get none and are matched on the other attributes only.
    """
    first_variants, last_variants = (
        with_one_letter_dropped(try_element_at(words, lit(i))) for i in (1, -1)
    )

    def pair_with_last_variants(first: Column) -> Column:
        return transform(
            last_variants, lambda last: array_join(sort_array(array(first, last)), " ")
        )

    within_max_length = (
        length(array_join(words, " ")) <= CUSTOMERS.max_lengths["customername"]
    )
    pairs = array_remove(
        flatten(transform(first_variants, pair_with_last_variants)), " "
    )
    return when((size(words) > 1) & within_max_length, pairs)


def _build_match_keys(records: DataFrame, id_column: str) -> DataFrame:
    """Return one row per record and blocking key. Only a rule's first attribute is multi-valued."""
    attributes = _blocking_attributes()
    rule_structs = []
    for rule_no, rule in enumerate(MATCH_RULES):
        first, *rest = rule.traits
        others_expr = (
            " || '|' || ".join(f"{attribute}[0]" for attribute in rest) or "''"
        )
        rule_structs.append(
            f"struct({rule_no} AS rule_no, {first} AS firsts, {others_expr} AS others)"
        )
    return (
        records.select(
            id_column, *(values.alias(name) for name, values in attributes.items())
        )
        .selectExpr(id_column, f"inline(array({', '.join(rule_structs)}))")
        .filter("others IS NOT NULL")
        .selectExpr(id_column, "rule_no", "others", "explode(firsts) AS first")
        .filter("first IS NOT NULL")
    )


def _name_variants(words: Column) -> list[Column]:
    """Return the name's words concatenated in their original order and in alphabetical order."""
    return [array_join(words, ""), array_join(sort_array(words), "")]


def _name_similarity(left_words: Column, right_words: Column) -> Column:
    distances = [
        try_divide(levenshtein(left, right), greatest(length(left), length(right)))
        for left, right in zip(
            _name_variants(left_words), _name_variants(right_words), strict=True
        )
    ]
    return F.round(1 - least(*distances), 4)
