import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starloom.llm import cascade
from starloom.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import ascii_lower


def brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_filter_cascade_is_exact_over_its_key_universe(spark):
    keys = spark.range(60_000).select(col("id").cast("string"))
    levels = cascade.build_cascade(keys.filter("id % 30 = 0"), keys)
    is_member = cascade.contains(levels, pa.array(map(str, range(60_000))))
    assert is_member.nonzero()[0].tolist() == list(range(0, 60_000, 30))
    assert len(levels) >= 3
    assert sum(bits.nbytes for _, bits in levels) < 2 * 2000


def test_raises_when_cascade_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cascade, "MAX_LEVEL_BYTES", 10)
    keys = spark.range(100).select(col("id").cast("string"))
    with pytest.raises(ValueError, match="in parts"):
        cascade.build_cascade(keys, keys)


def test_verdicts_match_brute_force_without_join_or_shuffle(frame):
    rng = random.Random(1)

    def make_host():
        return ".".join(rng.choices(["a", "b", "ab", "org"], k=rng.randint(1, 4)))

    def make_path():
        return "".join(rng.choices(["/", "/é", "/en"], k=rng.randint(0, 3)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [
        f"http://{make_host().title()}{make_path()}{rng.choice(['', '?q=/', '#/'])}"
        for _ in range(900)
    ]
    urls += [None, "", "a.org/en", "://", "x://a://b", "x://a.org:80/"] * 2
    urls.append("x://a/" + "é\n" * 50_000)
    pages = frame([(url, 1, 2) for url in urls], "url string, host int, _deciding int")
    verdicts = apply_url_rules(pages, frame(rules, RULE_SCHEMA))
    rows = verdicts["url", "host", "path", "rule", "verdict"].collect()
    assert [tuple(row) for row in rows] == [
        (url, *brute_force(url, rules)) for url in urls
    ]
    assert not re.search(
        "Join|Exchange", verdicts._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_invalid_rules_and_empty_input(frame):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "b", "block"),
        ("ab", "/", None),
    ]
    pages = frame([("x://ab/",), (None,)], "url string")
    verdicts = apply_url_rules(pages, frame(rules, RULE_SCHEMA), default="block")
    assert [(row.rule, row.verdict) for row in verdicts.collect()] == [
        (None, "block")
    ] * 2
    assert (
        apply_url_rules(
            pages.limit(0), frame([("A", None, "block")], RULE_SCHEMA)
        ).count()
        == 0
    )
