import re
import textwrap
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from starloom.llm.license_scan import TemplateMatcher, scan_licenses
from starloom.llm.license_templates import TEMPLATES
from tests.llm.corpus import to_multiset, generate_text

LICENSE_TEXTS = [(name, text) for name, texts in TEMPLATES.items() for text in texts]


@pytest.fixture(scope="module")
def find():
    matcher = TemplateMatcher(TEMPLATES, 0.8)
    return lambda texts: matcher.find_all(pa.array(texts, pa.string()))


def dice(left, right):
    a, b = (
        set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_finds_every_template_as_a_comment_inside_prose(find):
    comments = [
        textwrap.indent(textwrap.fill(text.upper(), 50), "# ")
        for _, text in LICENSE_TEXTS
    ]
    matches = find(
        [f"{generate_text(1)}\n{comment}\n{generate_text(2)}" for comment in comments]
    )
    start = len(generate_text(1)) + 1
    assert matches == [
        [(n, 1.0, start, start + len(c))] for (n, _), c in zip(LICENSE_TEXTS, comments)
    ]


def test_size_bounds_cause_no_false_negatives(find):
    rng = Random(1)
    # Corrupt the templates so that their Dice scores fall on both sides of the threshold.
    texts = [
        " ".join(
            rng.choices([w, "", f"{w} x"], [16, 1, 1])[0]
            for w in re.findall(r"\w+", text)
        )
        for _, text in LICENSE_TEXTS * 2
    ]
    best_scores = [
        max(dice(text, template) for _, template in LICENSE_TEXTS) for text in texts
    ]
    assert [[m.dice for m in matches] for matches in find(texts)] == [
        [d] * (d >= 0.8) for d in best_scores
    ]


def test_finds_multiple_notices_in_one_line(find):
    text = "© Ana 😀. All rights reserved. Released under the “MIT Licence”. The licence is long."
    (matches,) = find([text])
    assert [(m.license, text[m.start : m.end]) for m in matches] == [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
        ("MIT", "Released under the “MIT Licence”."),
    ]


def test_finds_every_occurrence_of_a_repeated_notice(find):
    assert len(find(["All rights reserved.\n" * 3000])[0]) == 3000


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, docs_of):
    scanned = scan_licenses(odd_docs.withColumn("licenses", odd_docs.text))
    assert to_multiset(
        scanned.filter("size(licenses) = 0").drop("licenses")
    ) == to_multiset(odd_docs)
    long_docs = docs_of([generate_text(1, 50_000) + "\nOurs to keep."])
    assert (
        scan_licenses(long_docs, {"Own": ["ours to keep"]}).first().licenses[0].license
        == "Own"
    )
    assert scan_licenses(no_docs).collect() == []
