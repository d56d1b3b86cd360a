"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "kept",
        "Keep_Id",
        "n_words",
        "count",
        "size",
        "salt",
        "key",
        "digest",
        "shard",
        "topic",
    ),
    *(
        "component_id",
        "probability",
        "ids",
        "spans",
        "rule",
        "place",
        "column_0",
        "a.b",
    ),
    *(
        "_row",
        "_verdict",
        "_place",
        "_word",
        "_chance",
        "_value_0",
        "_hashed",
        "_drops",
    ),
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def generate_text(seed, n_words=60):
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ci",
        "dou",
        "el",
        "fré",
        "gan",
        "ho",
        "ist",
        "ma",
        "nü",
        "or",
        "th",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(texts):
    """Build one document row per text, with sequential IDs starting at 0."""
    return [
        (i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)
    ]


def make_edge_case_documents():
    """Build rows covering nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, generate_text(1), "en", "web", 10),
        (1, generate_text(1), "en", "web", 10),
        (2, generate_text(2), None, "web", None),
        (2, generate_text(3), "de", None, 10),
        (None, generate_text(4), "en", "web", 10),
        (None, generate_text(2), "en", "books", 10),
        (None, None, None, None, None),
        (3, None, "en", "web", 0),
        (4, "", "en", "web", 0),
        (5, " \t\r\n\x0b\x0c\n", "en", "web", 7),
        (6, generate_text(6, 30_000), "fr", "books", -1),
        (7, "x" * 40_000, "en", "books", 40_000),
        (-8, "İstanbul ΟΔΟΣ 😀 漢字\x00   end", "tr", "", 1),
        (2**62, "Two words", "en", "web", 9),
    ]


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
