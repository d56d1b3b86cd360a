from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from starloom.llm import bloom
from starloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import to_multiset


def assert_duplicate_groups(marked_df, choose):
    groups = defaultdict(list)
    for row in marked_df.collect():
        groups[row.text or ""].append(row)
    for rows in groups.values():
        expected_id = choose(
            (row.doc_id for row in rows if row.doc_id is not None), default=None
        )
        assert {(row.keep_id, row.group_size) for row in rows} == {
            (expected_id, len(rows))
        }
        assert [row.doc_id for row in rows if row.kept] == [expected_id]


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_distinct_text(odd_docs, keep, choose):
    marked_df = mark_exact_duplicates(odd_docs, keep=keep)
    assert to_multiset(marked_df["doc_id", "text", "_row"]) == to_multiset(
        odd_docs["doc_id", "text", "_row"]
    )
    assert_duplicate_groups(marked_df, choose)


def test_hash_collisions_do_not_merge_distinct_texts(docs_of, many_tasks):
    docs = docs_of(
        ["ab", "cd", "ab", "Ab", "cd", "ab ", "xyz", "", None] + ["hot"] * 300
    )
    marked_df = mark_exact_duplicates(docs, content_hash=length)
    assert marked_df.count() == 309
    assert_duplicate_groups(marked_df, min)


def test_falls_back_to_join_when_duplicates_exceed_bloom_filter_capacity(
    docs_of, many_tasks, monkeypatch
):
    monkeypatch.setattr(bloom, "BROADCAST_WORDS", 1)
    docs = docs_of([str(i % 150) for i in range(200)] + [None, ""])
    marked_df = mark_exact_duplicates(docs)
    assert to_multiset(marked_df.select(docs.columns)) == to_multiset(docs)
    assert_duplicate_groups(marked_df, min)


def test_drop_exact_duplicates_preserves_columns(odd_docs, no_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(deduped_df) <= to_multiset(odd_docs)
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {row.text or "" for row in odd_docs.collect()}
    )
    assert drop_exact_duplicates(no_docs).count() == 0
