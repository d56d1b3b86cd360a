import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from starloom.llm import queries, sql
from starloom.llm.secret_scan import SECRET_KINDS, find_pattern_spans
from tests.compare import assert_matches_sql
from tests.llm.corpus import to_multiset

SQL_BY_QUERY = {
    queries.document_quality: sql.DOCUMENT_QUALITY,
    queries.exact_copies: sql.EXACT_COPIES,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES,
    queries.url_verdicts: sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_and_uses_only_equi_joins(
    spark, sample_dir, record, query
):
    with record() as metrics:
        assert_matches_sql(query(spark, sample_dir), SQL_BY_QUERY[query], sample_dir)
    operator_names = " ".join(node["nodeName"] for node in metrics.operators())
    assert "Cartesian" not in operator_names and "NestedLoop" not in operator_names
    if query in (queries.document_quality, queries.exact_copies):
        assert "Python" not in operator_names and "Arrow" not in operator_names


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, sample_dir, texts):
    sharded = queries.document_shards(spark, sample_dir)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert to_multiset(sharded["doc_id", "size", "text_crc32"]) == to_multiset(expected)
    counts = to_multiset(sharded.select("shard")).values()
    assert len(counts) == queries.SHARDS and max(counts) - min(counts) <= 1


def test_secrets_include_all_pattern_matches_and_few_crf_detections(
    spark, sample_dir, texts
):
    rows = queries.document_secrets(spark, sample_dir).collect()
    n_crf_docs = 0
    for row in rows:
        matches = find_pattern_spans(texts[row.doc_id], whole_matches=True)
        spans = sorted(matches, key=lambda s: (s[1], SECRET_KINDS.index(s[0])))
        expected_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_KINDS[:3]
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        n_crf_docs += "crf" in row.spans
    assert len(rows) == len(texts)
    assert n_crf_docs <= 0.005 * len(texts)


def test_assignment_span_covers_name_and_value(spark, frame, tmp_path):
    # These credentials are fake.
    expected = {
        '😀 Api_Key" : "abc.12"': "assign:2:20",
        "token=" + "a" * 24: "assign:0:30,hex:6:30",
        "token=short secret: AKIA" + "Z" * 16: "assign:12:40,access:20:40",
        None: "",
    }
    docs = frame(enumerate(expected), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(span for span in row.spans.split(",") if "crf" not in span)
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row[1:4] == tuple(map(expected_spans.count, SECRET_KINDS[:3]))


def test_licenses_are_detected_exactly_in_documents_with_notices(
    spark, sample_dir, texts
):
    notices = {
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    detected = set(
        to_multiset(queries.document_licenses(spark, sample_dir)["doc_id", "license"])
    )
    for doc_id, text in texts.items():
        assert all(
            (doc_id, notices[line]) in detected
            for line in notices.keys() & text.split("\n")
        )
        assert (doc_id, None) in detected or any(
            keyword in text.lower() for keyword in ("licens", "reserved")
        )


def test_mixture_meets_token_budget_and_rebalances_sources(spark, sample_dir, texts):
    mixture = queries.source_mixture(spark, sample_dir).toPandas()
    mixture["expected"] = mixture.n_tokens * mixture.probability
    by_source = mixture.groupby("source")[["n_tokens", "expected"]].sum()
    target_shares = by_source.n_tokens**0.5 / (by_source.n_tokens**0.5).sum()
    assert len(mixture) == len(texts)
    assert list(by_source.expected / mixture.n_tokens.sum()) == pytest.approx(
        list(target_shares / 2)
    )
