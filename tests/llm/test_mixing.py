import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from starloom.llm import mixing
from starloom.llm.mixing import (
    TemperatureTarget,
    calibrate_mixture,
    infer_topic,
    sample_mixture,
)
from tests.llm.corpus import to_multiset

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "de": 0.3, None: 0.1},
    "topic": {"a": 0.5, "b": 0.5},
}


@pytest.fixture(scope="module")
def corpus(frame):
    rng = random.Random(1)
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code"], [7, 2, 1])[0]
        lang = rng.choices(
            ["en", "de", None], [8, 1, 1] if source == "web" else [2, 2, 1]
        )[0]
        rows.append(
            (doc_id, "w " * rng.randint(1, 40), source, lang, rng.choice("aab"))
        )
    docs = frame(
        rows, "doc_id long, text string, source string, lang string, topic string"
    )
    return docs.withColumn("n", length("text") / 2)


def compute_weighted_shares(docs, column, weight):
    total = docs.agg(F.sum("n")).first()[0]
    return dict(docs.groupBy(column).agg(F.sum(col("n") * weight) / total).collect())


def test_marginal_shares_match_targets(corpus):
    mixture = calibrate_mixture(corpus, TARGETS, 0.3)
    for column, target in TARGETS.items():
        expected = {value: 0.3 * share for value, share in target.items()}
        assert compute_weighted_shares(
            mixture, column, col("probability")
        ) == pytest.approx(expected, rel=1e-6)
        assert compute_weighted_shares(
            mixture, column, col("sampled").cast("int")
        ) == pytest.approx(expected, rel=0.1)


def test_rare_value_is_fully_sampled_and_unlisted_value_is_excluded(corpus):
    mixture = calibrate_mixture(corpus, {"source": {"web": 1, "code": 1}}, 0.5)
    probabilities = dict(mixture.select("source", "probability").distinct().collect())
    assert (probabilities["code"], probabilities["books"]) == (pytest.approx(1), 0)
    assert sum(
        compute_weighted_shares(mixture, "source", col("probability")).values()
    ) == pytest.approx(0.5)


def test_temperature_sampling_equalises_shares(corpus):
    mixture = calibrate_mixture(corpus, {"source": TemperatureTarget(0)}, 0.15)
    assert list(
        compute_weighted_shares(mixture, "source", col("probability")).values()
    ) == pytest.approx([0.05] * 3)


def test_sample_depends_on_seed_but_not_on_partitioning(corpus):
    sample = to_multiset(sample_mixture(corpus, TARGETS, 0.3))
    assert sample == to_multiset(sample_mixture(corpus.repartition(7), TARGETS, 0.3))
    assert sample != to_multiset(sample_mixture(corpus, TARGETS, 0.3, seed=1))


def test_raises_when_cell_count_exceeds_limit(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 5)
    with pytest.raises(ValueError, match="cells"):
        calibrate_mixture(corpus, TARGETS, 0.3)


def test_infer_topic_uses_first_keyword_match(docs_of):
    docs = docs_of(["Software LICENSE", "the server", "nothing", None]).orderBy(
        "doc_id"
    )
    topics = [row[0] for row in docs.select(infer_topic(col("text"))).collect()]
    assert topics == ["legal", "technical", "general", "general"]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    targets = {"lang": TemperatureTarget(0.7), "source": TemperatureTarget(0.5)}
    docs_with_tokens = odd_docs.filter("lang IS NOT NULL OR source IS NOT NULL")
    assert to_multiset(sample_mixture(odd_docs, targets, 1.0)) == to_multiset(
        docs_with_tokens
    )
    calibrated_rows = calibrate_mixture(odd_docs, targets, 0.5).collect()
    assert len(calibrated_rows) == odd_docs.count()
    assert all(0 <= row.probability <= 1 for row in calibrated_rows)
    assert calibrate_mixture(no_docs, targets, 0.5).count() == 0
