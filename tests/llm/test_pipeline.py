import corpus_pipeline
from starloom.llm.shuffles import checkpoint
from tests.llm.corpus import to_multiset, generate_text


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, "unused"))
        results.append(docs)
    return results


def test_each_stage_takes_effect_and_run_chains_all_stages(spark, docs_of, tmp_path):
    clean_texts = [generate_text(seed) for seed in range(200)]
    # Inject a low-quality text, an exact duplicate and a chain of two near-duplicates.
    bad_texts = [
        "too short",
        clean_texts[0],
        *(f"{clean_texts[1]} {generate_text(999, n)}" for n in (15, 30)),
    ]
    docs = docs_of(clean_texts + bad_texts)
    results = run_stages(spark, docs)
    filtered, exact_deduped, near_deduped, sampled, encoded = (
        {r.doc_id for r in df.collect()} for df in results
    )
    assert filtered == {*range(200), 201, 202, 203}
    assert exact_deduped == {*range(200), 202, 203}
    assert near_deduped == set(range(200))
    assert 75 < len(sampled) < 125 and encoded == sampled

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pipeline_output = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(pipeline_output.collect()) == sorted(results[-1].collect())


def test_edge_case_rows_keep_their_columns_until_the_last_stage(spark, odd_docs):
    *filtered_dfs, encoded = run_stages(spark, odd_docs)
    assert all(
        df.columns == odd_docs.columns and to_multiset(df) <= to_multiset(odd_docs)
        for df in filtered_dfs
    )
    assert encoded.filter("round_trip").count() == filtered_dfs[-1].count() > 0
    assert to_multiset(
        corpus_pipeline.mix_sources(spark, odd_docs, "unused")
    ) <= to_multiset(odd_docs)


def test_empty_corpus_stays_empty(spark, no_docs):
    assert [df.count() for df in run_stages(spark, no_docs)] == [0] * 5
