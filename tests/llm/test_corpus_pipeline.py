import corpus_pipeline


def test_every_stage_bears_odd_documents(spark, tables_small, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, tables_small), "stage-test")
            assert docs.columns == columns
        encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables_small)
        assert encoded.count() == docs.count()


def test_whole_run(spark, tables_small):
    result = corpus_pipeline.run(spark, tables_small)
    rows = result.select("doc_id", "n_tokens").collect()
    assert len(rows) > 50 and all(r["n_tokens"] is not None for r in rows)
