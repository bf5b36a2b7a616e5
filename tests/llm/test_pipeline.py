"""The stages of the corpus pipeline, one after the other."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/odd"
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.store(stage(spark, docs, folder))
        assert docs.columns == start.columns, name
        assert 0.8 * before < docs.count() <= before, name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == start.columns
    assert mixed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").count() == 0
    assert mixed.count() > docs.count()


def test_rows_are_dropped_by_their_own_text(spark, tmp_path, monkeypatch):
    # The passage and its toxic word are made up for the test.
    passage = " ".join(["zork"] + [f"word{chr(97 + i)}" for i in range(19)])
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (1, passage), (1, "clean"), (2, None)], "doc_id bigint, text string")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.toxicity, "train", lambda *_: corpus_pipeline.toxicity.ToxicityModel({"zork": 20.0}))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_benchmark_text):
        kept = [tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()]
        assert sorted(kept, key=str) == [(1, "clean"), (2, None), (None, "clean")]
