"""The corpus pipeline, stage by stage, on a small table of documents."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_hand_on_what_they_decide(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    docs, kept = documents, [documents.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == documents.columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True)
    assert kept[1] < kept[0] and kept[-1] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_documents_stay_where_nothing_can_be_learned(spark, scratch):
    rows = [(1, "one two three", None, "s", 13), (2, None, None, None, None), (2, "", None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = "doc_id long, quality int, toxic int"
    for number, known in enumerate(([], [(1, 0, 0), (2, 0, 0)])):
        spark.createDataFrame(known, labels).write.parquet(f"{scratch}/{number}/labels.parquet")
        assert corpus_pipeline.keep_good(spark, docs, f"{scratch}/{number}").count() == 3
        assert corpus_pipeline.keep_known_languages(spark, docs, f"{scratch}/{number}").count() == 3


def test_every_stage_takes_odd_rows_and_an_empty_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, base).count() > 0, name
        assert stage(spark, documents.limit(0), base).count() == 0, name
