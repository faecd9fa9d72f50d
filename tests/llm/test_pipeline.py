"""The corpus pipeline on whole small tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_one_of_each_group(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
    assert docs.select("doc_id").distinct().count() == docs.count()
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.where("n_tokens = size(token_ids)").count() == docs.count()


def test_an_empty_table_stays_empty(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_documents_without_id_are_judged_like_others(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("size(split(text, ' ')) > 20").first().text
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (None, item)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, texts[0]), (0, texts[1]), (0, texts[2]), (0, item)])
    assert {r.text for r in corpus_pipeline.drop_contaminated(spark, kept, folder).collect()} == set(texts)
