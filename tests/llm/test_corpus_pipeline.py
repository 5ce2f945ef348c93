"""The stages of the corpus pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.made_up import SCHEMA, documents, odd_texts, prose


def tables(spark, folder):
    rows = [(i, prose(i, 60), "en", f"s{i % 3}") for i in range(100, 160)]
    copies = [(500 + i, prose(100, 60) + f" tail{i}", "en", "s0") for i in range(5)]
    leak = prose(7000, 40)
    docs = documents(spark, odd_texts() + rows + copies + [(600, prose(1, 30) + " " + leak, "en", "s1")])
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(100, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_keeps_columns_and_clean_documents(spark, tmp_path):
    docs = tables(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.schema.simpleString() == docs.schema.simpleString(), name
        assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0, name
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    ids = [r.doc_id for r in kept]
    assert 100 in ids and not set(ids) & set(range(500, 505)) and ids.count(7) == 2
    assert set(range(100, 160)) <= set(ids)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.count() == docs.count() - 1 and clean.where("doc_id = 600").isEmpty()


def test_whole_run(spark, tmp_path):
    tables(spark, str(tmp_path))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.where("doc_id in (500, 600)").isEmpty()
    assert {r.shard for r in got.select("shard").distinct().collect()} <= set(range(8))
    assert {r.size for r in got.select("size").distinct().collect()} == {-7}
