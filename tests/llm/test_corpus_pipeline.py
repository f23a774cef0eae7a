import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(out.columns)
    assert 0.5 * docs.count() < out.count() < docs.count()
    assert out.where("not decodes or n_tokens = 0").count() == 0
    assert out.select("text").distinct().count() == out.count()


def test_near_duplicate_stage_keeps_one_row_of_a_repeated_id(spark):
    words = [f"w{k}" for k in range(200)]
    near = " ".join(["other", *words[1:]])
    rows = [(5, " ".join(words)), (5, " ".join(words)), (None, near), (5, "something else entirely under this id"), (9, near), (None, "a text without an id"), (6, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = [tuple(r) for r in corpus_pipeline.near_duplicate(spark, docs, "").collect()]
    assert len([x for x in left if x[1] in (near, " ".join(words))]) == 1
    assert {(5, rows[3][1]), (None, rows[5][1])} < set(left) and len(left) == 5
