import os

from pyspark.sql import functions as F

from matchday.llm import queries
from matchday.llm.languages import fit


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.document_languages(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = got.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [(k, ("the cat and the dog " if k % 2 else "der hund und die katze ") * (1 + k % 3), "en" if k % 2 else "de", 0) for k in range(40)]
    rows += [(100, None, "en", 1), (101, "", None, 1), (102, "12 ... 34", "en", 1), (103, "und die " * 30000, None, 1), (None, "the dog", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in fit(docs).predict(docs).collect()}
    assert len(got) == len(rows)
    assert [(got[k].lang_pred, got[k].score) for k in (100, 101, 102)] == [("und", 0.0)] * 3
    assert got[103].lang_pred == "de" and got[None].lang_pred == "en" and 0 < got[103].score <= 1
    assert all(got[k].lang_pred == ("en" if k % 2 else "de") for k in range(40))


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in fit(docs).predict(docs).collect()] == ["und"]
    assert fit(docs.limit(0)).predict(docs.limit(0)).collect() == []
