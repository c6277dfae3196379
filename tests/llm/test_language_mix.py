"""Held-out accuracy, mixtures and odd texts."""

from pyspark.sql import functions as F

from regimeflow.llm import language_mix as lm


def test_held_out_accuracy(spark, data_root):
    got = lm.document_languages(spark, f"{data_root}/sf0.01")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rate, n = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 250 and rate > 0.98


def test_mixtures_and_odd_texts(spark, data_root, make_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = lm.train(docs)
    text = {r.lang: r.text for r in docs.where("length(text) > 3000").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    odd = [
        (1, None, None), (2, "", None), (3, "123 ... !!", None), (4, "x", None), (5, text["en"][:2000] + text["de"][:2000], None),
        (6, text["fr"] * 100, "en"), (7, "中文" * 500, None), (7, text["es"], None), (None, text["es"], "zz"),
    ]
    rows = lm.identify(make_docs(odd), model, ["doc_id"]).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(odd) and all(0 <= r.score <= 1 for r in rows)
    assert [got[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred in model.languages
    assert set(got[5].languages) == {"en", "de"} and 0.35 < got[5].score < 0.65
    assert (got[6].lang_pred, got[None].lang_pred) == ("fr", "es")
    assert got[7].lang_pred in model.languages


def test_no_labels(make_docs):
    docs = make_docs([(1, "some text"), (2, None)])
    model = lm.train(docs)
    assert {r.lang_pred for r in lm.identify(docs, model, ["doc_id"]).collect()} == {"und"}
    assert lm.identify(docs.limit(0), model, ["doc_id"]).count() == 0
