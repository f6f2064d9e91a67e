"""Language identification: accuracy on held-out documents, rejection, odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language
from tidemark.llm.language import _sample_ends, document_languages, fit, gram_counts, in_known_languages


def test_accuracy_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{root}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = document_languages(spark, root).join(truth, "doc_id").where("held_out")
    rows = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert rows[0] > 0.98 and rows[1] == 0


def test_rejects_languages_that_were_not_learned(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang IS NOT NULL")
    model = fit(docs.where("lang != 'es' AND doc_id % 5 != 0"))
    texts = docs.where("lang = 'es' OR doc_id % 5 = 0").select("lang", F.explode(F.array("text", F.substring("text", 1, 60))).alias("text"))
    found = texts.select((F.col("lang") == "es").alias("foreign"), F.length("text").alias("n"), model.predict(F.col("text"))["rejected"].alias("rejected"))
    rows = found.toPandas()
    assert rows[rows.foreign & (rows.n > 600)].rejected.mean() > 0.98
    assert rows[~rows.foreign].rejected.mean() < 0.01


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = "Ein langer, ein sehr langer Satz! " * 40
    whole = gram_counts(text)
    monkeypatch.setattr(language, "BLOCK", 7)
    assert np.array_equal(gram_counts(text), whole)


SCHEMA = "doc_id long, text string, lang string, found string, point int"


def test_rejects_other_scripts_and_texts_without_letters(spark):
    # Made-up sentences, enough to tell the two languages apart.
    english = ["the cat sat on the mat and the dog ran", "this is what they thought of the other thing"]
    german = ["der hund und die katze sitzen auf der matte", "das ist nicht was sie von der sache gedacht haben"]
    rows = [(i, t, lang, "", i) for i, (t, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    odd = [(10, None, None, None, None), (11, "", "en", "", 1), (12, " 12 - 34 ", None, "", 1), (13, "Привет как дела", None, "", 1), (None, "the dog and the cat", None, "", 1), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = fit(docs)
    got = {r.doc_id: r.p for r in docs.select("doc_id", model.predict(F.col("text")).alias("p")).collect()}
    assert [got[i].lang for i in range(4)] == ["en", "en", "de", "de"] and got[None].lang == "en"
    assert all(got[i].lang == "und" and got[i].score == 0 and got[i].rejected for i in (10, 11, 12))
    assert got[13].rejected and got[13].lang in ("en", "de")
    kept = in_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == 6


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "", 1)], SCHEMA)
    assert docs.select(fit(docs).predict(F.col("text"))["lang"]).first()[0] == "und"
    assert in_known_languages(docs.limit(0)).count() == 0


def test_samples_end_after_so_many_documents(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 5 = 0, 'b', 'a') AS lang")
    docs = docs.union(spark.sql("SELECT 9000L, 'c'"))
    for sample in (1, 700, 3000):
        ends = {r.lang: r.last for r in _sample_ends(docs, sample).collect()}
        inside = docs.selectExpr("lang", "xxhash64(doc_id) AS place").collect()
        counts = {lang: sum(r.lang == lang and r.place <= last for r in inside) for lang, last in ends.items()}
        assert counts == {"a": min(sample, 4000), "b": min(sample, 1000), "c": 1}
