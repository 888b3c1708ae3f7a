"""Language and toxicity models on texts they were not trained on, and on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.llm import language, toxicity
from blotter.llm.jobs import document_languages, document_toxicity

SCHEMA = "doc_id long, text string, lang_pred string, toxicity string"
ODD = [(1, None, "used", "used"), (2, "", "used", "used"), (3, "12 -- ?!\n", "used", "used"), (4, "the " * 60_000, "used", "used"), (4, "é", "", ""), (5, "½ ² ① 12", "", "")]


def held_out(data_root: str) -> str:
    return os.path.join(data_root, "sf0.1")


def test_language_of_held_out_texts(spark, data_root):
    folder = held_out(data_root)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_rare_language_among_copies_is_learnt(spark):
    """Made-up languages of different letters: one has 100 of 10,100 texts, and half of the rows are one text."""
    word = lambda letters, i: "".join(letters[(i * 7 + k * k) % len(letters)] for k in range(5))
    text = lambda letters, i: " ".join(word(letters, i + j * j) for j in range(12)) + f" {i}"
    rows = [(text("abcdefg", i), "a") for i in range(5000)] + [(text("hijklmn", i), "h") for i in range(5000)]
    rows += [(text("opqrstu", i), "o") for i in range(100)] + [(text("abcdefg", 1), "a")] * 10_000
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_rows=1000)
    docs = spark.createDataFrame([(c, text(c, 6000 + i)) for c in ("abcdefg", "hijklmn", "opqrstu") for i in range(5)],
                                 "c string, text string")
    assert all(r.lang_pred == r.c[0] for r in language.identify(docs, model).collect())


def test_toxicity_of_held_out_labels(spark, data_root):
    folder = held_out(data_root)
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    counts = document_toxicity(spark, folder).where("held_out").join(truth, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in counts.collect()}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.85
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.98


def test_odd_texts(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    model = language.fit([b"the cat and the dog", b"le chat et le chien"] * 20, ["en", "fr"] * 20)
    for m in (model, None):
        rows = language.identify(docs, m).collect()
        assert len(rows) == 6 and all(0 <= r.lang_score <= 1 for r in rows)
        assert {r.doc_id for r in rows if r.lang_pred == "und"} >= {1, 2, 3, 5}
    labels = docs.select("doc_id", F.lit(1).alias("toxic")).limit(0)
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == 6 and all(0 <= float(r.toxicity) < 0.5 for r in rows)
    assert language.identify(docs.limit(0), language.train(docs.limit(0), language_col="lang_pred")).count() == 0


def test_offending_sentence_is_found():
    """Made-up insult: only documents are labelled, but the sentence that holds it is located."""
    clean = [f"A calm line {i}. Another one about item {i}." for i in range(60)]
    toxic = [f"A calm line {i}. You utter grobnik! Another one." for i in range(60)]
    model = toxicity.fit(clean + toxic, [0] * 60 + [1] * 60)
    p, worst, _ = model.score("Nothing here. What a grobnik you are. The end.")
    assert p > 0.5 and worst == "What a grobnik you are."
    assert model.score("Nothing here. The end.")[0] < 0.5


def test_toxicity_does_not_depend_on_how_many_labels_are_sampled(spark):
    """Made-up texts: a quarter of the documents with the word are toxic, but most of those in a balanced sample."""
    rows = [(i, f"You grobnik number {i}." if i < 800 else f"A calm line {i}.", int(i < 200)) for i in range(2200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for max_rows in (10_000, 400):
        model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), max_rows=max_rows)
        assert 0.15 < model.score("You grobnik number 5.")[0] < 0.35
        assert model.score("A calm line.")[0] < 0.05


def test_long_texts_are_no_more_toxic_than_their_sentences(spark, data_root):
    """A thousand harmless documents in one, with and without a made-up toxic line."""
    folder = held_out(data_root)
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train(docs, labels)
    clean = docs.join(labels.where("toxic = 0"), "doc_id").orderBy("doc_id").select("text").limit(1100).toPandas()["text"]
    harmless = [t for t in clean if model.score(t)[0] < 0.5][:1000]
    assert len(harmless) == 1000
    assert model.score("\n".join(harmless))[0] < 0.5
    insult = "You are a pathetic and worthless moron."
    p, worst, _ = model.score("\n".join([*harmless[:500], insult, *harmless[500:]]))
    assert p > 0.5 and worst == insult
