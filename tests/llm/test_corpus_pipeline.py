"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from ohmflow.llm import toxicity

DOCS = "doc_id long, lang string, source string, text string"


def test_language_stage_rejects_what_fits_no_language(spark):
    draw = random.Random(5)
    text = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(60))
    parts = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, lang, "s", text(parts[lang])) for i, lang in enumerate(list(parts) * 60)]
    odd = [(1000, None, "s", text(["жд", "ию", "щё"])), (1001, None, "s", "12 !"), (1002, None, "s", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + odd, DOCS), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in rows]
    unnamed = spark.createDataFrame([(i, None, s, t) for i, _, s, t in rows[:5] + odd], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, unnamed, "").collect()) == [0, 1, 2, 3, 4, 1000]


def test_toxicity_stage_drops_what_counts_as_toxic(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "fit", lambda labelled: None)
    monkeypatch.setattr(toxicity, "predict", lambda docs, model, name: docs.withColumn(name, F.col("text").cast("double")))
    docs = spark.createDataFrame([(i, "aa", "s", str(i / 10)) for i in range(10)], DOCS)
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()) == [0, 1, 2]


def test_stages_keep_columns_with_the_names_of_their_own(spark):
    schema = DOCS + ", score string, domain string, epoch string, lang_pred string"
    docs = spark.createDataFrame([(i, None, f"s{i % 3}", f"some words {i}", "a", "b", "c", "d") for i in range(30)] + [(None,) * 8], schema)
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.mix_sources):
        made = stage(spark, docs, "")
        assert made.schema.names == docs.columns and {tuple(r) for r in made.select("score", "domain", "epoch", "lang_pred").distinct().collect()} - {(None,) * 4} == {("a", "b", "c", "d")}
    learned = docs.withColumn("lang", F.lit("aa"))
    assert {r["score"] for r in corpus_pipeline.keep_known_languages(spark, learned, "").collect()} == {"a"}


def test_the_whole_pipeline(spark, sf0001):
    made = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert made.columns == ["doc_id", "lang", "source", "ids", "decoded"]
    times = made.groupBy("doc_id").count().join(docs, "doc_id")
    assert 0 < times.count() <= docs.count() and times.agg(F.max("count")).first()[0] <= 2
    assert made.where("size(ids) = 0 and decoded <> ''").count() == 0


def test_near_duplicate_stage_with_missing_and_repeated_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, one), (1, one), (1, two), (2, one + " more"), (3, three), (None, three), (None, three), (4, None)]
    docs = spark.createDataFrame([(i, "aa", "s", text) for i, text in rows], DOCS)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (3, three), (None, three), (None, three), (4, None)], key=str)
