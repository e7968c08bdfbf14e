"""A training corpus from raw documents: cleaned, deduplicated, mixed and encoded.

Each stage works on all documents that the one before has kept, and its result
is written and read again, so that a lost executor costs a task and not the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ohmflow.llm import bpe, jaccard_join, language_id, mixing, queries, toxicity
from ohmflow.session import new_work_dir

#: Probability that a document's language needs; 99.4 % or more of held-out documents in known languages reach it.
SURE = 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit none of the languages learned from the documents.

    Where no document names its language, all with a letter stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    apart = docs.toDF(*(f"of_{c}" for c in docs.columns))   # so that no column is taken for one of the prediction
    scored = language_id.predict(apart, model, text="of_text")
    return scored.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= SURE)).select(*apart.columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the models of labelled documents find toxic."""
    labelled = queries.labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.predict(docs, toxicity.fit(labelled), name="_toxicity").where(F.col("_toxicity") < toxicity.TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id are all kept. Of rows with the same id and text one is
    kept; different texts with the same id count as different documents.
    """
    named = docs.where("doc_id is not null").withColumn("_document", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = jaccard_join.near_duplicates(named, "_document")
    kept = groups.where("_document = component_id").select("_document").distinct()
    return (named.join(kept, "_document", "left_semi").dropDuplicates(["_document"]).select(*docs.columns)
            .union(docs.where("doc_id is null")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weigh domains, languages and sources; a document comes up to twice where its source is short."""
    whole = queries.with_domain(docs.select(F.struct(*docs.columns).alias("document"), "lang", "source"))
    mixed = mixing.mix(whole, queries.MIX_LEVELS, queries.MIX_WEIGHTS, tokens=mixing.words("document.text"), epochs=2)
    return mixed.select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        at = new_work_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
