"""Corpus jobs over the stored tables, each ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ohmflow.llm import (bpe, byte_bpe, embedding_dedup, jaccard_join, language_id, licences, mixing, nearest_neighbours, toxicity,
                         url_filter, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(_fold("doc_id", 3) != 1))
    return (language_id.predict(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score"))


#: Labels up to this number (about 50 MB) are sent to all tasks; more are joined by a shuffle.
SENT_LABELS = 2_000_000


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the documents that learning may use; a document with several labels counts once, as toxic if any says so."""
    labels = labels.where(_fold("doc_id", 4) != 2).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    if labels.count() <= SENT_LABELS:
        labels = F.broadcast(labels)
    return docs.where(_fold("doc_id", 4) != 2).select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(labelled_documents(docs, _table(spark, data_dir, "labels")))
    return (toxicity.predict(docs, model, name="score")
            .select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    ``vocabulary`` is a tokenizer file; the default is ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    tables = bpe.load_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), tables)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def byte_encoded_documents(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids in a byte-level vocabulary and of the bytes decoded from them.

    ``ranks`` is a rank file; the default is ``byte_bpe_multi_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = byte_bpe.load_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.93, as groups."""
    return embedding_dedup.near_duplicates(_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return nearest_neighbours.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its first 32 whitened components, one row for each.

    Components count from 1. Vectors are brought to whole numbers first, in
    steps of a 64th, so equal ones are found exactly.
    """
    rows = _table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    white = whitening.whiten(whitening.complete(rows, "embedding").select("vec_id", whole.alias("x")), "vec_id", "x", components=32)
    return white.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("component", "c"), "n", "deviation", "identity_error").select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


#: Hosts with path starts that are judged by rule.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by what URLs judged by rule look like."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "accept")


#: Weights of the mix, by domain and then by language. Sources of a language share equally.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {("web",): 5.0, ("forum",): 2.0, ("reference",): 3.0,
               **{(domain, lang): weight for domain in ("web", "forum", "reference") for lang, weight in {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}.items()}}


def with_domain(docs: DataFrame) -> DataFrame:
    """Documents with the domain of their source. Sources are dealt to the domains by name."""
    names = F.array(*map(F.lit, ("web", "forum", "reference")))
    return docs.withColumn("domain", F.element_at(names, (F.crc32(F.coalesce("source", F.lit(""))) % 3 + 1).cast("int")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix, once for every epoch that uses them."""
    docs = with_domain(_table(spark, data_dir, "documents")).withColumn("tokens", mixing.words())
    return mixing.mix(docs.select("doc_id", *MIX_LEVELS, "tokens"), MIX_LEVELS, MIX_WEIGHTS, tokens=F.col("tokens"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.find_licences(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "licences", "licence_sentences")
