"""Sums of learned weights over the terms of each text, by a join.

The table of weights has one row a term and may be larger than a task's memory.
Terms are 64-bit keys. A text is known by a 64-bit hash of it, so rows with
equal texts share their sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ohmflow.llm.text_blocks import blocks

#: Keys of terms that a text has, the number of the text in its block for each, and the length of every text.
Terms = tuple[np.ndarray, np.ndarray, np.ndarray]


def text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def distinct_terms(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct keys, their texts, and how often they occur there."""
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(new)
    return keys[first], texts[first], np.diff(first, append=len(keys))


def terms_of(docs: DataFrame, text: str, terms: Callable[[np.ndarray, np.ndarray], Terms]) -> DataFrame:
    """``text_key``, ``term``, ``n`` (its occurrences) and ``length`` of the text, one row for each distinct term of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                keys, texts, lengths = terms(data, offsets)
                keys, texts, n = distinct_terms(keys, texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(pa.array(texts)), pa.array(keys.astype(np.int64)), pa.array(n.astype(np.int32)), pa.array(lengths[texts].astype(np.int32))],
                    names=["text_key", "term", "n", "length"])

    return docs.select(text_key(text).alias("text_key"), F.col(text).alias("text")).mapInArrow(run, "text_key long, term long, n int, length int")


def free_name(name: str, df: DataFrame) -> str:
    """A column name that starts with ``name`` and that ``df`` doesn't have."""
    while any(c.lower().startswith(name) for c in df.columns):
        name += "_"
    return name


def with_sums(docs: DataFrame, text: str, sums: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``sums``, which has one row a ``text_key``; 0 for texts without a term."""
    added = [c for c in sums.columns if c != "text_key"]
    kept = docs.drop(*added)
    key = free_name("text_key", docs)
    return (kept.withColumn(key, text_key(text)).join(sums.withColumnRenamed("text_key", key), key, "left")
            .select(*kept.columns, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in added)))
