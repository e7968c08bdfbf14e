"""Whitening of embeddings by the covariance of their distinct vectors.

Equal vectors are grouped first. The covariance is a weighted matrix product of
the distinct vectors, centred before they are multiplied, in which each counts
as often as it occurs (or once, to keep copies from bending the axes). Every
distinct vector is then whitened once and joined back to its rows.

Vectors hold whole numbers, so equality, sums and deviations are exact. Tasks
add up matrices of their own rows; only sums of the size of the covariance reach
the driver. Rows whose vector is null, empty or holds null or non-finite entries
are left out (``complete``); all others have one length. Repeated keys each
give their row. Components without any variance have null values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ohmflow.session import new_work_dir

#: Rows that a task multiplies at once.
BLOCK_ROWS = 2000
#: Vectors with more than this share of all rows are sent to every task, so there are at most 1,000 of them.
HOT_SHARE = 1e-3


def complete(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return df.where((F.size(vector) > 0) & F.forall(vector, finite))


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part.column(column).flatten().to_numpy().reshape(part.num_rows, -1), part.column("weight").to_numpy()


def _summed(df: DataFrame, column: str, kind: str, product: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum over all rows of a matrix of ``kind`` that ``product`` makes of a block of vectors and their weights.

    A task adds up its own blocks; the rows of the tasks' matrices are then added by number. None without rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x, w in _blocks(batches, column):
            total = product(x, w) if total is None else total + product(x, w)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["number", "line"])

    def merge(lines: pa.Table) -> pa.Table:
        values = lines["line"].combine_chunks()
        return pa.table({"number": lines["number"][:1], "line": pa.array([values.flatten().to_numpy().reshape(len(lines), -1).sum(0)])})

    schema = f"number int, line array<{kind}>"
    lines = df.select(column, "weight").mapInArrow(add, schema).groupBy("number").applyInArrow(merge, schema).orderBy("number").collect()
    return np.array([line["line"] for line in lines]) if lines else None


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 32, weigh_copies: bool = True) -> DataFrame:
    """One row per row of ``vectors``, an array of whole numbers each.

    ``whitened`` holds the centred vector's place on each component, over the
    component's standard deviation; components fall by variance, and
    ``explained`` gives the share of all variance on each. ``deviation`` is the
    exact sum over dimensions of (n x - S) squared, with n vectors that add up
    to S; null if it exceeds a long. ``identity_error`` is how far the
    covariance of the whitened vectors is from the identity, at most.
    """
    spark = vectors.sparkSession
    name = F.struct(F.xxhash64("x"), F.xxhash64(F.lit(1), "x"))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("x"))
    at = new_work_dir(spark, "distinct_vectors")
    (rows.groupBy("x").agg(F.count("*").alias("copies")).select(name.alias("name"), "x", "copies", (F.col("copies") if weigh_copies else F.lit(1).cast("long")).alias("weight"))
     .write.parquet(at))
    distinct = spark.read.parquet(at)
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    sums = _summed(distinct, "x", "long", lambda x, w: (w @ x)[None, :])
    schema = "name struct<col1:long,col2:long>, copies long, weight long, deviation long, whitened array<double>"
    if sums is None:
        return spark.createDataFrame([], f"{key} {vectors.schema[key].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    sums = sums[0]
    centre = sums // n      # whole part of the mean, taken off before numbers become doubles

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - centre) - (sums - n * centre) / n

    covariance = _summed(distinct, "x", "double", lambda x, w: (centred(x) * w[:, None]).T @ centred(x)) / n
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    spread = variance > len(centre) * np.finfo(float).eps * max(variance[0], 0)
    scaled = axes / np.sqrt(np.where(spread, variance, np.nan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                x = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
                off = n * (x - centre) - (sums - n * centre)
                fits = (off.astype(float) ** 2).sum(1) < 2.0 ** 62
                whitened = centred(x) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [part.column("name"), part.column("copies"), part.column("weight"), pa.array((off * off).sum(1), mask=~fits), pa.array(list(whitened))],
                    names=["name", "copies", "weight", "deviation", "whitened"])

    at = new_work_dir(spark, "whitened_vectors")
    distinct.select("name", "copies", "weight", "x").mapInArrow(place, schema).write.parquet(at)
    white = spark.read.parquet(at)
    found = _summed(white, "whitened", "double", lambda x, w: (x * w[:, None]).T @ x) / n
    known = np.ix_(spread, spread)
    error = float(np.abs(found[known] - np.eye(len(found))[known]).max()) if spread.any() else None

    # Rows of a vector that fills a large share of the table meet it without a shuffle.
    total = white.agg(F.sum("copies")).first()[0]
    hot = F.col("copies") > HOT_SHARE * total
    named, result = rows.select("key", name.alias("name")), white.select("name", "copies", "deviation", "whitened")
    often = F.broadcast(result.where(hot))
    joined = named.join(often, "name").union(named.join(often, "name", "left_anti").join(result.where(~hot), "name"))
    trace = float(np.trace(covariance))
    explained = F.array(*(F.lit(float(v) / trace if trace > 0 else None).cast("double") for v in variance))
    return joined.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", F.transform("whitened", lambda c: F.when(~F.isnan(c), c)).alias("whitened"),
                         explained.alias("explained"), F.lit(error).cast("double").alias("identity_error"))
