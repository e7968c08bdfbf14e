"""Approximate nearest neighbours along shifted space-filling curves.

Every vector is projected at random to a few dimensions and gets its place on a
Hilbert curve, for several projections and shifts. Each curve is cut into ranges
of equally many rows, and a query is compared with the rows of its own and the
neighbouring ranges. The best of all curves are merged and ranked by the inner
product of the original vectors in double precision.

Ranges are compared in blocks of bounded size. The share of rows that a query
is compared with (``2 * reach + 1`` of ``ranges`` on each curve) sets recall:
vectors without structure need a large share, clustered ones a small one.

Vectors that are null, zero or hold null or non-finite components take no part.
A repeated key counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ohmflow.llm.vectors import matrix, usable

DIMENSIONS, BITS, TIE_BITS = 4, 12, 14
#: Rows of a block of candidates or queries.
BLOCK_ROWS = 4000


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of coordinates below 2**bits."""
    x, n = points.T.astype(np.int64), points.shape[1]
    for bit in range(bits - 1, 0, -1):  # from the largest cube down: undo each cube's reflections and swaps
        inner = (1 << bit) - 1
        for i in range(n):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & inner)
            x[0] ^= np.where(upper, inner, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            place = place << 1 | x[i] >> bit & 1
    return place


def _below(place: Column):
    """A condition for F.filter: the element is smaller than ``place``."""
    return lambda cut: cut < place


def search(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
           curves: int = 8, ranges: int = 20, reach: int = 2, seed: int = 1) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest rows found.

    ``is_query`` says which rows of ``vectors`` are queries; every row but a
    query's own is a candidate. Ties go to the smaller key.
    """
    rows = usable(vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")), "vector")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, spread, width = rows.agg(F.count("*"), F.sqrt(F.avg(square / F.size("vector"))), F.max(F.size("vector"))).first()
    kind = rows.schema["key"].dataType.simpleString()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")

    # Each range holds more than k rows, so that neighbouring ranges always hold k candidates or all there are.
    ranges = min(ranges, max(2, count // (k + 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        turns = [(np.linalg.qr(random.normal(size=(width, width)))[0][:, :DIMENSIONS], random.random(min(width, DIMENSIONS))) for _ in range(curves)]
        for batch in batches:
            if not batch.num_rows:
                continue
            x, places = matrix(batch.column("vector")), []
            draw = np.random.default_rng(batch.num_rows)
            for turn, shift in turns:
                ties = draw.integers(0, 1 << TIE_BITS, batch.num_rows)  # anew, so that equal vectors meet others on each curve
                inside = np.clip(x @ turn / spread / 8 + 0.5, 0, 1) / 2 + shift / 2
                places.append(hilbert((inside * ((1 << BITS) - 1)).astype(np.int64), BITS) << TIE_BITS | ties)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(np.stack(places, 1)), pa.list_(pa.int64()))], names=[*batch.schema.names, "places"])

    element = rows.schema["vector"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"key {kind}, vector {element}, query boolean, places array<long>").checkpoint()
    cuts = placed.agg(*(F.percentile_approx(F.col("places")[c], [i / ranges for i in range(1, ranges)], 10_000) for c in range(curves))).first()
    at = F.array(*(F.size(F.filter(F.array(*map(F.lit, cut)), _below(F.col("places")[c]))) for c, cut in enumerate(cuts)))
    parts = -(-count // (ranges * BLOCK_ROWS))
    filed = placed.select("key", "vector", "query", F.posexplode(at).alias("curve", "range"))
    part, other = F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = filed.select("key", "vector", F.lit(False).alias("query"), "curve", "range", part.alias("part"), other.alias("asked"))
    near = F.explode(F.sequence(F.greatest(F.col("range") - reach, F.lit(0)), F.least(F.col("range") + reach, F.lit(ranges - 1))))
    queries = (filed.where("query").select("key", "vector", "query", "curve", near.alias("range"), part.alias("asked"))
               .select("key", "vector", "query", "curve", "range", other.alias("part"), "asked"))

    def nearest(cell: pa.Table) -> pa.Table:
        asked = cell["query"].to_numpy()
        keys, x = cell["key"].to_numpy(), matrix(cell["vector"])
        own, q, ids, c = keys[asked], x[asked], keys[~asked], x[~asked]
        out = []
        for i in range(0, len(q) if len(c) else 0, 256):
            scores = q[i:i + 256] @ c.T
            scores[own[i:i + 256, None] == ids] = -np.inf
            last = np.partition(scores, max(0, len(c) - k), axis=1)[:, max(0, len(c) - k)]
            a, b = np.nonzero((scores >= last[:, None] - 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0)))[:, None]) & np.isfinite(scores))
            exact = (q[i + a] * c[b]).sum(1)
            order = np.lexsort((ids[b], -exact, a))
            a, b, exact = a[order], b[order], exact[order]
            best = np.arange(len(a)) - np.searchsorted(a, a) < k
            out.append((own[i + a[best]], ids[b[best]], exact[best]))
        if not out:
            return pa.table({"query_id": keys[:0], "vec_id": keys[:0], "score": np.zeros(0)})
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = (candidates.unionByName(queries).groupBy("curve", "range", "part", "asked")
             .applyInArrow(nearest, f"query_id {kind}, vec_id {kind}, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
