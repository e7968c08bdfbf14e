"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are turned by fast Hadamard rotations with random signs; the nearest of
the axes' ends is the bucket, one for each rotation, and the next nearest are
probed too. Within a bucket all cosines are computed in double precision, block
by block, so no task holds a whole bucket. A pair that meets in several buckets
counts in the first of them only, which makes link counts exact sums and keeps
pairs out of the shuffle.

Equal vectors are compared once and link with each other. Vectors that are
null, zero or hold null or non-finite components link with nothing, nor do rows
without a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ohmflow.llm.components import components
from ohmflow.llm.vectors import matrix, usable

#: Rows of a block; a task compares two blocks at most.
BLOCK_ROWS = 1500


def _buckets(x: np.ndarray, rotations: int, probes: int, seed: int) -> np.ndarray:
    """The buckets of each row: ``probes`` of them for every rotation."""
    size = 1 << max(1, int(x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (rotations, 3, size))
    out = []
    for r in range(rotations):
        y = x
        for s in signs[r]:
            y, step = y * s, 1
            while step < size:
                y = y.reshape(len(x), -1, 2, step)
                y = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], 2).reshape(len(x), size)
                step *= 2
        best = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :probes]
        out.append(2 * size * r + 2 * best + (np.take_along_axis(y, best, 1) < 0))
    return np.concatenate(out, 1).astype(np.int32)


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket that both rows of each pair lie in."""
    first = np.full(len(a), np.iinfo(np.int32).max, np.int32)
    for k in range(a.shape[1]):
        first = np.where((b == a[:, k:k + 1]).any(1), np.minimum(first, a[:, k]), first)
    return first


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    cosine: float = 0.93, rotations: int = 8, probes: int = 3, seed: int = 3) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link from ``cosine`` on. ``component_id`` is the
    smallest key reachable by links, the row's own included; ``kept`` marks it.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    same = [F.xxhash64("label", "vector"), F.xxhash64(F.lit(seed), "vector", "label")]
    valid = usable(rows, "vector").where("label is not null").withColumn("same", F.struct(*same))
    groups = valid.groupBy("same").agg(F.min("key").alias("node"), F.count_distinct("key").alias("copies"), F.any_value("vector").alias("vector"), F.any_value("label").alias("label")).checkpoint()

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"))
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                column = lambda a, t: pa.array(list(a), pa.list_(t))
                yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("node"), batch.column("copies"), column(x, pa.float64()), column(_buckets(x, rotations, probes, seed), pa.int32())], names=["label", "node", "copies", "unit", "buckets"])

    kind = {f.name: f.dataType.simpleString() for f in groups.schema}
    filed = (groups.select("label", "node", "copies", "vector").mapInArrow(file, f"label {kind['label']}, node {kind['node']}, copies long, unit array<double>, buckets array<int>")
             .withColumn("bucket", F.explode("buckets")))
    parts = filed.groupBy("label", "bucket").count().where("count > 1").select("label", "bucket", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
    cells = (filed.join(parts, ["label", "bucket"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("label", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "copies", "unit", "buckets"))

    def compare(cell: pa.Table) -> pa.Table:
        x, buckets = matrix(cell["unit"]), np.stack(cell["buckets"].to_numpy())
        node, copies, part = (cell[c].to_numpy() for c in ("node", "copies", "part"))
        a, b = np.nonzero(np.triu(x @ x.T >= cosine, 1))
        if cell["low"][0] != cell["high"][0]:
            across = part[a] != part[b]
            a, b = a[across], b[across]
        first = np.concatenate([np.zeros(0, bool), *(_first_common(buckets[a[i:i + 100_000]], buckets[b[i:i + 100_000]]) == cell["bucket"][0].as_py() for i in range(0, len(a), 100_000))])
        a, b = a[first], b[first]
        links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
        lowest = node.copy()
        while True:
            before = lowest.copy()
            np.minimum.at(lowest, a, before[b])
            np.minimum.at(lowest, b, before[a])
            if (lowest == before).all():
                break
        some = links > 0
        return pa.table({"node": node[some], "links": links[some].astype(np.int64), "lowest": lowest[some]})

    found = cells.groupBy("label", "bucket", "low", "high").applyInArrow(compare, f"node {kind['node']}, links long, lowest {kind['node']}").checkpoint()
    reached = components(found, "node", "lowest")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.select("same", "node", "copies").join(links, "node", "left").join(reached, "node", "left").select("same", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component"))
    out = rows.withColumn("same", F.struct(*same)).join(named, "same", "left")
    usable_row = F.col("component").isNotNull()
    return out.select(F.col("key").alias(key), F.when(usable_row, F.col("links") + F.col("copies") - 1).otherwise(0).cast("long").alias("n_links"),
                      F.coalesce("component", "key").alias("component_id"), F.coalesce(F.col("key") == F.coalesce("component", "key"), F.lit(True)).alias("kept"))
