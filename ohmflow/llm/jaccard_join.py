"""Exact Jaccard join of documents on their word shingles, as a blocked sparse product.

A document is a row of an incidence matrix whose columns are shingles. Two rows
whose similarity reaches the threshold share one of their rarest shingles, so
only those columns are multiplied. Each column has its most typical document as
leader, and a document is first compared with the leader it meets most often; further pairs of a column are formed
only between documents that these links leave apart. A column that thousands of near
copies share thus costs thousands of pairs, not millions. Pairs whose sizes or
positions rule out enough overlap are dropped before their overlap is counted
over whole shingle sets.

Words are runs of anything but ASCII white space, A-Z lower-cased. A document
with fewer words than a shingle has its whole sequence as one. Null, empty and
blank texts have no shingle and link with nothing. Documents with equal sets
always link, and repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ohmflow.llm.components import components
from ohmflow.llm.text_blocks import NOT_SPACE, blocks, mix, word_hashes
from ohmflow.session import new_work_dir

#: Cells of the table that ranks shingles by how common they are. Any size gives the same links.
RARITY_CELLS, SLICE = 1 << 22, 1 << 16
#: Shingles that are more common than this rank as equally common.
MOST_COMMON = (1 << 24) - 1
#: Cells of the table that says which sets are to be read again.
WANTED_CELLS = 1 << 22

_STEPS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, starts = word_hashes(data, offsets, NOT_SPACE)
    whole = max(0, len(hashes) - words + 1)
    shingles = np.zeros(whole, np.uint64)
    for k in range(words):
        shingles += hashes[k:k + whole] * _STEPS[k]
    shingles = mix(shingles)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= words:
            yield np.unique(shingles[a:b - words + 1])
        elif b > a:
            yield mix((hashes[a:b] * _STEPS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield shingles[:0]


def _rarity(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How many shingles of all documents fall in each cell, up to ``MOST_COMMON``, summed slice by slice of the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.uint32)
        for batch in batches:
            for _, data, offsets in blocks(batch, text):
                cells = np.sort((np.concatenate(list(_sets(data, offsets, words))) % np.uint64(RARITY_CELLS)).astype(np.int32))
                first = np.flatnonzero(np.diff(cells, prepend=-1))
                total[cells[first]] += np.diff(first, append=len(cells)).astype(np.uint32)
        yield from slices(total)

    def slices(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, RARITY_CELLS, SLICE):
            part = total[i:i + SLICE]
            if part.any():
                small = part.astype(np.min_scalar_type(int(part.max())))
                yield pa.RecordBatch.from_arrays([pa.array([i // SLICE], pa.int32()), pa.array([small.tobytes()])], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARITY_CELLS, np.uint32)
        for batch in batches:
            for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[i * SLICE:(i + 1) * SLICE] += np.frombuffer(counts, f"u{len(counts) // SLICE}")
        yield from slices(total)

    schema = "slice int, counts binary"
    out = np.zeros(RARITY_CELLS, np.uint32)
    # Each slice has been summed by one task, so it comes once.
    for row in docs.select(text).mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        out[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], f"u{len(row['counts']) // SLICE}")
    return np.minimum(out, MOST_COMMON, out=out)


def _summaries(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a hash of its set, its rarest shingles in order, and how common these are."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, text, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, text):
                sizes, names, cores, rarest = [], [], [], []
                for s in _sets(data, offsets, words):
                    n, common = len(s), rarity.value[s % np.uint64(RARITY_CELLS)]
                    order = np.argsort(common.astype(np.uint64) << np.uint64(40) | s >> np.uint64(24), kind="stable")[:n - -(-percent * n // 100) + 1]
                    sizes.append(n)
                    cores.append(float(np.log1p(common[order].astype(float)).mean()) if n else 0.0)
                    names.append(int(mix(mix(s + np.uint64(n)).sum(keepdims=True))[0].astype(np.int64)) if n else None)
                    rarest.append(s[order].astype(np.int64))
                ends = np.cumsum([0, *map(len, rarest)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(cores, pa.float32()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rarest)))],
                    names=[key, "n_shingles", "name", "core", "rarest"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_shingles long, name long, core float, rarest array<long>")


def _postings(summaries: DataFrame) -> DataFrame:
    """The rarest shingles of each distinct set. Copies have the same set, so only one of them stands for all."""
    return (summaries.where("n_shingles > 0").select("name", "core", F.col("n_shingles").alias("n"), "rarest").dropDuplicates(["name"])
            .select("name", "core", "n", F.posexplode("rarest").alias("at", "shingle")))


def _enough(percent: int, shared: Column, n: Column, m: Column) -> Column:
    """Whether two sets of n and m shingles with so many shared ones reach the threshold."""
    return (100 + percent) * shared >= percent * (n + m)


def _marked(readers: DataFrame) -> np.ndarray:
    """A bit for each cell, set for those of ``readers``. Tasks gather 64 cells in a number, so that few rows leave them."""
    words = (readers.groupBy(F.shiftright("cell", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cell & 63)")).alias("bits")).toArrow())
    bits = np.zeros(WANTED_CELLS // 64, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


def _verified(pairs: DataFrame, docs: DataFrame, summaries: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose sets reach the threshold. Sets are read from one document of each."""
    pairs = pairs.checkpoint()
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    readers = (summaries.select("name", key).join(names, "name").groupBy("name").agg(F.min(key).alias(key))
               .withColumn("cell", F.pmod(F.xxhash64(key), F.lit(WANTED_CELLS)).cast("int"))).checkpoint()
    wanted = docs.sparkSession.sparkContext.broadcast(_marked(readers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.unpackbits(wanted.value, bitorder="little").astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(cells[batch.column("cell").to_numpy()]))
            for part, data, offsets in blocks(batch, text):
                sets = list(_sets(data, offsets, words))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(key), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.int64)))], names=[key, "shingles"])

    kind = docs.schema[key].dataType.simpleString()
    cell = F.pmod(F.xxhash64(key), F.lit(WANTED_CELLS)).cast("int").alias("cell")
    sets = (docs.select(key, text, cell).mapInArrow(run, f"`{key}` {kind}, shingles array<long>")
            .join(readers.select("name", key), key).dropDuplicates(["name"]).select("name", "shingles"))
    side = lambda x: sets.select(F.col("name").alias(x), F.col("shingles").alias(f"of_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_enough(percent, F.size(F.array_intersect("of_a", "of_b")), F.size("of_a"), F.size("of_b"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``.

    Documents link when their shingle sets' intersection makes up at least
    ``percent`` of the union; the component is the smallest key reachable by
    links, the document's own included.
    """
    spark = docs.sparkSession
    at = new_work_dir(spark, "shingles")
    _summaries(docs, key, text, words, percent).write.parquet(at)
    summaries = spark.read.parquet(at)

    postings = _postings(summaries)
    # Of two documents, the smaller one needs fewer of its rarest shingles to meet the other.
    indexed = F.col("at") <= F.col("n") - F.ceil(2 * percent * F.col("n") / (100 + percent))
    # The leader of a column has the commonest shingles: an original has those of its copies, a copy also has its own edits.
    first = postings.where(indexed).groupBy("shingle").agg(F.max(F.struct("core", "name", "n", "at")).alias("first"))
    at = new_work_dir(spark, "postings")
    postings.withColumn("indexed", indexed).drop("core").join(first, "shingle").where("name <> first.name").write.parquet(at)
    shared = spark.read.parquet(at)

    def may_reach(x: str, y: str) -> Column:
        """Bounds on the overlap of documents x and y from their sizes and where their first common shingle stands."""
        rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.at"), F.col(f"{y}.n") - F.col(f"{y}.at"))
        sizes = 100 * F.least(f"{x}.n", f"{y}.n") >= percent * F.greatest(f"{x}.n", f"{y}.n")
        return sizes & _enough(percent, rest, F.col(f"{x}.n"), F.col(f"{y}.n"))

    pairs = (shared.select("first", F.struct("n", "name", "at").alias("own")).where(may_reach("first", "own"))
             .groupBy(F.col("own.name").alias("b"), F.col("first.name").alias("a")).count()
             .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")))
    links = _verified(pairs, docs, summaries, key, text, words, percent).checkpoint()
    groups = components(links)

    leaders = shared.select("shingle", "first.name", "first.n", "first.at", F.lit(True).alias("indexed")).distinct()
    apart = (shared.select("shingle", "name", "n", "at", "indexed").union(leaders).join(groups.withColumnRenamed("node", "name"), "name", "left")
             .withColumn("component", F.coalesce("component", "name")))
    mixed = apart.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    apart = apart.join(mixed, "shingle").select("shingle", "component", "indexed", F.struct("n", "name", "at").alias("own")).checkpoint()
    x = apart.where("indexed").select("shingle", F.col("component").alias("of_x"), F.col("own").alias("x"))
    y = apart.select("shingle", F.col("component").alias("of_y"), F.col("own").alias("y"))
    more = (x.join(y, "shingle").where((F.col("of_x") != F.col("of_y")) & (F.struct("x.n", "x.name") < F.struct("y.n", "y.name")) & may_reach("x", "y"))
            .select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct())
    groups = components(links.union(_verified(more, docs, summaries, key, text, words, percent)))

    named = (summaries.groupBy("name").agg(F.min(key).alias("least")).where("name is not null")
             .join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(least, "component").select("name", "component_id")
    return summaries.join(ids, "name", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
