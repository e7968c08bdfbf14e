"""Spelling variants: words of a corpus that differ by a single letter.

Two words differ by one inserted, deleted or replaced letter exactly when their
common beginning and common end together reach the longer word's length minus
one. To bring such words together, positions are cut into three stretches, and
a word is filed under its letters outside each of them, once for its own length
and once as the shorter word of a pair. Rows filed alike are compared in blocks
of padded matrices of letters. A pair counts only in the stretch where its words
first differ, so it counts once. A large file is dealt to tiles of bounded size,
each comparing two of its parts; pairs of words that are not variants never
leave a task.

The most frequent variant of a word, if far more frequent, is its form. Texts
that are null or have no word add nothing. Letters count by code point, and only
A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from ohmflow.llm.text_blocks import blocks
from ohmflow.session import new_work_dir

#: A word is a maximal run of these characters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
STRETCHES = 3
#: Rows of a part of a large file, and about how many rows a task's group holds.
PART_ROWS, GROUP_ROWS = 2000, 20_000
#: Letters that are compared at once.
BLOCK_LETTERS = 8_000_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Large files up to this number (about 50 MB) are sent to all tasks; more are joined by a shuffle.
SENT_FILES = 2_000_000


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with at least ``min_length`` letters."""

    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for part, _, _ in blocks(batch, "text"):
                lower = (t.encode().lower().decode() for t in pc.drop_null(part.column("text")).to_pylist())   # of bytes: A-Z alone
                counts.update(w for w in chain.from_iterable(map(WORD.findall, lower)) if len(w) >= min_length)
                if len(counts) > COUNTED_WORDS:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    return (docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _filed(words: DataFrame) -> DataFrame:
    """Each word under its letters outside each stretch, for pairs whose ``longer`` word has its length or one letter more."""

    def place(more: int, stretch: int) -> Column:
        longer = F.length("word") + more
        begin, end = (F.floor(longer * i / STRETCHES).cast("int") for i in (stretch, stretch + 1))
        file = F.xxhash64(longer, F.lit(stretch), F.left(F.col("word"), begin), F.right(F.col("word"), longer - end))
        return F.struct(file.alias("file"), longer.alias("longer"), begin.alias("begin"), end.alias("end"))

    return words.select("word", "n", F.inline(F.array(*(place(more, i) for more in (0, 1) for i in range(STRETCHES)))))


def _pairs(tile: np.ndarray, part: np.ndarray, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with one ``tile``, which must be sorted; in a tile of two parts, pairs across them only."""
    last = np.searchsorted(tile, tile, "right")
    partners = last - np.arange(len(tile)) - 1
    ends = np.cumsum(partners)
    first = 0
    while first < len(tile):
        stop = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + at_once, "right")))
        n = partners[first:stop]
        a = np.repeat(np.arange(first, stop), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        across = (part[a] < 0) | (part[a] != part[b])
        yield a[across], b[across]
        first = stop


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters each pair of rows has in common before the first difference."""
    same = a == b
    return np.where(same.all(1), same.shape[1], same.argmin(1))


def variants_in(words: list[str], longer: int, begin: np.ndarray, end: np.ndarray, tile: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs that differ by one letter within their stretch; none of the words is longer than ``longer``."""
    forward = np.array(words, f"U{longer}").view(np.uint32).reshape(len(words), longer)
    backward = np.array([w[::-1] for w in words], f"U{longer}").view(np.uint32).reshape(len(words), longer)
    full = forward[:, -1] != 0
    found = [(np.zeros(0, np.int64),) * 2]
    for a, b in _pairs(tile, part, max(1, BLOCK_LETTERS // longer)):
        some = full[a] | full[b]
        a, b = a[some], b[some]
        before = _shared(forward[a], forward[b])
        near = (before < longer) & (before >= begin[a]) & (before < end[a])
        a, b, before = a[near], b[near], before[near]
        near = before + _shared(backward[a], backward[b]) >= longer - 1
        found.append((a[near], b[near]))
    return tuple(map(np.concatenate, zip(*found)))


def _compare(group: pa.Table) -> pa.Table:
    """For each word with variants in the group, how many it has and the most frequent of them."""
    group = group.sort_by([("longer", "ascending"), ("tile", "ascending")])
    words, n = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    longer, begin, end, tile, part = (group[c].to_numpy() for c in ("longer", "begin", "end", "tile", "part"))
    a, b = [], []
    for size in np.unique(longer):      # one matrix for each length, so that a very long word widens no other's row
        low, high = np.searchsorted(longer, [size, size + 1])
        x, y = variants_in(words[low:high].tolist(), int(size), begin[low:high], end[low:high], tile[low:high], part[low:high])
        a += [low + x, low + y]
        b += [low + y, low + x]
    a, b = np.concatenate(a), np.concatenate(b)
    _, name = np.unique(words, return_inverse=True)     # numbers in code-point order
    order = np.lexsort((name[b], -n[b], name[a]))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, name[a][1:] != name[a][:-1])[:len(a)])
    return pa.table({"word": pa.array(words[a[first]], pa.string()), "near": np.diff(first, append=len(a)),
                     "best_n": n[b[first]], "best": pa.array(words[b[first]], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words differ from it by one letter), and the most frequent of them as ``best`` with ``best_n``.

    ``words`` has each ``word`` once, with ``n``. Of equally frequent ones the first in code-point order is taken.
    """
    spark = words.sparkSession
    filed = _filed(words)
    at = new_work_dir(spark, "large_files")
    (filed.groupBy("file").agg(F.count("*").alias("rows")).where(F.col("rows") > PART_ROWS)
     .select("file", F.ceil(F.col("rows") / PART_ROWS).cast("int").alias("parts")).write.parquet(at))
    large = spark.read.parquet(at)
    large = F.broadcast(large) if large.count() <= SENT_FILES else large
    groups = max(1, 2 * STRETCHES * words.count() // GROUP_ROWS)
    own = F.when(F.col("parts").isNotNull(), F.pmod(F.xxhash64("word"), "parts").cast("int"))
    other = F.explode(F.coalesce(F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.lit(0))))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    tiles = (filed.join(large, "file", "left").withColumn("own", own).withColumn("other", other)
             .select("word", "n", "longer", "begin", "end", F.when(F.col("own").isNull(), F.col("file")).otherwise(F.xxhash64("file", low, high)).alias("tile"),
                     F.when(F.col("own").isNull() | (low == high), -1).otherwise(F.col("own")).alias("part")))
    found = tiles.groupBy(F.pmod("tile", F.lit(groups)).alias("group")).applyInArrow(_compare, "word string, near long, best_n long, best string")
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("top"))
            .select("word", "n_near", (-F.col("top.n")).alias("best_n"), "top.best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from form to form. Each round doubles the steps taken."""
    spark = forms.sparkSession
    roots, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        at = new_work_dir(spark, "spelling_roots")
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(at)
        moved = not spark.read.parquet(at).where("moved").isEmpty()
        roots = spark.read.parquet(at).select("word", "root")
    return roots


def group_variants(docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of ``docs`` with its variants: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``form`` is the word's most frequent variant if that occurs at least
    ``times`` as often, else null. ``root`` is the last word reached by going
    from form to form, the word itself without one.
    """
    spark = docs.sparkSession
    at = new_work_dir(spark, "words")
    word_counts(docs, text, min_length, min_count).write.parquet(at)
    words = spark.read.parquet(at)
    at = new_work_dir(spark, "word_forms")
    often = F.col("best_n") >= times * F.col("n")
    (words.join(near_words(words), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best")).alias("form"), F.when(often, F.col("best_n")).alias("form_n"))
     .write.parquet(at))
    out = spark.read.parquet(at)
    return out.join(_roots(out.where("form is not null")), "word", "left").select(*out.columns, F.coalesce("root", "word").alias("root"))
