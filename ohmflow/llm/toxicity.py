"""Toxicity scores from two Kneser-Ney word models.

One bigram model is learned from toxic and one from ordinary documents. Counts
of word pairs are discounted by one; what is missing comes from single words,
which count by the number of different words before them, so that copies of a
text add nothing. Both levels back off to counts that the classes share, so an
expression that was seen a few times says little. The shared part of the two
likelihoods cancels out, so only how much likelier an expression is in either
class is computed. A document's score compares its log-likelihoods, divided by
its length, and weighs its most toxic single word beside them, since an insult
among hundreds of ordinary words hardly moves the mean. The score is calibrated
to a probability on documents that were not counted.

Words and pairs are known by 64-bit hashes. Their weights are a stored table
with a row for each, so what is learned grows with the text. Tasks hold the most
frequent of them and meet the others by a join. Texts that are null or hold no
word get the score of a text without any known word. Rows with a null label are not
learned from; without both labels every score is that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ohmflow.llm.term_sums import free_name, terms_of, text_key
from ohmflow.llm.text_blocks import ALPHANUMERIC, blocks, bound_batches, with_columns, word_hashes
from ohmflow.session import new_work_dir

#: Shared observations that stand beside a class's own counts of an expression.
BACKOFF = 4.0
#: Terms that every task holds (about 50 MB), the most frequent ones. The others are looked up by a join.
HELD_TERMS = 4_000_000
#: Size of the filter that keeps unknown terms out of that join, as a power of two, and the bits of a term that it uses.
FILTER_BITS, FILTER_SHIFTS = 27, (37, 8)
#: Documents that are this likely to be toxic count as toxic.
TOXIC = 0.3
CLASSES = ("ordinary", "toxic")
FEATURES = ("ratio", "peak", "words")


@dataclass(frozen=True)
class ToxicityModel:
    weights: DataFrame    # term, weight: log-likelihood ratio of a word, and what a word pair adds to that of its second word; seen: how often
    held: Broadcast       # what every task holds of the weights (see _held)
    whole: bool           # whether that is all of them, so that none has to be joined
    calibration: tuple[float, ...]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, those of the words before them (0 at a text's start), and where each text's words start."""
    words, starts = word_hashes(data, offsets, ALPHANUMERIC)
    words = words.view(np.int64)
    before = np.roll(words, 1)
    before[starts[:-1][np.diff(starts) > 0]] = 0
    return words, before, starts


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of words are odd, those of word pairs even."""
    words, before, starts = _words(data, offsets)
    lengths = np.diff(starts)
    texts, follows = np.repeat(np.arange(len(lengths)), lengths), before != 0
    turned = (before << 1) | (before < 0)
    return np.concatenate([words | 1, ((turned ^ words) & ~1)[follows]]), np.concatenate([texts, texts[follows]]), lengths


WORD_TERM = "word | 1L"
PAIR_TERM = "((shiftleft(before, 1) | shiftrightunsigned(before, 63)) ^ word) & ~1L"


def count_pairs(labelled: DataFrame) -> DataFrame:
    """How often each word pair occurs in ordinary and toxic text.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A text's first word pairs
    with the context 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "text"):
                words, before, starts = _words(data, offsets)
                toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), np.diff(starts)).astype(np.int64)
                order = np.lexsort((toxic, before, words))
                rows = np.stack([before, words, toxic])[:, order]
                first = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[:len(words)])
                n, (before, words, toxic) = np.diff(first, append=len(order)), rows[:, first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(before), pa.array(words), pa.array((n * (1 - toxic)).astype(np.int32)), pa.array((n * toxic).astype(np.int32))],
                    names=["before", "word", *CLASSES])

    bound_batches(labelled)
    return (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(count, "before long, word long, ordinary int, toxic int")
            .groupBy("before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def _likelier(own: list[Column], share: list[Column], below: list[Column]) -> list[Column]:
    """How much likelier expressions are in each class than in all text.

    ``own`` has their counts and ``share`` the part of all text that each class
    makes up; ``below`` is the same figure one level down, for the backoff. An
    expression without counts has the figure one level down.
    """
    return [(o + BACKOFF * b) / (s * (own[0] + own[1]) / (share[0] + share[1]) + BACKOFF) for o, s, b in zip(own, share, below)]


def _weights(pairs: DataFrame) -> DataFrame:
    """The stored table of ``term`` and ``weight``."""
    spark = pairs.sparkSession

    def row(before: Column, word: Column, count) -> Column:
        return F.struct(before.alias("before"), word.alias("word"), *(count(F.col(c)).alias(c) for c in CLASSES))

    none, one = F.lit(None).cast("long"), F.lit(1).cast("long")
    before, word = F.col("before"), F.col("word")
    # Rows without a context count the different words before a word, those without a word count contexts.
    repeated = (before != 0) & ((F.col("ordinary") > 1) | (F.col("toxic") > 1))
    at = new_work_dir(spark, "expressions")
    (pairs.select(F.explode(F.array(row(none, word, lambda n: F.least(n, one)), F.when(before != 0, row(before, none, lambda n: n)),
                                    F.when(repeated, row(before, word, lambda n: F.greatest(n - 1, F.lit(0)))))).alias("x"))
     .where("x is not null").select("x.*").groupBy("before", "word").agg(*(F.sum(c).cast("double").alias(c) for c in CLASSES)).write.parquet(at))
    counts = spark.read.parquet(at)
    words = counts.where("before is null").drop("before")
    total = [(x or 0) + 1 for x in words.agg(*(F.sum(c) for c in CLASSES)).first()]
    overall = [F.lit(x / sum(total)) for x in total]
    alone = _likelier([F.col(c) for c in CLASSES], overall, [F.lit(1.0)] * 2)
    seen = F.col("ordinary") + F.col("toxic")
    words = words.select("word", seen.alias("seen"), *(x.alias(f"{c}_alone") for c, x in zip(CLASSES, alone)))
    contexts = counts.where("word is null").select("before", *(F.col(c).alias(f"{c}_context") for c in CLASSES))
    ratio = F.log(F.col("toxic_alone") / F.col("ordinary_alone"))
    both = _likelier([F.col(c) for c in CLASSES], [F.col(f"{c}_context") + BACKOFF * s for c, s in zip(CLASSES, overall)], [F.col(f"{c}_alone") for c in CLASSES])
    known = counts.where("before is not null and word is not null").join(contexts, "before").join(words.drop("seen"), "word")
    at = new_work_dir(spark, "toxicity_weights")
    (words.select(F.expr(WORD_TERM).alias("term"), ratio.alias("weight"), "seen")
     .union(known.select(F.expr(PAIR_TERM), F.log(both[1] / both[0]) - ratio, seen)).write.parquet(at))
    return spark.read.parquet(at)


def _held(weights: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """What every task holds of a table of weights: its most frequent terms, sorted, and their weights.

    Up to ``HELD_TERMS`` fit. The third part is a Bloom filter of the others,
    which are looked up by a join; None if there are none.
    """
    most = 1000
    seen = F.least("seen", F.lit(float(most))).cast("int")
    counts = {r["seen"]: r["count"] for r in weights.groupBy(seen.alias("seen")).count().collect()}
    least, total = most + 1, 0
    while least > 0 and total + counts.get(least - 1, 0) <= HELD_TERMS:
        least -= 1
        total += counts.get(least, 0)
    held = weights.where(seen >= least).select("term", F.col("weight").cast("float").alias("weight")).toArrow().sort_by("term")
    if total == sum(counts.values()):
        return held["term"].to_numpy(), held["weight"].to_numpy(), None
    places = F.array(*(F.shiftrightunsigned("term", shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in FILTER_SHIFTS))
    words = (weights.where(seen < least).select(F.explode(places).alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return held["term"].to_numpy(), held["weight"].to_numpy(), bits


def _ratios(docs: DataFrame, model: ToxicityModel, text: str, names: list[str]) -> DataFrame:
    """Add each text's mean log-likelihood ratio of toxic to ordinary, the largest of a single word, and its number of words.

    The largest is taken over single words and not over pairs, because copies
    of one text can repeat a pair but add nothing to the count of a word. The
    columns are called ``names``.
    """
    shared = model.held

    def look_up(data: np.ndarray, offsets: np.ndarray):
        """Terms of a block, their texts, weights, whether a join must find the weight, and the texts' lengths."""
        terms, texts, lengths = _terms(data, offsets)
        held, weights, bits = shared.value
        distinct, at = np.unique(terms, return_inverse=True)
        place = np.minimum(np.searchsorted(held, distinct), max(len(held) - 1, 0))
        known = held[place] == distinct if len(held) else np.zeros(len(distinct), bool)
        weight, apart = np.zeros(len(distinct)), np.zeros(len(distinct), bool)
        weight[known] = weights[place[known]]
        if bits is not None:
            spots = [(distinct.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << FILTER_BITS) - 1) for shift in FILTER_SHIFTS]
            apart = ~known & np.logical_and.reduce([(bits[spot >> 6] >> (spot & 63)) & 1 == 1 for spot in spots])
        return terms, texts, weight[at], apart[at], lengths

    def score(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        terms, texts, weight, apart, lengths = look_up(data, offsets)
        peak = np.full(len(lengths), -np.inf)
        word = (terms & 1 == 1) & ~apart
        np.maximum.at(peak, texts[word], weight[word])
        total = np.bincount(texts, weight, len(lengths))
        return dict(zip(names, (total / np.maximum(lengths, 1), peak, lengths.astype(float))))

    def missing(data: np.ndarray, offsets: np.ndarray):
        terms, texts, _, apart, lengths = look_up(data, offsets)
        return terms[apart], texts[apart], lengths

    scored = with_columns(docs, text, StructType([StructField(n, DoubleType()) for n in names]), score)
    if not model.whole:
        key = free_name("text_key", scored)
        weight, is_word = F.coalesce("weight", F.lit(0.0)), F.expr("term & 1L") == 1
        # Equal texts share a key, so each of their terms comes once for every copy; the mean takes that out.
        rest = (terms_of(docs, text, missing).groupBy("text_key", "term").agg(F.avg("n").alias("n"), F.max("length").alias("length"))
                .join(model.weights, "term", "left").groupBy("text_key")
                .agg(F.sum(F.col("n") * weight / F.col("length")).alias("_ratio"), F.max(F.when(is_word, weight)).alias("_peak"))
                .select(F.col("text_key").alias(key), F.struct("_ratio", "_peak").alias(f"{key}_rest")))
        found = F.col(f"{key}_rest")
        scored = (scored.withColumn(key, text_key(text)).join(rest, key, "left")
                  .withColumn(names[0], F.col(names[0]) + F.coalesce(found["_ratio"], F.lit(0.0)))
                  .withColumn(names[1], F.greatest(names[1], found["_peak"])).drop(key, f"{key}_rest"))
    return scored.withColumn(names[1], F.when(F.col(names[1]) > float("-inf"), F.col(names[1])).otherwise(0.0))


def _features(ratio, peak, words, log1p, sqrt) -> list:
    """What the calibration weighs: the length-normalised ratio of the text and of its most toxic word, and the certainty that length gives."""
    return [ratio, ratio * sqrt(words), log1p(words), peak, peak * log1p(words)]


def fit(labelled: DataFrame, text: str = "text", toxic: str = "toxic", calibration_rows: int = 20_000, seed: int = 11) -> ToxicityModel:
    """Learn from rows with a text and a label of 0 or 1.

    Word pairs are counted over four fifths of all of them, and the calibration
    is fitted on at most about ``calibration_rows`` of the others.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).alias("toxic")).where("text is not null and toxic in (0, 1)")
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
    weights = _weights(count_pairs(rows.where(draw >= 200_000)))
    known = labelled.where(F.col(toxic).isin(0, 1)).count()
    share = min(1.0, calibration_rows / max(1, 0.2 * known))
    held = _held(weights)
    # Sent once, for the calibration and all predictions.
    model = ToxicityModel(weights, labelled.sparkSession.sparkContext.broadcast(held), held[2] is None, ())
    del held
    apart = _ratios(rows.where(draw < int(200_000 * share)), model, "text", list(FEATURES)).select(*FEATURES, "toxic").toPandas()
    y = apart["toxic"].to_numpy(float)
    columns = _features(*(apart[c].to_numpy() for c in FEATURES), np.log1p, np.sqrt)
    x = np.column_stack([*columns, np.ones(len(apart))])
    w = np.zeros(x.shape[1])
    if 0 < y.sum() < len(y):
        w[-1] = np.log(y.mean() / (1 - y.mean()))
        for _ in range(50):  # Newton steps of a lightly penalised logistic regression
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            h = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
            step = np.linalg.solve(h, x.T @ (y - p) - 1e-3 * w)
            w += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    else:
        w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    return replace(model, calibration=tuple(w.tolist()))


def predict(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic as column ``name``; other columns stay."""
    names = [free_name(f"toxicity_{feature}", docs) for feature in FEATURES]
    scored = _ratios(docs, model, text, names)
    terms = _features(*map(F.col, names), F.log1p, F.sqrt)
    z = sum((t * w for t, w in zip(terms, model.calibration)), F.lit(model.calibration[-1]))
    return scored.withColumn(name, 1 / (1 + F.exp(-z))).select(*[c for c in docs.columns if c != name], name)
