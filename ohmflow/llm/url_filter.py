"""URL verdicts from host and path rules, and from character models where no rule fits.

Two variable-order Markov models are learned from accepted and from rejected
URLs. Every order backs off to the next shorter one in proportion to how little
its context was seen. A URL's log-likelihood difference, divided by its length,
is calibrated on URLs that were not counted.

Every string of up to six bytes has its own count, over all labelled URLs. The
counts are a stored table that is joined with the distinct strings of the URLs
to score. A null URL counts as empty and gets the verdict of the calibration's
constant.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ohmflow.llm.term_sums import terms_of, with_sums
from ohmflow.llm.text_blocks import blocks
from ohmflow.session import new_work_dir

ORDERS = 6
CLASSES = ("rejected", "accepted")
#: Observations of a context that weigh as much as all shorter contexts.
BACKOFF = 4.0


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path; empty where there is none."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "(?s)://([^/?#]*)([^?#]*)", n), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), letters, letters.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and the start of the path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The string of up to ``ORDERS`` bytes that ends at each byte, the number of its text, and the length of every text.

    A string is its bytes, the last one lowest, below its length from bit 48 on.
    """
    lengths = np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    strings = np.minimum(place + 1, ORDERS) << 48
    for back in range(min(ORDERS, len(data))):
        strings[back:] |= np.where(place[back:] >= back, data[:len(data) - back].astype(np.int64) << 8 * back, 0)
    return strings, np.repeat(np.arange(len(lengths)), lengths), lengths


def _keys(string: str) -> list[tuple[Column, Column]]:
    """For each order, the keys of a string's last byte with its context and of the context alone; null beyond its length."""
    keys = []
    for order in range(ORDERS):
        end = F.col(string).bitwiseAND((1 << 8 * (order + 1)) - 1)
        reaches = F.shiftright(string, 48) > order
        keys.append((F.when(reaches, end.bitwiseOR(order + 1 << 48)), F.when(reaches, F.shiftright(end, 8).bitwiseOR(1 << 52 | order << 48))))
    return keys


def _counts(urls: DataFrame) -> DataFrame:
    """The stored table of ``key`` and its counts in rejected and accepted URLs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, "url"):
                strings, texts, _ = _strings(data, offsets)
                accepted = part.column("accepted").to_numpy(zero_copy_only=False).astype(np.int64)[texts]
                keys, n = np.unique(strings << 1 | accepted, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array(n * (1 - (keys & 1))), pa.array(n * (keys & 1))], names=["term", *CLASSES])

    sums = [F.sum(c).alias(c) for c in CLASSES]
    strings = urls.select("url", "accepted").mapInArrow(count, "term long, rejected long, accepted long").groupBy("term").agg(*sums)
    at = new_work_dir(urls.sparkSession, "url_strings")
    (strings.select(F.explode(F.array(*(key for pair in _keys("term") for key in pair))).alias("key"), *CLASSES)
     .where("key is not null").groupBy("key").agg(*sums).write.parquet(at))
    return urls.sparkSession.read.parquet(at)


def _weights(strings: DataFrame, counts: DataFrame) -> DataFrame:
    """``term`` and ``weight``: how much likelier the last byte of each string is in accepted URLs, as a logarithm."""
    asked = strings.select("term", F.posexplode(F.array(*(key for pair in _keys("term") for key in pair))).alias("at", "key")).where("key is not null")
    # Every string asks for its last bytes. There are few of these, so they are sent to all tasks instead of meeting in one.
    short = F.shiftright("key", 48).bitwiseAND(15) <= 2
    found = asked.where(short).join(F.broadcast(counts.where(short)), "key").unionByName(asked.where(~short).join(counts.where(~short), "key"))
    n = lambda at, c: F.coalesce(F.sum(F.when(F.col("at") == at, F.col(c))), F.lit(0)).alias(f"{c}_{at}")
    wide = found.groupBy("term").agg(*(n(at, c) for at in range(2 * ORDERS) for c in CLASSES))
    for c in CLASSES:
        wide = wide.withColumn(c, F.lit(1 / 256))
        for order in range(ORDERS):
            seen, total = F.col(f"{c}_{2 * order}"), F.col(f"{c}_{2 * order + 1}")
            wide = wide.withColumn(c, (seen + BACKOFF * F.col(c)) / (total + BACKOFF))
    return wide.select("term", F.log(F.col("accepted") / F.col("rejected")).alias("weight"))


def _ratios(urls: DataFrame, counts: DataFrame, url: str, name: str) -> DataFrame:
    """Add each URL's mean log-likelihood ratio of accepted to rejected."""
    terms = terms_of(urls, url, _strings)
    weights = _weights(terms.select("term").distinct(), counts)
    mean = F.sum(F.col("n") * F.coalesce("weight", F.lit(0.0))) / F.sum("n")
    return with_sums(urls, url, terms.join(weights, "term", "left").groupBy("text_key").agg(mean.alias(name)))


def accept(urls: DataFrame, accepted: Column, url: str = "url", name: str = "accept", calibration_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """Add the probability that a URL is acceptable, learned from the rows where ``accepted`` is not null.

    Four fifths of them are counted; the calibration is fitted on at most about
    ``calibration_rows`` of the others.
    """
    known = urls.select(F.coalesce(url, F.lit("")).alias("url"), accepted.alias("accepted")).where("accepted is not null")
    draw = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000))
    counts = _counts(known.where(draw >= 200_000))
    share = min(1.0, calibration_rows / max(1, 0.2 * known.count()))
    held = _ratios(known.where(draw < int(200_000 * share)), counts, "url", "ratio").select("ratio", F.col("accepted").cast("double")).toPandas()
    x, y, slope, constant = held["ratio"].to_numpy(), held["accepted"].to_numpy(), 1.0, 0.0
    if 0 < y.sum() < len(y):
        w, design = np.zeros(2), np.column_stack([x, np.ones(len(x))])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), design.T @ (y - p) - 1e-2 * w)
            w += step * min(1, 10 / max(np.abs(step).max(), 1e-9))
        slope, constant = w.tolist()
    return _ratios(urls.drop(name), counts, url, name).withColumn(name, 1 / (1 + F.exp(-(slope * F.col(name) + constant))))


def judge(pages: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block): the longest fitting rule's, else the models'."""
    host, path = host_and_path(url)
    ruled = pages.withColumns({"host": host, "path": path}).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    says = F.create_map([F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    scored = accept(ruled, says == "allow", url, "accept")
    return scored.withColumn("verdict", F.coalesce(says, F.when(F.col("accept") >= 0.5, "allow").otherwise("block")))
