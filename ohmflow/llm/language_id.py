"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams (1 to 3 characters,
letters lower-cased, anything else a space). Document frequencies are counted
over all learnable documents. The weights are fitted with the
follow-the-regularised-leader rule under an elastic-net penalty, on at most
about ``per_language`` documents of each language, and a temperature fitted on
a fifth of those calibrates the probabilities.

Texts that are null or hold no letter get ``und`` with score 0. Repeated rows
are scored like any other. Without a learnable document every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ohmflow.llm.text_blocks import blocks, sums_by_text, with_columns

UNDETERMINED = "und"
CELLS = 1 << 16
PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

_FOLDED = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0x20 for c in range(0x3000)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # (CELLS, languages), document-frequency weight included
    bias: np.ndarray
    temperature: float


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of a block and where each text's start."""
    starts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=starts[1:])
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    folded = _FOLDED[np.minimum(points, len(_FOLDED) - 1)]
    if len(rare := np.flatnonzero(points >= len(_FOLDED))):
        values, at = np.unique(points[rare], return_inverse=True)
        folded[rare] = np.array([c if chr(c).isalpha() else 0x20 for c in values.tolist()], np.uint32)[at]
    return folded, starts[offsets]


def _cells(points: np.ndarray) -> list[np.ndarray]:
    """Cells of the 1-, 2- and 3-character n-grams that start at each position."""
    out, code = [], np.zeros(len(points), np.uint32)
    for n in range(1, 4):
        code = (code[:len(points) - n + 1] if n > 1 else code) * np.uint32(0x01000193)
        code = (code ^ points[n - 1:]) * np.uint32(0x9E3779B1)
        out.append((code >> np.uint32(16)).astype(np.int32))
    return out


def _text_cells(points: np.ndarray) -> np.ndarray:
    return np.concatenate(_cells(points)) if len(points) > 2 else np.concatenate(_cells(np.pad(points, (0, 3), constant_values=0x20)))


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many documents each n-gram cell occurs. Each task sends one row a cell at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(CELLS, np.int64), np.zeros(CELLS, bool)
        for batch in batches:
            for _, data, offsets in blocks(batch, text):
                points, starts = _letters(data, offsets)
                for a, b in zip(starts[:-1], starts[1:]):
                    if b > a:
                        seen[:] = False
                        seen[_text_cells(points[a:b])] = True
                        total += seen
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "n"])

    counts = docs.select(text).mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(CELLS)
    out[counts["cell"]] = counts["n"]
    return out


def _examples(docs: DataFrame, text: str, lang: str):
    """Sparse n-gram counts and languages of sampled documents, for the driver to fit on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, text):
                points, starts = _letters(data, offsets)
                cells, counts = [], []
                for a, b in zip(starts[:-1], starts[1:]):
                    c, n = np.unique(_text_cells(points[a:b]), return_counts=True)
                    cells.append(c.astype(np.int32))
                    counts.append((n / n.sum()).astype(np.float32))
                yield pa.RecordBatch.from_arrays([part.column(lang), pa.array(cells, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))], names=["lang", "cells", "shares"])

    return docs.select(lang, text).mapInArrow(count, "lang string, cells array<int>, shares array<float>").toPandas()


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500, epochs: int = 4,
        alpha: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> LanguageModel:
    """Learn from the documents whose language is known.

    ``per_language`` bounds how many documents of a language the weights are
    fitted on; document frequencies use all of them.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text rlike '\\\\p{L}'")
    by_language = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = tuple(sorted(by_language))
    if not languages:
        return LanguageModel((), np.zeros((CELLS, 0), np.float32), np.zeros(0), 1.0)
    frequencies = document_frequencies(docs)
    idf = np.log((1 + sum(by_language.values())) / (1 + frequencies)) + 1
    share = F.create_map([F.lit(x) for k, n in by_language.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    examples = _examples(docs.where(drawn), "text", "lang").sample(frac=1, random_state=seed)
    if not len(examples):
        examples = _examples(docs.limit(per_language), "text", "lang")
    known = np.array([languages.index(x) for x in examples["lang"]])
    features = [(np.asarray(c), 30 * np.asarray(s) * idf[np.asarray(c)]) for c, s in zip(examples["cells"], examples["shares"])]
    held = max(1, len(features) // 5) if len(features) >= 10 else 0

    z, n = np.zeros((CELLS + 1, len(languages))), np.zeros((CELLS + 1, len(languages)))

    def weights(at) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) <= l1, 0, -(zi - np.sign(zi) * l1) / ((1 + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(np.arange(held, len(features))):
            at, x = np.append(features[i][0], CELLS), np.append(features[i][1], 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[known[i]] -= 1
            g = x[:, None] * error
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    w = weights(np.arange(CELLS + 1))
    logits = np.array([x @ w[c] + w[CELLS] for c, x in features[:held]]).reshape(held, len(languages))
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(held), known[:held]] + 1e-12).sum() for t in grid]
    return LanguageModel(languages, (30 * w[:CELLS] * idf[:, None]).astype(np.float32), w[CELLS], float(grid[int(np.argmin(loss))]) if held else 1.0)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        points, starts = _letters(data, offsets)
        lengths = np.diff(starts)
        letters = sums_by_text(points != 0x20, starts) > 0
        if not model.languages:
            return {"lang_pred": np.full(len(lengths), UNDETERMINED, object), "score": np.zeros(len(lengths))}
        padded = np.pad(points, (0, 3), constant_values=0x20)
        z = np.zeros((len(lengths), len(model.languages)))
        cells = [c[:len(points)] for c in _cells(padded)]
        inside = np.ones((3, len(points)), bool)  # n-grams that end in their own text
        for n in (1, 2):
            for back in range(1, n + 1):
                inside[n, np.maximum(starts[1:] - back, 0)[lengths >= back]] = False
        for k in range(len(model.languages)):
            column = np.ascontiguousarray(model.weights[:, k])
            z[:, k] = sums_by_text(sum(column[c] * i for c, i in zip(cells, inside)), starts)
        grams = np.maximum(lengths, 1) + np.maximum(lengths - 1, 0) + np.maximum(lengths - 2, 0)
        p = _softmax((z / grams[:, None] + model.bias) / model.temperature)
        best = p.argmax(1)
        return {"lang_pred": names[np.where(letters, best, len(model.languages))], "score": np.where(letters, p.max(1), 0.0)}

    return with_columns(docs, text, PREDICTION, score)
