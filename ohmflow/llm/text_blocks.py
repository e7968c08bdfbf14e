"""Arrow text columns as NumPy arrays, a bounded block of documents at a time.

Tasks read the bytes of many documents at once instead of looping over Python
strings. A block holds at most ``BLOCK_BYTES`` of text unless one document
alone is longer, so a task's memory depends on its longest document and not on
the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 500_000
#: How much text Spark hands to a task's Python at once, unless the session says otherwise. Spark's own
#: limit of 64 MB is held by both processes of every running task, beside what the buffers grow by.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

#: Bytes of words split at ASCII white space: space and \\t \\n \\v \\f \\r.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words split at anything but ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_LETTER_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LETTER_CODES[65:91] = _LETTER_CODES[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def bound_batches(df: DataFrame) -> None:
    """Have the session of ``df`` pass rows to Python in small batches."""
    conf = df.sparkSession.conf
    if BATCH_SETTING not in conf.getAll:
        conf.set(BATCH_SETTING, BATCH_SIZE)


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the UTF-8 bytes of its texts and where each text starts.

    The offsets have one entry more than the slice has rows; null counts as empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        powers = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        powers[0] = 1
        _powers[kind] = np.multiply.accumulate(powers)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, A-Z lower-cased, and where each text's words start.

    ``in_word`` says for each byte value whether it belongs to words. A word
    never spans two texts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER_CODES[data] * _power("up", len(data))[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * _power("down", len(data))[begin]), np.searchsorted(begin, offsets)


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each text; 0 for a text without any."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def with_columns(df: DataFrame, text: str, added: StructType,
                 score: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> DataFrame:
    """All columns of ``df`` and those that ``score`` computes from the bytes and offsets of a block.

    A column of ``df`` with the name of an added one is replaced.
    """
    bound_batches(df)
    keep = [c for c in df.columns if c not in added.names]
    schema = StructType([df.schema[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in blocks(batch, text):
                new = score(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(new[c]) for c in added.names], names=schema.names)

    return df.mapInArrow(run, schema)
