"""Byte-level BPE encoding and decoding with a rank file, in two tiers.

Most pieces of a text are tokens themselves. A minimal perfect hash of the
vocabulary finds these for many pieces at once: every token has a slot of its
own and no slot is empty, so one comparison of bytes settles each piece. The
others are merged by rank, with a heap of the due merges over a linked list of
their bytes, which takes n log n steps for a piece of n bytes.

Null counts as empty text and gives no tokens. Whole texts are encoded, whatever
their length, and strings of special tokens are ordinary text. Decoding gives
the exact bytes. Which characters are letters or digits follows the installed
``regex`` package, so characters newer than its Unicode tables count as signs.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ohmflow.llm.text_blocks import blocks, mix

#: How the rank files' texts are cut into pieces: English contractions, then letters, digits or signs after at most one space, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces and their tokens that a worker process keeps before it starts afresh.
KEPT_PIECES, KEPT_TOKENS = 500_000, 4_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Gives each of a fixed set of byte strings its own number below their count.

    Strings fall into buckets. From the fullest bucket on, each bucket gets the
    first shift that moves all its strings to free slots; buckets of one string
    name their slot outright, so the last slots are filled without a search.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.longest = max(map(len, keys), default=0)
        self.powers = np.multiply.accumulate(np.full(self.longest + 1, _BASE))
        self.size, buckets = max(1, len(keys)), max(1, len(keys) // 4)
        self.shifts = np.zeros(buckets, np.int64)
        hashes = self._hashes(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("a key comes twice")
        of = (hashes % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.split(np.argsort(of, kind="stable"), np.cumsum(np.bincount(of, minlength=buckets))[:-1])
        free = np.ones(self.size, bool)
        for members in sorted(by_bucket, key=len, reverse=True):
            if len(members) < 2:
                break
            tries, found = np.arange(8), np.zeros(0, np.int64)
            while not len(found):
                slots = np.sort(self._slots(hashes[members][None, :], tries[:, None]), 1)
                found = np.flatnonzero(free[slots].all(1) & (np.diff(slots, axis=1) > 0).all(1))
                last, tries = tries, np.arange(tries[-1] + 1, 4 * tries[-1])
            self.shifts[of[members[0]]] = last[found[0]]
            free[slots[found[0]]] = False
        alone = np.array([m[0] for m in by_bucket if len(m) == 1], np.int64)
        self.shifts[of[alone]] = -1 - np.flatnonzero(free)[:len(alone)]

    def _hashes(self, keys: Sequence[bytes]) -> np.ndarray:
        lengths = np.fromiter(map(len, keys), np.int64, len(keys))
        ends = np.cumsum(lengths)
        data = np.frombuffer(b"".join(keys), np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[np.arange(len(data)) - np.repeat(ends - lengths, lengths)], out=sums[1:])
        return mix(sums[ends] - sums[ends - lengths])

    def _slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(hashes + shifts.astype(np.uint64) * _BASE) % np.uint64(self.size)).astype(np.int64)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """The number of each key; any number for a string that isn't one. None may be longer than ``longest``."""
        hashes = self._hashes(keys)
        shifts = self.shifts[(hashes % np.uint64(len(self.shifts))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._slots(hashes, shifts))


@dataclass
class Ranks:
    """A vocabulary whose token ids are also the order of its merges, made once and sent to the tasks."""

    pattern: str
    ids: dict[bytes, int]
    tokens: list[bytes | None]      # by id
    hash: PerfectHash
    at_slot: list[tuple[bytes, int]]


def load_ranks(path: str, pattern: str = PIECES) -> Ranks:
    """Read a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as f:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}
    tokens: list[bytes | None] = [None] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    keys = list(ids)
    perfect = PerfectHash(keys)
    at_slot = [(b"", -1)] * len(keys)
    for key, slot in zip(keys, perfect.slots(keys).tolist()):
        at_slot[slot] = key, ids[key]
    white = pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
    return Ranks(white, ids, tokens, perfect, at_slot)


def merge_bytes(piece: bytes, ids: dict[bytes, int]) -> list[int]:
    """Join neighbours of lowest rank, leftmost first, until no neighbours make a token.

    Every byte must be a token itself.
    """
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))    # of the part that starts at each byte; 0: joined to the one before
    due = [(rank, i, i + 2) for i in range(n - 1) if (rank := ids.get(piece[i:i + 2])) is not None]
    heapq.heapify(due)
    while due:
        _, start, end = heapq.heappop(due)
        middle = ends[start]
        if not middle or middle == n or ends[middle] != end:
            continue        # one of the two parts has changed since
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            if (rank := ids.get(piece[start:ends[end]])) is not None:
                heapq.heappush(due, (rank, start, ends[end]))
        if start and (rank := ids.get(piece[before[start]:end])) is not None:
            heapq.heappush(due, (rank, before[start], end))
    return [ids[piece[i:end]] for i, end in enumerate(ends) if end]


class Encoder:
    """Encodes texts with a table of the pieces seen so far."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.pieces = regex.compile(ranks.pattern)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens = pa.array([], pa.list_(pa.int32()))

    def encode_pieces(self, pieces: list[bytes]) -> list[Sequence[int]]:
        short = [i for i, piece in enumerate(pieces) if len(piece) <= self.ranks.hash.longest]
        out: list[Sequence[int]] = [()] * len(pieces)
        for i, slot in zip(short, self.ranks.hash.slots([pieces[i] for i in short]).tolist()):
            token, rank = self.ranks.at_slot[slot]
            if token == pieces[i]:
                out[i] = (rank,)
        return [found or merge_bytes(piece, self.ranks.ids) for piece, found in zip(pieces, out)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        found = [self.pieces.findall(text) for text in texts]
        if len(self.known) > KEPT_PIECES or len(self.tokens.values) > KEPT_TOKENS:
            self._forget()
        new = list(set(chain.from_iterable(found)).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.tokens = pa.concat_arrays([self.tokens, pa.array(self.encode_pieces([piece.encode() for piece in new]), pa.list_(pa.int32()))])
        ends = np.cumsum([0, *map(len, found)])
        lists = self.tokens.take(pa.array(np.fromiter(map(self.known.__getitem__, chain.from_iterable(found)), np.int64, ends[-1])))
        return pa.ListArray.from_arrays(lists.offsets.take(pa.array(ends)), lists.values)


#: The encoder of this worker process. A later job's vocabulary replaces it.
_current: list[Encoder] = []


def _encoder(ranks: Ranks) -> Encoder:
    if not _current or _current[0].ranks is not ranks:
        _current[:] = [Encoder(ranks)]
    return _current[0]


def _encoded(batches: Iterator[pa.RecordBatch], ranks: Ranks, text: str, keep: list[str], ids: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, _, _ in blocks(batch, text):
            tokens = _encoder(ranks).encode(pc.fill_null(part.column(text), "").to_pylist())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), tokens], names=[*keep, ids])


def _decoded(batches: Iterator[pa.RecordBatch], tokens: list[bytes | None], ids: str, keep: list[str], decoded: str) -> Iterator[pa.RecordBatch]:
    table = pa.array([*(t or b"" for t in tokens), b""], pa.binary())
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            lists = pc.if_else(part.column(ids).is_valid(), part.column(ids), pa.scalar([], part.column(ids).type)) if part.column(ids).null_count else part.column(ids)
            flat = lists.flatten()
            known = pc.fill_null(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), False)
            offsets = np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
            data = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), table.take(pc.if_else(known, flat, len(tokens)))), b"")
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), data], names=[*keep, decoded])


def _schema(df: DataFrame, keep: list[str], *added: StructField) -> StructType:
    return StructType([*(df.schema[c] for c in keep), *added])


def encode(docs: DataFrame, ranks: Ranks, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text as column ``ids``, in place of a column of that name; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    keep = [c for c in docs.columns if c != ids]
    return docs.mapInArrow(lambda batches: _encoded(batches, shared.value, text, keep, ids), _schema(docs, keep, StructField(ids, ArrayType(IntegerType()))))


def decode(encoded: DataFrame, ranks: Ranks, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that token ids stand for as column ``decoded``, in place of a column of that name.

    Ids that are null or unknown are left out; a null list gives no bytes.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks.tokens)
    keep = [c for c in encoded.columns if c != decoded]
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value, ids, keep, decoded), _schema(encoded, keep, StructField(decoded, BinaryType())))


def encode_and_decode(docs: DataFrame, ranks: Ranks, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace every text by its token ids and the bytes that they decode to.

    Gives what ``encode`` and then ``decode`` give, in one Python process for a task instead of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    keep = [c for c in docs.columns if c not in (text, ids, decoded)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, shared.value, text, keep, ids), shared.value.tokens, ids, [*keep, ids], decoded)

    return docs.mapInArrow(run, _schema(docs, keep, StructField(ids, ArrayType(IntegerType())), StructField(decoded, BinaryType())))
