"""Byte-pair encoding and decoding with word-end tokens, by guess and check.

Each new word is first cut greedily into the longest tokens. A sequence of
tokens is what merging by rank gives exactly if merging gives each token back
from its own characters and leaves each adjacent pair apart, so these checks
run over all new words at once in NumPy arrays. Only words that fail are merged
step by step. Encoded words stay in a bounded table of the worker process.

Null counts as empty text and gives no tokens, as do blank texts. Whole texts
are encoded, whatever their length.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ohmflow.llm.text_blocks import blocks

#: Words that a worker process keeps encoded before it starts afresh.
KEPT_WORDS = 600_000
WORD_END = "</w>"
NEVER = np.int64(1) << 40
_MEMO = 1 << 20
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tables of a tokenizer file, made once and sent to the tasks."""

    pattern: str
    special: dict[str, int]
    strings: list[str]
    first: np.ndarray           # token of each byte; then of each byte at the end of a word
    pair_keys: np.ndarray       # sorted left * size + right of all merges
    pair_ranks: np.ndarray
    merged: np.ndarray          # by rank: the token that a merge makes
    rank: np.ndarray = field(default=None)          # of the merge that made a token; -1 for bytes
    left: np.ndarray = field(default=None)
    right: np.ndarray = field(default=None)
    sound: np.ndarray = field(default=None)         # whether merging a token's bytes gives the token
    edges: np.ndarray = field(default=None)         # of the prefix tree: node * 512 + byte
    nodes: np.ndarray = field(default=None)
    token_at: np.ndarray = field(default=None)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file: BPE over bytes with word ends, lower case, no decoder."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, letters = spec["model"], byte_letters()
    if model.get("end_of_word_suffix") != WORD_END or spec["decoder"] is not None:
        raise ValueError(f"{path} is not a vocabulary with word ends and without a decoder")
    ids = model["vocab"]
    size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
    strings = [""] * size
    for text, i in [*ids.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
        strings[i] = text
    parts = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in parts])
    order = np.argsort(keys, kind="stable")
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    v = Vocabulary(pattern.replace(r"\s", r"\p{White_Space}"), {t["content"]: t["id"] for t in spec["added_tokens"]}, strings,
                   np.array([ids[c + end] for end in ("", WORD_END) for c in letters]), keys[order], order,
                   np.array([ids[a + b] for a, b in parts]))

    byte_of = {c: b for b, c in enumerate(letters)}
    tree, token_at, spelled, own = {}, [-1], [], [i for text, i in ids.items() if text not in v.special]
    for i in own:
        body = strings[i].removesuffix(WORD_END) if len(strings[i]) > len(WORD_END) else strings[i]
        symbols = [byte_of[c] for c in body]
        symbols[-1] += 256 * (body != strings[i])
        spelled.append(symbols)
        node = 0
        for s in symbols:
            if (key := node * 512 + s) not in tree:
                tree[key] = len(token_at)
                token_at.append(-1)
            node = tree[key]
        token_at[node] = i
    v.edges = np.array(sorted(tree))
    v.nodes, v.token_at = np.array([tree[k] for k in v.edges.tolist()]), np.array(token_at)

    own = np.array(own)
    v.rank, v.left, v.right = (np.full(size, -1, np.int64) for _ in range(3))
    tokens, counts, last = merge(v, v.first[np.concatenate(spelled)], np.array([len(s) for s in spelled]))
    v.rank[own], v.left[own], v.right[own] = last
    v.sound = np.zeros(size, bool)
    single = counts == 1
    v.sound[own[single]] = tokens[(np.cumsum(counts) - 1)[single]] == own[single]
    return v


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def merge(v: Vocabulary, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge many words by rank: in each round, each word's lowest-ranked pair wherever it occurs.

    Gives all words' tokens one after another, how many each word has, and each
    word's last merge as rank, left and right token (-1: none).
    """
    last = np.full((3, len(counts)), -1, np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    done_owner, done = [], []

    def ranks(at: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(tokens) - 1)
        found = _find(v.pair_keys, v.pair_ranks, tokens[at] * len(v.strings) + tokens[after], NEVER)
        return np.where((owner[at] == owner[after]) & (after > at), found, NEVER)

    rank = ranks(np.arange(len(tokens))) if len(tokens) else np.zeros(0, np.int64)
    while len(tokens):
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(tokens))))
        ended = lowest == NEVER
        if ended.any():
            done_owner.append(owner[ended])
            done.append(tokens[ended])
            tokens, owner, rank, lowest = tokens[~ended], owner[~ended], rank[~ended], lowest[~ended]
            if not len(tokens):
                break
        at = np.flatnonzero(rank == lowest)
        begins = np.concatenate([[True], np.diff(at) != 1])  # of runs such as a a a, which merge from the left
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
        last[:, owner[at]] = rank[at], tokens[at], tokens[at + 1]
        tokens[at] = v.merged[rank[at]]
        keep = np.ones(len(tokens), bool)
        keep[at + 1] = False
        changed = np.zeros(len(tokens), bool)
        changed[at] = True
        tokens, owner, rank, changed = tokens[keep], owner[keep], rank[keep], changed[keep]
        changed[:-1] |= changed[1:]
        at = np.flatnonzero(changed)
        rank[at] = ranks(at)
    owner = np.concatenate([np.zeros(0, np.int64), *done_owner])
    return np.concatenate([np.zeros(0, np.int64), *done])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(counts)), last


def stay_apart(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether merging the characters of two tokens side by side gives just these tokens.

    The merges inside both are taken back, latest first. At each step no merge
    across the border may have been due before the one taken back.
    """
    ok = np.ones(len(left), bool)
    live, x, y = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
    due = np.full(len(left), 2 * NEVER)
    while len(live):
        across = 2 * _find(v.pair_keys, v.pair_ranks, x * len(v.strings) + y, NEVER)
        clash = across < due
        ok[live[clash]] = False
        go = ~clash & ((v.rank[x] >= 0) | (v.rank[y] >= 0))
        live, x, y = live[go], x[go], y[go]
        of_left = v.rank[x] > v.rank[y]
        due = np.where(of_left, 2 * v.rank[x], 2 * v.rank[y] + 1)
        x, y = np.where(of_left, v.right[x], x), np.where(of_left, y, v.left[y])
    return ok


class Encoder:
    """Encodes texts with a table of the words seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.words = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.memo, self.memo_ok = np.full(_MEMO, -1, np.int64), np.zeros(_MEMO, bool)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.begin, self.tokens = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.v.strings) + right
        slot = (keys ^ (keys >> 13)) % _MEMO
        known, ok = self.memo[slot] == keys, self.memo_ok[slot]
        new, at = np.unique(keys[~known], return_inverse=True)
        apart = stay_apart(self.v, new // len(self.v.strings), new % len(self.v.strings))
        ok[~known] = apart[at]
        slot = (new ^ (new >> 13)) % _MEMO
        self.memo[slot], self.memo_ok[slot] = new, apart
        return ok

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words one after another, and how many each word has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        v, data = self.v, np.frombuffer((" ".join(words) + " ").encode(), np.uint8).astype(np.int64)
        ends = np.flatnonzero(data == 0x20)
        begins = np.concatenate([[0], ends[:-1] + 1])
        data[ends - 1] += 256
        owners, found = [], []
        word, at = np.arange(len(words)), begins.copy()
        while len(word):  # one token of every unfinished word at a time
            live, node, place = np.arange(len(word)), np.zeros(len(word), np.int64), at.copy()
            token, after = np.zeros(len(word), np.int64), at.copy()
            while len(live):
                node = _find(v.edges, v.nodes, node * 512 + data[place], -1)
                go = node >= 0
                live, node, place = live[go], node[go], place[go] + 1
                if (whole := v.token_at[node] >= 0).any():
                    token[live[whole]], after[live[whole]] = v.token_at[node[whole]], place[whole]
                go = place < ends[word[live]]
                live, node, place = live[go], node[go], place[go]
            owners.append(word)
            found.append(token)
            go = after < ends[word]
            word, at = word[go], after[go]
        owner, token = np.concatenate(owners), np.concatenate(found)
        order = np.argsort(owner, kind="stable")
        owner, token = owner[order], token[order]
        good = np.ones(len(words), bool)
        good[owner[~v.sound[token]]] = False
        beside = np.flatnonzero(owner[1:] == owner[:-1])
        good[owner[beside[~self._apart(token[beside], token[beside + 1])]]] = False
        counts = np.bincount(owner, minlength=len(words))
        if good.all():
            return token.astype(np.int32), counts
        failed = np.flatnonzero(~good)
        lengths = (ends - begins)[failed]
        again, lengths, _ = merge(v, v.first[data[_ranges(begins[failed], lengths)]], lengths)
        keep = good[owner]
        owner = np.concatenate([owner[keep], np.repeat(failed, lengths)])
        token = np.concatenate([token[keep], again])
        return token[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(words))

    def _learn(self, chunks: list[str]) -> None:
        """Encode texts without white space and keep them."""
        words: dict[str, int] = {}
        pieces, lengths = [], []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                pieces.append(words.setdefault(chunk.lower(), len(words)))
                lengths.append(1)
                continue
            n = len(pieces)
            parts = self.special.split(chunk) if "<" in chunk and self.special else (chunk,)
            for part in parts:
                if part in self.v.special:
                    pieces.append(-1 - self.v.special[part])
                    continue
                if not part.isascii():
                    part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
                part = part.lower()
                for w in (part,) if part.isalpha() else self.words.findall(part):
                    pieces.append(words.setdefault(w, len(words)))
            lengths.append(len(pieces) - n)
        tokens, counts = self.encode_words(list(words))
        table = np.concatenate([tokens, np.arange(len(self.v.strings), dtype=np.int32)])  # then special tokens by id
        begin = np.concatenate([np.cumsum(counts) - counts, len(tokens) + np.arange(len(self.v.strings))])
        counts = np.concatenate([counts, np.ones(len(self.v.strings), np.int64)])
        piece = np.array(pieces, np.int64)
        piece = np.where(piece < 0, len(words) - 1 - piece, piece)
        flat = table[_ranges(begin[piece], counts[piece])]
        sizes = np.concatenate([[0], np.cumsum(counts[piece])])[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)]
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.begin = np.concatenate([self.begin, self.begin[-1] + sizes[1:]])
        self.tokens = np.concatenate([self.tokens, flat])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts one after another, and where each text's start."""
        chunks, ends = [], [0]
        for text in texts:
            chunks += text.split() if not _SEPARATORS.search(text) else regex.findall(r"\P{White_Space}+", text)
            ends.append(len(chunks))
        if len(self.known) > KEPT_WORDS:
            self._forget()
        self._learn(list(set(chunks) - self.known.keys()))
        at = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        counts = self.begin[at + 1] - self.begin[at]
        return self.tokens[_ranges(self.begin[at], counts)], np.concatenate([[0], np.cumsum(counts)])[ends]


def _ranges(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for counts[0] places, then the same for the next."""
    total = np.cumsum(counts)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + counts, counts)


#: The encoder of this worker process. A later job's vocabulary replaces it, so a long session keeps one table of words.
_current: list[Encoder] = []


def _encoder(vocabulary: Vocabulary) -> Encoder:
    if not _current or _current[0].v is not vocabulary:
        _current[:] = []
        _current.append(Encoder(vocabulary))
    return _current[0]


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str, keep: list[str], ids: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary)
    for batch in batches:
        for part, _, _ in blocks(batch, text):
            tokens, offsets = encoder.encode(pc.fill_null(part.column(text), "").to_pylist())
            column = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), column], names=[*keep, ids])


def _decoded(batches: Iterator[pa.RecordBatch], strings: list[str], ids: str, keep: list[str], decoded: str) -> Iterator[pa.RecordBatch]:
    table = pa.array([s or None for s in strings])
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            lists = part.column(ids)
            known = pc.and_(pc.greater_equal(lists.flatten(), 0), pc.less(lists.flatten(), len(table)))
            tokens = table.take(pc.if_else(known, lists.flatten(), None))
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            if tokens.null_count:
                valid = tokens.is_valid().to_numpy(zero_copy_only=False)
                kept = np.concatenate([[0], np.cumsum(valid)])
                offsets, tokens = kept[np.concatenate([[0], np.cumsum(lengths)])], tokens.drop_null()
            else:
                offsets = np.concatenate([[0], np.cumsum(lengths)])
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), tokens), " ")
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), text], names=[*keep, decoded])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text as column ``ids``; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keep = [c for c in docs.columns if c != ids]
    schema = StructType([docs.schema[c] for c in keep] + [StructField(ids, ArrayType(IntegerType()))])
    return docs.mapInArrow(lambda batches: _encoded(batches, shared.value, text, keep, ids), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the tokens' strings joined by one space as column ``decoded``.

    This is how a vocabulary without a decoder step reads. Ids that are null or
    unknown are left out; a null list gives an empty text.
    """
    strings = encoded.sparkSession.sparkContext.broadcast(vocabulary.strings)
    keep = [c for c in encoded.columns if c != decoded]
    schema = StructType([encoded.schema[c] for c in keep] + [StructField(decoded, StringType())])
    return encoded.mapInArrow(lambda batches: _decoded(batches, strings.value, ids, keep, decoded), schema)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace every text by its token ids and the text that these decode to.

    Gives what ``encode`` and then ``decode`` give, in one Python process for a task instead of two.
    Columns of ``docs`` with the names of added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    keep = [c for c in docs.columns if c not in (text, ids, decoded)]
    schema = StructType([docs.schema[c] for c in keep] + [StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(_encoded(batches, shared.value, text, keep, ids), shared.value.strings, ids, [*keep, ids], decoded)

    return docs.mapInArrow(run, schema)
