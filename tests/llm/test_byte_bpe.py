"""Byte-level BPE against the tiktoken library."""

import os
import random

import pytest
import tiktoken

from ohmflow.llm import byte_bpe

DOCS = "doc_id long, text string, ids string, decoded string"  # names that the operators add themselves


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks.ids, special_tokens={})


def odd_texts():
    draw = random.Random(1)
    letters = "aaabcdethins '.,!<>|/w0123é́Σς  \x1c\x1eß日😀\n\t"
    return [None, "", "  ", " \n\n  a\x1cb\x85c", "I'LL we'll", "a" * 5000, "!" * 3000 + " x", "the cat " * 3000,
            *("".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(800))]


def test_ids_match_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(3)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["ids"] == library.encode_ordinary(r["text"] or "") and bytes(r["decoded"]) == (r["text"] or "").encode()
    at_once = byte_bpe.encode_and_decode(docs, ranks)
    assert at_once.columns == ["doc_id", "ids", "decoded"]
    assert sorted(map(tuple, at_once.collect())) == sorted((r["doc_id"], r["ids"], r["decoded"]) for r in rows)


def test_decoding_leaves_out_unknown_ids(spark, ranks):
    ids = spark.createDataFrame([(1, [64, None, -1, 10**6, 65]), (2, None), (3, [])], "doc_id long, ids array<int>")
    got = {r["doc_id"]: bytes(r["decoded"]) for r in byte_bpe.decode(ids, ranks).collect()}
    assert got == {1: ranks.tokens[64] + ranks.tokens[65], 2: b"", 3: b""}


def test_an_empty_table(spark, ranks):
    assert byte_bpe.encode_and_decode(spark.createDataFrame([], DOCS), ranks).count() == 0


def test_the_hash_is_perfect_and_minimal(ranks):
    assert sorted(ranks.hash.slots(list(ranks.ids)).tolist()) == list(range(len(ranks.ids)))
    for keys in ([], [b""], [b"a", b"b", b"ab"]):
        assert sorted(byte_bpe.PerfectHash(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_merging_takes_the_lowest_rank_first():
    ids = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"abc": 5, b"aa": 6}
    assert byte_bpe.merge_bytes(b"abcaaab", ids) == [5, 6, 4]    # bc, then the second ab, then abc and aa
