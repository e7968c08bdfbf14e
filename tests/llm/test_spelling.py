"""Spelling variants of made-up words, against all pairs."""

import random
from collections import Counter

from ohmflow.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times):
    near = {w: sorted((v for v in counts if one_apart(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] for w, vs in near.items() if vs and counts[vs[0]] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def made_up_words(seed=5):
    """Words with all kinds of single slips, in chains of falling counts."""
    draw, letters, words = random.Random(seed), "abcéÿ", []
    for _ in range(40):
        word, n = "".join(draw.choices(letters, k=draw.choice([3, 4, 7, 8, 12]))), draw.choice([2, 30, 300])
        while n:
            words += [word] * n
            at, n = draw.randrange(len(word)), n // 10
            word = word[:at] + draw.choice(["", draw.choice(letters), draw.choice(letters) + word[at]]) + word[at + 1:]
    draw.shuffle(words)
    return words


def test_variants_match_all_pairs(spark, monkeypatch):
    words = made_up_words()
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 !", "É" * 3000 + " " + "É" * 3000 + "é"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = {w: n for w, n in (Counter(words) + Counter(["É" * 3000, "É" * 3000 + "é"])).items() if len(w) >= 3}
    want = expected(counts, 10)
    for part_rows in (2000, 2):     # whole files, then files dealt to tiles
        monkeypatch.setattr(spelling, "PART_ROWS", part_rows)
        got = [tuple(r) for r in spelling.group_variants(docs, min_length=3, min_count=1).collect()]
        assert len(got) == len(want) and set(got) == want


def test_only_latin_capitals_are_lowered_and_rare_or_short_words_left_out(spark):
    docs = spark.createDataFrame([("Übermut übermut ÜBERMUT kurz kurz einmalig",), ("Kühnheit-kÜHNHEIT kühnheit",)], "text string")
    assert {(r["word"], r["n"]) for r in spelling.word_counts(docs).collect()} == {("Übermut", 2), ("kühnheit", 2)}


def test_an_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
