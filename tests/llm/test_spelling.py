"""Spelling variants against a comparison of all words. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.spelling import group_spellings, near_words


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(texts: list[str | None]) -> dict[str, tuple]:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_groups_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.choice([4, 5, 6, 7]))) for _ in range(250)] + ["aaaaaaa", "aaaaaa", "ababab", "bababa", "Straße", "strase"]
    texts = [" ".join(draw.choices(words, k=60)) + "\n1x" for _ in range(120)] + [None, "", "..", "ÀÀÀÀÀ àààààà ×÷×÷× " * 4]
    texts += [texts[0].upper()] * 5
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = {r.word: tuple(r)[1:] for r in group_spellings(docs).collect()}
    assert got == plain_groups(texts)


def test_near_words_finds_every_edit(spark):
    word = "quizvexjab"
    edits = {word[:k] + c + word[k + d :] for k in range(len(word) + 1) for c in ("", "q", "z", "é") for d in (0, 1)} - {word}
    words = spark.createDataFrame([(w,) for w in edits | {word}], "word string")
    got = {r.near for r in near_words(words).where(f"word = '{word}'").collect()}
    assert got == {w for w in edits if one_apart(w, word)}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
