"""Removal of repeated passages against a plain version. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm.repeated_spans import WINDOW, drop_repeated_spans


def plain_removal(texts: dict[int, str | None]) -> dict[int, tuple]:
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", t or "") for k, t in texts.items()}
    first: dict[tuple, int] = {}
    for k in sorted(words):
        for i in range(len(words[k]) - WINDOW + 1):
            first.setdefault(tuple(words[k][i : i + WINDOW]), k)
    out = {}
    for k, own in words.items():
        gone = {j for i in range(len(own) - WINDOW + 1) if first[tuple(own[i : i + WINDOW])] < k for j in range(i, i + WINDOW)}
        out[k] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return out


def made_texts() -> dict[int, str | None]:
    draw = random.Random(2)

    def prose(n: int) -> list[str]:
        return [draw.choice("abcdefghijklmnop") + draw.choice("aeiou") for _ in range(n)]

    passages = [prose(n) for n in (49, 50, 51, 90, 300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "x " * 200, 4: "x " * 130, 5: "x y " * 80}
    for k in range(6, 120):
        text = prose(draw.randrange(80))
        for passage in draw.choices(passages, k=2):
            a = draw.randrange(len(passage))
            text += (passage if draw.random() < 0.5 else passage[a : a + draw.randrange(40, 200)]) + prose(draw.randrange(3))
        texts[k] = draw.choice([" ", "\n", "  "]).join(text)
    texts[200] = texts[201] = texts[50]
    texts[202] = texts[50].upper()
    texts[203] = texts[50].replace(" ", " ") + " É" * 60
    texts[204] = "é" + " É" * 60
    return texts


def test_removal_equals_a_plain_version(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, anchor int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_spans(docs).collect()}
    assert got == plain_removal(texts)


def test_unusual_rows(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [("b", text), ("b", text), ("b", text + " more"), (None, text), ("c", text + " end"), ("d", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = sorted((r.doc_id or "", r.n_words, r.n_removed, r.kept[-4:]) for r in drop_repeated_spans(docs).collect())
    assert got == [("", 60, 0, " w59"), ("b", 60, 0, " w59"), ("b", 60, 0, " w59"), ("b", 61, 0, "more"), ("c", 61, 60, "end"), ("d", 0, 0, "")]
    assert drop_repeated_spans(docs.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [3000])
def test_passage_of_very_many_documents(spark, copies):
    passage = " ".join(f"w{k}" for k in range(70))
    docs = spark.range(copies).selectExpr("id as doc_id", f"concat('own', id, ' {passage} end', id) as text")
    assert {(r.n_removed, r["count"]) for r in drop_repeated_spans(docs).groupBy("n_removed").count().collect()} == {(0, 1), (70, copies - 1)}
