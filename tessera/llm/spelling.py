"""Group words with their spelling variants: words that differ in one letter.

Comparing all words with each other is out of reach, so a word is found through its rare bigrams. One changed
letter touches at most one of two disjoint bigrams. Each word therefore picks two disjoint ones among its rarest
(its pivots), and the pivots are looked up among the rarest bigrams (the prefix) of the other words. Of two words
that differ in one letter, the one whose prefix ends first finds the other.

Places narrow the search down. If the letter lies behind the common bigram, both words have it at the same distance
from the start, else from the end. The rest on that side is cut into windows of two letters, one of which holds the
difference, and all text outside that window has to agree. This text is the join key; few pairs are left to verify.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
LEAST_CHARS = 5
LEAST_COUNT = 3
DOMINANCE = 2  # times as frequent as a word must its form be
WINDOW = 2  # letters among which the difference is looked for

DISTINCT = 100_000  # words that a task counts before it hands the counts on

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def letter_runs(text: str | None, least_chars: int = 1) -> list[str]:
    """The runs of letters in a text, A-Z as a-z."""
    return re.findall(f"[{LETTERS}]{{{least_chars},}}", (text or "").encode().translate(_FOLD).decode())


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts (runs of letters, A-Z as a-z) and how often they occur: word, n."""

    def handed_on(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(letter_runs(text.as_py(), least_chars))
                if len(counts) > DISTINCT:
                    yield handed_on(counts)
                    counts = Counter()
        yield handed_on(counts)

    return (docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def cheapest_pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams with the smallest summed frequency, for (place, frequency) by place.

    Dynamic programming: the best pair that ends in a bigram adds it to the cheapest one that ends before it.
    """
    pairs, before, k = [], [], 0
    for place, cost in prefix:
        while prefix[k][0] <= place - 2:
            before = [min([*before, (prefix[k][1], prefix[k][0])])]
            k += 1
        pairs += [(cheapest + cost, first, place) for cheapest, first in before]
    return min(pairs)[1:]


def search_keys(word: str, place: int, moved: range) -> set[str]:
    """The text outside each window, for the windows behind and before the bigram at ``place``.

    ``moved`` has the lengths by which the other word may be shorter or longer.
    """
    after = [(word[:a], word[max(a, a + WINDOW + d) :]) for a in range(place + 2, len(word) + 1, WINDOW) for d in moved]
    before = [(word[: max(0, b - WINDOW - d)], word[b:]) for b in range(place, -1, -WINDOW) for d in moved]
    return {f"{left}*{right}" for left, right in after + before}


def _indexed(frequency: dict[str, int]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                words, pivots, keys = [], [], []
                for word in batch.column("word").slice(start, 2000).to_pylist():
                    grams = sorted((frequency[word[p : p + 2]], word[p : p + 2], p) for p in range(len(word) - 1))
                    # all bigrams equal to the third belong to the prefix, wherever they stand
                    prefix = sorted((p, cost) for cost, gram, p in grams if (cost, gram) <= grams[2][:2])
                    for pivot, places, moved in ((True, cheapest_pivots(prefix), range(1)), (False, [p for p, _ in prefix], range(-1, 2))):
                        own = set().union(*(search_keys(word, p, moved) for p in places))
                        words += [word] * len(own)
                        pivots += [pivot] * len(own)
                        keys += own
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(pivots, pa.bool_()), pa.array(keys, pa.string())],
                                                 names=["word", "pivot", "key"])

    return index


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by exactly one inserted, deleted or replaced letter: word, near.

    ``words`` (word) has distinct words of at least four letters.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda p: F.substring("word", p, F.lit(2)))).alias("gram"))
    # one row per pair of letters of the alphabet, so always small
    frequency = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    indexed = words.select("word").mapInArrow(_indexed(frequency), "word string, pivot boolean, key string").select(
        "word", "pivot", F.xxhash64("key").alias("key"))
    found = indexed.where("pivot").select("key", F.col("word").alias("a")).join(
        indexed.where("NOT pivot").select("key", F.col("word").alias("b")), "key").where(
        (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")),
                                          F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last form of each word: word, root. Each round doubles the steps."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = cut_lineage(roots.join(further, "root", "left"))
        roots = after.select("word", F.coalesce("next", "root").alias("root"))
        if after.where("next is not null").isEmpty():
            return roots


def group_spellings(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word of ``docs`` (text) with its usual spelling: word, form, root, n, n_near, form_n.

    Words have at least ``least_chars`` letters and occur ``least_count`` times. ``n_near`` counts the words that
    differ in one letter. ``form`` is the most frequent of them (the first by code points if several are), if it occurs
    at least twice as often as the word, else null; ``form_n`` is its count. ``root`` is reached by going from form
    to form; a word without form is its own root. Null and empty texts have no words, repeated rows count again,
    and other columns are ignored.
    """
    if least_chars < 4:
        raise ValueError("shorter words than four letters have no two disjoint bigrams among three")
    words = cut_lineage(count_words(docs, least_chars, least_count))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(words).join(counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= DOMINANCE * F.col("n")
    judged = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
