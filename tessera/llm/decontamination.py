"""Find passages of benchmark items in documents by winnowing.

Words are lower-cased runs of letters, digits and non-ASCII characters. Of every six consecutive five-word
hashes the smallest is kept as a fingerprint, on both sides. Two texts that share ten words in a row share
such a group of six, so they share a fingerprint. Documents' fingerprints are joined with those of the
items, and each hit is extended to the ten-word windows around it, which are looked up among the items'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import row_key
from tessera.llm.words import LETTERS, hash_windows, hash_words, text_blocks, window_bounds
from tessera.session import cut_lineage

WINDOW = 10  # words that a shared passage has at least
GRAM = 5  # words of a fingerprint
BLOCK_BYTES = 32_000_000  # of item text sent to the executors at once


def winnow(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the fingerprints: minima of WINDOW - GRAM + 1 consecutive hashes of one text, all of equal ones."""
    grams, span = hash_windows(words, GRAM), WINDOW - GRAM + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    lowest = grams[: len(grams) - span + 1].copy()
    for k in range(1, span):
        np.minimum(lowest, grams[k : len(grams) - span + 1 + k], out=lowest)
    start, end = window_bounds(first, WINDOW)
    inside = np.zeros(len(lowest) + 1, np.int8)
    np.add.at(inside, start[end > start], 1)
    np.add.at(inside, end[end > start], -1)
    inside = np.cumsum(inside[:-1]) > 0
    kept = np.zeros(len(grams), bool)
    for k in range(span):
        kept[k : len(lowest) + k] |= inside & (grams[k : len(lowest) + k] == lowest)
    return np.flatnonzero(kept)


def _windows_at(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    pieces = words[at[:, None] + np.arange(size)].ravel() if len(at) else np.zeros(0, np.uint64)
    return hash_windows(pieces, size)[::size]


class ItemIndex:
    """Sorted fingerprints and windows of a block of benchmark items."""

    def __init__(self, item_ids: list, texts: pa.Array):
        words, first = hash_words(texts, LETTERS)
        self.item_ids = item_ids
        self.fingerprints = np.unique(hash_windows(words, GRAM)[winnow(words, first)]) if len(words) >= GRAM else np.zeros(0, np.uint64)
        self.windows = {}  # by size: sorted window hashes and their items
        for size in np.unique(np.minimum(np.diff(first), WINDOW)):
            if size:
                items = np.flatnonzero(np.minimum(np.diff(first), WINDOW) == size)
                start, end = window_bounds(first, size)
                at = np.concatenate([np.arange(start[i], end[i]) for i in items])
                hashes, owner = _windows_at(words, at, size), np.repeat(items, (end - start)[items])
                order = np.argsort(hashes, kind="stable")
                self.windows[int(size)] = hashes[order], owner[order]


def _find(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    at = np.searchsorted(table, values)
    return (at < len(table)) & (table[np.minimum(at, len(table) - 1)] == values) if len(table) else np.zeros(len(values), bool)


def find_passages(words: np.ndarray, first: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words lie in a window that an item has too, and the (text, item) pairs found."""
    cover, texts, items = np.zeros(len(words) + 1, np.int64), [], []
    for size, (hashes, owner) in index.windows.items():
        start, end = window_bounds(first, size)
        if size == WINDOW:
            prints = winnow(words, first)
            hits = prints[_find(hash_windows(words, GRAM)[prints], index.fingerprints)]
            at = np.unique((hits[:, None] - np.arange(WINDOW - GRAM + 1)).ravel())
            at = at[(at >= 0) & (at + size <= len(words))]
        else:
            at = np.arange(max(0, len(words) - size + 1))
        text = np.searchsorted(first, at, side="right") - 1
        at, text = at[at < end[text]], text[at < end[text]]
        found = _windows_at(words, at, size) if size == WINDOW else hash_windows(words, size)[at]
        hit = _find(found, hashes)
        at, text, found = at[hit], text[hit], found[hit]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
        n = high - low
        texts.append(np.repeat(text, n))
        items.append(owner[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())])
    pairs = np.unique(np.stack([np.concatenate(texts), np.concatenate(items)]), axis=1) if texts else np.zeros((2, 0), np.int64)
    return np.cumsum(cover[:-1]) > 0, pairs[0], pairs[1]


def _searched(index):
    """Adds what one block of items has in common with each text to ``spans`` and ``items``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        for batch in batches:
            for a, b in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                words, first = hash_words(part.column("text"), LETTERS)
                hit, text, item = find_passages(words, first, block)
                edge = np.zeros(len(words) + 1, bool)
                edge[first] = True
                before, after = np.append([False], hit), np.append(hit, [False])
                starts = np.flatnonzero(after & (~before | edge))
                ends = np.flatnonzero(before & (~after | edge))
                owner = np.searchsorted(first, starts, side="right") - 1
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for i, s, e in zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist(), strict=True):
                    spans[i].append({"start": s, "end": e})
                for i, k in zip(text.tolist(), item.tolist(), strict=True):
                    items[i].append(block.item_ids[k])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(np.diff(first)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array(items, pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "spans", "items"])

    return search


def _index_blocks(spark, items: DataFrame) -> list:
    """Item indexes of at most about BLOCK_BYTES of text each, as broadcasts."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        texts = rows.column("text").combine_chunks() if len(rows) else pa.array([], pa.string())
        yield spark.sparkContext.broadcast(ItemIndex(rows.column("item_id").to_pylist(), texts))


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, spans, items.

    ``spans`` are word ranges of the document (start, exclusive end) that lie in windows of ten words which
    an item has too; ``n_hit`` counts their words and ``items`` lists the item_ids, sorted and distinct. An
    item of one to nine words is a single window. Null or wordless texts on either side match nothing, and
    items without an item_id are left out. Repeated rows get repeated results; other columns are ignored.

    Items go to the executors in blocks of bounded size. With several blocks each is a pass of its own over
    the documents, written down before the next begins.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text string, n_words bigint, spans array<struct<start: int, end: int>>, items array<string>"
    for k, index in enumerate(_index_blocks(spark, items)):
        found = (cut_lineage(found) if k else found).mapInArrow(_searched(index), schema)
    # spans of several blocks can overlap: count each word once
    hit = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("n")),
                      lambda acc, s: F.struct(F.greatest(acc["upto"], s["end"]).alias("upto"),
                                              (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n")),
                      lambda acc: acc["n"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that share a passage with an item, all columns kept.

    Rows without a doc_id, or with a repeated one, go by their own texts.
    """
    key = row_key("text")
    hit = find_contamination(docs.select(key.alias("doc_id"), "text"), items).where("n_hit > 0").select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, key == F.col("_hit"), "left_anti")
