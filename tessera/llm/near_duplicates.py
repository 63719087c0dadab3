"""Similarity join of texts on their five-word shingles, with Bayesian pruning of candidates.

Texts whose shingle sets have a Jaccard similarity of at least ``threshold`` are linked, and classes are
the connected groups of linked texts. The work runs in five steps:

1. Each text gets a MinHash signature. Texts with the same words collapse into one, with a count.
2. Signature bands propose candidates. A bucket's pairs are compared a few hash values at a time and
   dropped once the posterior probability of reaching the threshold falls below a tolerance.
3. What survives joins texts into families (no more than connected candidates, not yet classes).
4. Within each family every pair is verified exactly on its shingle sets.
5. Verified links give the classes, and each text's number of links.

Pairs only exist as numpy arrays inside tasks. Large buckets and families are dealt out in blocks, so no
group has to fit into one task and no table of pairs is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.rows import row_key
from tessera.llm.words import SPACED, hash_windows, hash_words, mix, text_blocks, window_bounds
from tessera.session import cut_lineage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BAND_ROWS, BANDS = 6, 32  # a pair at the threshold shares no band with a chance of 6e-5
ROUND = 32  # hash values compared before each decision on a pair
TOLERANCE = 1e-5  # posterior probability below which a pair is dropped
BLOCK_TEXTS = 500  # of a bucket or family compared with each other in one go

_HASHES = BAND_ROWS * BANDS
_FACTORS = np.random.default_rng(11).integers(1, 2**63, _HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE, byte_chance: float = 1 / 256) -> list[int]:
    """After each round, the fewest equal hash values with which a pair stays.

    The similarity has a uniform prior; a pair with m of n equal values goes when the posterior
    probability of a similarity of at least ``threshold`` is below ``tolerance``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    p = s + (1 - s) * byte_chance
    out = []
    for n in range(ROUND, _HASHES + 1, ROUND):
        for m in range(n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            weight = np.exp(log - log.max())
            if weight[s >= threshold].sum() >= tolerance * weight.sum():
                out.append(m)
                break
    return out


def _text_keys(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the word sequence of each text; 0 for a text without words."""
    out = np.zeros(len(first) - 1, np.uint64)
    full = first[1:] > first[:-1]
    if full.any():
        place = np.arange(len(words), dtype=np.uint64) - np.repeat(first[:-1][full], np.diff(first)[full]).astype(np.uint64)
        out[full] = mix(np.add.reduceat(mix(words + mix(place * np.uint64(2) + np.uint64(1))), first[:-1][full]))
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_blocks(batch.column("text")):
            words, first = hash_words(batch.column("text").slice(a, b - a), SPACED)
            keys = _text_keys(words, first)
            low = np.repeat(keys[:, None] * _FACTORS, 1, 0) if len(keys) else np.zeros((0, _HASHES), np.uint64)
            shingles = np.append(hash_windows(words, SHINGLE_WORDS), np.uint64(2**64 - 1))
            start, end = window_bounds(first, SHINGLE_WORDS)
            long = end > start
            if long.any():
                edges = np.stack([start[long], end[long]], 1).ravel()
                for k, factor in enumerate(_FACTORS):
                    low[long, k] = np.minimum.reduceat(shingles * factor, edges)[::2]
            low = (low >> np.uint64(16)).astype(np.uint32)
            bands = low.reshape(len(keys), BANDS, BAND_ROWS).astype(np.uint64)
            band_keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(keys), 1), np.uint64)
            for k in range(BAND_ROWS):
                band_keys = mix(band_keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            has_words = np.flatnonzero(first[1:] > first[:-1])
            offsets = np.arange(0, (len(has_words) + 1) * BANDS, BANDS, dtype=np.int32)
            signature = np.ascontiguousarray((low & np.uint32(255)).astype(np.uint8)[has_words])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(a, b - a).take(pa.array(has_words)),
                pa.array(keys[has_words].view(np.int64)),
                pa.array([row.tobytes() for row in signature], pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(band_keys[has_words].view(np.int64).ravel())),
            ], names=["doc_id", "text_key", "signature", "bands"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that rows with equal ``keys`` stay together, with the runs' first rows."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        change = np.zeros(max(0, len(table) - 1), bool)
        for key in keys:
            column = table.column(key).to_numpy()
            change |= column[1:] != column[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1])

    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        first = starts(table)
        if first[-1]:
            yield table.slice(0, first[-1]), first[:-1]
        held = table.slice(first[-1]).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks(), np.zeros(1, np.int64)


def _pairs(first: np.ndarray, rows: int, most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within runs, about ``most`` at a time."""
    before = np.arange(rows) - np.repeat(first, np.diff(np.append(first, rows)))
    total = np.cumsum(before)
    a = 0
    while a < rows:
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + most, side="right")))
        n = before[a:b]
        right = np.repeat(np.arange(a, b), n)
        left = right - 1 - (np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n))
        yield left, right
        a = b


def _connect(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give every row the smallest label that it reaches over the given pairs."""
    while len(left):
        old = labels.copy()
        low = np.minimum(labels[left], labels[right])
        np.minimum.at(labels, left, low)
        np.minimum.at(labels, right, low)
        labels = labels[labels]
        if (labels == old).all():
            break
    return labels


def _bucket_links(threshold: float, tolerance: float):
    least = least_matches(threshold, tolerance)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _runs(batches, ["band", "low", "high"]):
            keys, block = table.column("text_key").to_numpy(), table.column("block").to_numpy()
            within = (table.column("low").to_numpy() == table.column("high").to_numpy())
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), _HASHES)
            labels = np.arange(len(table))
            for left, right in _pairs(first, len(table)):
                keep = within[left] | (block[left] != block[right])
                left, right = left[keep], right[keep]
                equal = np.zeros(len(left), np.int16)
                for k, fewest in enumerate(least):
                    part = signature[:, k * ROUND : (k + 1) * ROUND]
                    for a in range(0, len(left), 200_000):
                        equal[a : a + 200_000] += (part[left[a : a + 200_000]] == part[right[a : a + 200_000]]).sum(1, dtype=np.int16)
                    keep = equal >= fewest
                    left, right, equal = left[keep], right[keep], equal[keep]
                labels = _connect(labels, left, right)
            found = np.flatnonzero(labels != np.arange(len(table)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(keys[labels[found]])], names=["a", "b"])

    return links


def _shared(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets[rows] with sets[columns], from blocks of a 0/1 matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[code] > 1
    renumber = np.cumsum(count > 1) - 1
    owner, code = owner[common], renumber[code[common]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out = np.zeros((len(rows), len(columns)), np.float32)
    width = 4096
    for a in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        part = slice(*np.searchsorted(code, [a, a + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], code[part] - a] = 1
        out += has[rows] @ has[columns].T
    return out


def _verified(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _runs(batches, ["family", "low", "high"]):
            out: tuple[list, list, list] = ([], [], [])
            for a, b in zip(first, [*first[1:], len(table)], strict=True):
                run = table.slice(a, b - a)
                words, ends = hash_words(run.column("text").combine_chunks(), SPACED)
                key = run.column("text_key").to_numpy()
                told = _text_keys(words, ends)
                # a repeated doc_id can bring other texts, or the same one twice
                rows = np.flatnonzero(told.view(np.int64) == key)
                rows = rows[np.sort(np.unique(key[rows], return_index=True)[1])]
                if len(rows) < 2:
                    continue
                shingles, start, end = hash_windows(words, SHINGLE_WORDS), *window_bounds(ends, SHINGLE_WORDS)
                sets = [np.unique(shingles[start[r] : end[r]]) if end[r] > start[r] else told[r : r + 1] for r in rows]
                key, block, copies = key[rows], run.column("block").to_numpy()[rows], run.column("copies").to_numpy()[rows]
                one = run.column("low")[0] == run.column("high")[0]
                left = np.arange(len(rows)) if one else np.flatnonzero(block == run.column("low")[0].as_py())
                right = left if one else np.flatnonzero(block == run.column("high")[0].as_py())
                if not len(left) or not len(right):
                    continue
                size = np.array([len(s) for s in sets], np.float64)
                both = _shared(sets, left, right).astype(np.float64)
                linked = both >= threshold * (size[left][:, None] + size[right][None, :] - both) - 1e-9
                if one:
                    np.fill_diagonal(linked, False)
                links = np.zeros(len(rows), np.int64)
                links[left] += linked @ copies[right]
                if not one:
                    links[right] += copies[left] @ linked
                i, j = np.nonzero(linked)
                labels = _connect(np.arange(len(rows)), left[i], right[j])
                for column, values in zip(out, (key, key[labels], links), strict=True):
                    column.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["text_key", "label", "links"])

    return verify


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: (node, component).

    Each round passes the smallest known label to the neighbours and then jumps to that label's own, so
    long chains need few rounds. Rounds end when no label changes.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = cut_lineage(labels)
    while True:
        passed = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("near")))
        nearer = labels.join(passed, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = cut_lineage(nearer.join(jump, "component").select("node", "old", F.least("component", "further").alias("component")))
        labels = after.select("node", "component")
        if after.where("old != component").isEmpty():
            return labels


def _dealt(rows: DataFrame, size: str) -> DataFrame:
    """Deal groups of over BLOCK_TEXTS rows out in blocks, one copy of a row for each pair of blocks that it is in."""
    blocks = F.ceil(F.col(size) / BLOCK_TEXTS).cast("int")
    return (rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other", size))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    ``class_id`` is the smallest doc_id of the class and ``n_links`` counts the other rows whose similarity
    is at least ``threshold``. A text of one to four words is a single shingle. A text that is null or has
    no word is linked to nothing and is its own class. A repeated row counts as a copy. A row without
    doc_id is compared with nothing and gets a null class. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    ids = dict(docs.dtypes)["doc_id"]
    signed = cut_lineage(docs.where("doc_id is not null").mapInArrow(
        _signatures, f"doc_id {ids}, text_key bigint, signature binary, bands array<bigint>"))
    members = signed.select("doc_id", "text_key")
    texts = members.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    bands = signed.select("text_key", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    signature = signed.groupBy("text_key").agg(F.first("signature").alias("signature"))
    proposed = bands.join(shared, "band").join(signature, "text_key")
    links = (_dealt(proposed, "size").repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "text_key")
             .mapInArrow(_bucket_links(threshold, tolerance), "a bigint, b bigint").distinct())
    # a text has at most one link per band and block; join its partners through the smallest one, so that
    # a large family has about one link per text instead of one per text and band
    through = links.withColumn("least", F.min("b").over(Window.partitionBy("a")))
    families = connected_components(through.select("a", F.col("least").alias("b")).union(through.where("b != least").select(F.col("b").alias("a"), "least")))
    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    related = (families.join(sizes, "component").join(texts, families.node == texts.text_key)
               .select("doc_id", "text_key", "copies", F.col("component").alias("family"), "size"))
    verified = cut_lineage(
        _dealt(related.join(docs, "doc_id"), "size").select("family", "low", "high", "block", "text_key", "copies", "text")
        .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .mapInArrow(_verified(threshold), "text_key bigint, label bigint, links bigint"))
    classes = connected_components(verified.where("text_key != label").select(F.col("text_key").alias("a"), F.col("label").alias("b")))
    counted = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    per_text = (texts.join(counted, "text_key", "left").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
                .select("text_key", "doc_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "text_key").alias("component")))
    heads = per_text.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    of_text = per_text.join(heads, "component").select("text_key", "class_id", "n_links")
    wordless = docs.where(F.col("doc_id").isNull() | ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return members.join(of_text, "text_key").select("doc_id", "class_id", "n_links").union(
        wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near copies: that with the smallest doc_id, all columns kept.

    Of rows that repeat both doc_id and text any one stays. Rows without a doc_id are compared like others
    and come before them. Texts without a word all stay.
    """
    key = row_key("text")
    classes = cut_lineage(near_duplicate_classes(docs.select(key.alias("doc_id"), "text")).where("n_links > 0"))
    gone = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_gone")).distinct()
    repeated = (classes.where("doc_id = class_id").groupBy(F.col("doc_id").alias("_repeated")).agg(F.count("*").alias("n"))
                .where("n > 1").select("_repeated"))
    left = docs.join(gone, key == F.col("_gone"), "left_anti")
    once = left.join(repeated, key == F.col("_repeated"), "left_anti")
    return once.union(left.join(repeated, key == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id", "text"]))
