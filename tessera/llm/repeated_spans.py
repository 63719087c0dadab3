"""Remove long passages that an earlier document already has.

Every run of ``WINDOW`` words is an edge of a de Bruijn graph, and a text is a walk through it. Writing all edges
down would take several times the space of the texts. So edges are compacted into paths from the start:

1. The smallest hash among the short word groups in an edge is its anchor. Edges in a row with the same anchor
   form a path. Equal edges have equal anchors, so only paths with the same anchor can share any.
2. Anchors that only one document has are dropped, and with them most of the text.
3. An anchor with one path is a nonbranching part of the graph: the path has the same first document, its source,
   for all its edges. Where paths branch, their edges are read again at the sources' coordinates and compared one by
   one; edges in a row with the same first document are then compacted again.
4. A join brings the paths' first documents to all their places. Removed spans overlap and merge in each text.

Rows stand for distinct paths, so a passage that very many documents share is one row until the last join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.sizes import broadcast_small
from tessera.llm.words import CASED, hash_spans, hash_windows, hash_words, text_blocks, window_bounds
from tessera.session import cut_lineage

WINDOW = 50  # words of a passage
ANCHOR_WORDS = 16


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_blocks(batch.column("text")):
            words, first = hash_words(batch.column("text").slice(a, b - a), CASED)
            start, end = window_bounds(first, WINDOW)
            n = end - start
            edge = np.arange(n.sum()) + np.repeat(start - (np.cumsum(n) - n), n)
            if not len(edge):
                continue
            anchor = _sliding_least(hash_windows(words, ANCHOR_WORDS), WINDOW - ANCHOR_WORDS + 1)[edge]
            new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (edge[1:] != edge[:-1] + 1)]))
            begin, edges = edge[new], np.diff(np.append(new, len(edge)))
            text = np.searchsorted(first, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(a, b - a).take(pa.array(text)), batch.column("content").slice(a, b - a).take(pa.array(text)),
                pa.array((begin - first[text]).astype(np.int32)), pa.array(edges.astype(np.int32)), pa.array(anchor[new].view(np.int64)),
                pa.array(hash_spans(words, begin, begin + edges + WINDOW - 1).view(np.int64)),
            ], names=["doc_id", "content", "start", "edges", "anchor", "path"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single edges of the paths listed for each text."""
    for batch in batches:
        for a, b in text_blocks(batch.column("text")):
            part = batch.slice(a, b - a)
            words, first = hash_words(part.column("text"), CASED)
            listed = part.column("start")
            text = np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())
            n = part.column("edges").flatten().to_numpy()
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin = np.repeat(first[text] + listed.flatten().to_numpy(), n) + place
            path = pa.array(np.repeat(np.arange(len(n)), n))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(np.repeat(text, n))), part.column("anchor").flatten().take(path),
                part.column("path").flatten().take(path), pa.array(place.astype(np.int32)),
                pa.array(hash_spans(words, begin, begin + WINDOW).view(np.int64)),
            ], names=["doc_id", "anchor", "path", "place", "edge"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in text_blocks(batch.column("text")):
            part = batch.slice(a, b - a)
            n_words, n_removed, kept = [], [], []
            for text, begin, upto in zip(*(part.column(c).to_pylist() for c in ("text", "begin", "upto")), strict=True):
                words = (text or "").encode().split()  # bytes split at ASCII white space only
                left, done = [], 0
                for x, y in sorted(zip(begin or [], upto or [], strict=True)):
                    left += words[done:x]
                    done = max(done, y)
                left += words[done:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def _first_documents(docs: DataFrame, shared: DataFrame, doc_type: str) -> DataFrame:
    """For runs of edges of each path (begin to upto), the first document that has them."""
    paths = shared.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "content", "start", "edges")).alias("source"))
    branches = paths.groupBy("anchor").agg(F.count("*").alias("branches"))
    sources = cut_lineage(paths.join(branches, "anchor").select("anchor", "path", "branches", "source.*"))
    whole = sources.where("branches = 1").select("anchor", "path", F.lit(0).alias("begin"), F.col("edges").alias("upto"), F.col("doc_id").alias("first"))
    listed = sources.where("branches > 1").groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("anchor", "path", "start", "edges")).alias("p")).select("doc_id", "content", "p.anchor", "p.path", "p.start", "p.edges")
    edges = cut_lineage(docs.join(broadcast_small(listed), ["doc_id", "content"]).select("doc_id", "text", "anchor", "path", "start", "edges")
                        .mapInArrow(_edges, f"doc_id {doc_type}, anchor bigint, path bigint, place int, edge bigint"))
    first = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first"))
    places = edges.join(first, ["anchor", "edge"]).groupBy("anchor", "path").agg(
        F.sort_array(F.collect_set(F.struct("place", "first"))).alias("places"))
    changes = places.withColumn("changes", F.filter(
        "places", lambda x, k: (k == 0) | (x["first"] != F.get("places", k - 1)["first"])))
    runs = F.transform("changes", lambda x, k: F.struct(
        x["place"].alias("begin"), F.coalesce(F.get("changes", k + 1)["place"], F.size("places")).alias("upto"), x["first"].alias("first")))
    return whole.union(changes.select("anchor", "path", F.inline(runs)))


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept.

    A word is removed if it lies in ``WINDOW`` words in a row that a document with a smaller doc_id also has. All
    texts are compared as they came in, not as they are left. Words end at ASCII white space and are compared exactly;
    ``kept`` joins what is left by single spaces. Null texts have no words, and shorter texts than a window stay whole.
    Rows with the same doc_id never take words from each other, and rows without one neither lose nor take any. Other
    columns are ignored.
    """
    doc_type = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    paths = docs.where("doc_id is not null").mapInArrow(
        _paths, f"doc_id {doc_type}, content bigint, start int, edges int, anchor bigint, path bigint")
    anchors = paths.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor")
    shared = cut_lineage(paths.join(broadcast_small(anchors), "anchor"))
    known = shared.join(_first_documents(docs, shared, doc_type), ["anchor", "path"]).where("first < doc_id")
    removed = known.groupBy("doc_id", "content").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("upto") + WINDOW - 1).alias("upto"))).alias("spans"))
    spans = broadcast_small(removed.select("doc_id", "content", "spans.begin", "spans.upto"))
    return docs.join(spans, ["doc_id", "content"], "left").select("doc_id", "text", "begin", "upto").mapInArrow(
        _kept, f"doc_id {doc_type}, n_words bigint, n_removed bigint, kept string")
