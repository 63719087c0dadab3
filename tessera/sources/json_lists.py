"""Read the lists of very large JSON documents in parallel.

A document such as ``{"nodes": [{...}, ...], "links": [{...}, ...]}`` can be larger than a worker's memory, and its
strings can hold any character, so no place in it shows by itself whether it lies inside a string. Spark reads the
file in splits as pieces between opening braces. A first pass notes what each split does to the reading state: quotes
that open or close a string, braces that nest, and the list it ends in. These notes, one per split, tell every split
the state in which it starts. The second pass then cuts the list entries out. An entry that crosses splits comes
in parts, which are put together at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import cut_lineage

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_LIST = re.compile(r'"((?:[^"\\]|\\.)*)"\s*:\s*\[\s*$')


class _Reader:
    """Reading state of a document: inside a string or not, and how many objects are open."""

    def __init__(self, inside: int, depth: int):
        self.inside, self.depth = inside, depth

    def read(self, piece: str, first: bool) -> tuple[bool, str | None]:
        """Go on to the end of a piece. Its brace opened an object or not; and the list that follows ('': none, None: as before).

        A document's first piece has no brace before it.
        """
        opened = not first and not self.inside
        parts = (_ESCAPED.sub("", piece) if "\\" in piece else piece).split('"')
        outside = "".join(parts[self.inside :: 2])
        self.depth += opened - outside.count("}")
        self.inside ^= (len(parts) - 1) & 1
        after = outside.rpartition("}")[2]
        if self.inside or not ("[" in after or "]" in after):
            return opened, None
        found = _LIST.search(piece)
        return opened, found[1] if found else ""


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[str]]]:
    """The pieces of each split that a task reads, with the other columns of its rows."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        told = row

        def pieces() -> Iterator[str]:
            nonlocal row
            while row is not None and (row["file"], row["block"]) == (told["file"], told["block"]):
                yield row["piece"]
                row = next(rows, None)

        yield told, pieces()


def _notes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for told, pieces in _splits(batches):
        readers = [_Reader(0, 0), _Reader(1, 0)]
        lists: list[tuple[int, str] | None] = [None, None]
        for k, piece in enumerate(pieces):
            for start, reader in enumerate(readers):
                _, name = reader.read(piece, k == 0 and told["block"] == 0)
                # the document's own lists are the least nested
                if name is not None and (lists[start] is None or reader.depth <= lists[start][0]):
                    lists[start] = reader.depth, name
        yield pa.RecordBatch.from_pylist([{
            "file": told["file"], "block": told["block"], "start": start, "inside": reader.inside, "depth": reader.depth,
            "list_depth": found and found[0], "list": found and found[1]} for start, (reader, found) in enumerate(zip(readers, lists, strict=True))],
            schema=pa.schema([("file", pa.string()), ("block", pa.int64()), ("start", pa.int32()), ("inside", pa.int32()),
                              ("depth", pa.int32()), ("list_depth", pa.int32()), ("list", pa.string())]))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[dict] = []
    for told, pieces in _splits(batches):
        reader, name = _Reader(told["inside"], told["depth"]), told["list"]
        row = {"file": told["file"], "block": told["block"]}
        number, held, of = -1, [], name if reader.depth > 1 or reader.inside else ""
        for k, piece in enumerate(pieces):
            before, first = reader.depth, k == 0 and told["block"] == 0
            opened, following = reader.read(piece, first)
            if opened and before <= 1:
                if held and of:
                    out.append(row | {"list": of, "number": number, "complete": number >= 0, "entry": "".join(held)})
                number, held, of = number + 1, [], name if before else ""
            if not first:
                held += ["{", piece]
            if following is not None and reader.depth == 1:
                name = following
            if len(out) >= 5000:
                yield pa.RecordBatch.from_pylist(out, schema=_ENTRY)
                out = []
        if held and of:
            complete = number >= 0 and reader.depth <= 1 and not reader.inside
            out.append(row | {"list": of, "number": number, "complete": complete, "entry": "".join(held)})
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=_ENTRY)


_ENTRY = pa.schema([("file", pa.string()), ("block", pa.int64()), ("list", pa.string()), ("number", pa.int64()), ("complete", pa.bool_()),
                    ("entry", pa.string())])


def _starts(notes: list) -> list[tuple]:
    """The state in which each split starts: (file, block, inside, depth, list)."""
    told = {(n.file, n.block, n.start): n for n in notes}
    out, at = [], None
    for file, block in sorted({(n.file, n.block) for n in notes}):
        if at != file:
            at, inside, depth, name = file, 0, 0, ""
        out.append((file, block, inside, depth, name))
        note = told[file, block, inside]
        if note.list is not None and depth + note.list_depth == 1:
            name = note.list
        inside, depth = note.inside, depth + note.depth
    return out


def read_list_entries(spark: SparkSession, path: str) -> DataFrame:
    """(file, list, block, number, entry): the objects in the top-level lists of the JSON documents below ``path``.

    ``entry`` starts with the object's text; what follows the object in the document may come after it, which
    ``from_json`` ignores. ``block`` and ``number`` order the entries of a document. Each file holds one object in UTF-8.
    Lists of other values than objects, and objects outside lists, are left out. The splits' notes pass through the
    driver: a few numbers for each ``spark.sql.files.maxPartitionBytes`` of text. The text is read twice, for the notes and
    for the entries, which are written down, so the result can be used several times.
    """
    pieces = spark.read.text(path, lineSep="{").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("piece"))
    notes = pieces.mapInArrow(_notes, "file string, block bigint, start int, inside int, depth int, list_depth int, list string").collect()
    starts = spark.createDataFrame(_starts(notes), "file string, block bigint, inside int, depth int, list string")
    found = cut_lineage(pieces.join(F.broadcast(starts), ["file", "block"]).mapInArrow(
        _entries, "file string, block bigint, list string, number bigint, complete boolean, entry string"))
    # at most two parts per split
    in_order = Window.partitionBy("file").orderBy("block", "number")
    parts = found.where("NOT complete").withColumn("of", F.count_if(F.col("number") >= 0).over(in_order))
    joined = cut_lineage(parts.groupBy("file", "of").agg(F.sort_array(F.collect_list(F.struct("block", "number", "list", "entry"))).alias("parts")))
    columns = ["file", "list", "block", "number", "entry"]
    return found.where("complete").select(columns).union(joined.select(
        "file", F.col("parts")[0]["list"], F.col("parts")[0]["block"], F.col("parts")[0]["number"], F.array_join("parts.entry", "")))
