"""Token ids as length-delimited binary records, with a separate index for reads in any order.

A data file is a run of records: the payload's length (8 bytes), the masked checksum of those 8 bytes (4),
the payload, and its masked checksum (4). The payload holds token ids of 2 or 4 bytes, as the vocabulary
needs. All numbers are little-endian. The checksum is CRC-32, rotated right by 15 bits plus 0xA282EAD8.
An index file has one entry per record: document id, place in the data file, number of tokens.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tessera.llm.storage import open_folder, write_file
from tessera.llm.words import text_blocks

END_ID = 1
ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("tokens", "<i8")])
FILES_SCHEMA = "part int, records bigint, tokens bigint, width int"
WORD_MEMO, CHUNK_MEMO = 1_500_000, 700_000  # words, and words with punctuation, that a worker remembers before it starts anew

BLOCK_BYTES = 500_000  # of text encoded in one go


def masked(data: bytes) -> int:
    """Checksum that stays useful when it is itself part of checked data."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record."""
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))])


def unframe(data: memoryview | bytes, offset: int = 0) -> bytes:
    """Payload of the record at ``offset``; raises ValueError if a checksum doesn't hold."""
    length, check = struct.unpack_from("<QI", data, offset)
    payload = bytes(data[offset + 12 : offset + 12 + length])
    if masked(bytes(data[offset : offset + 8])) != check or masked(payload) != struct.unpack_from("<I", data, offset + 12 + length)[0]:
        raise ValueError(f"damaged record at {offset}")
    return payload


@cache
def word_encoder(described: str, width: str) -> Callable[[list[str]], list[bytes]]:
    """Encode texts word by word with the tokenizer that ``described`` (JSON) holds, packed in ``width``.

    For tokenizers that drop white space and split letters from punctuation, so that no token reaches over
    either. Words' ids are remembered, also from task to task. A text that holds the string of a special
    token is encoded as a whole.
    """
    tokenizer = Tokenizer.from_str(described)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    words: dict[str, bytes] = {}
    chunks: dict[str, bytes] = {"": b""}

    kind = {"<u2": "H", "<u4": "I"}[width]

    def pack(encoding) -> bytes:  # for a few ids an array of the standard library is faster than numpy's
        return array(kind, encoding.ids).tobytes()

    def parts(chunk: str) -> tuple[str, str]:
        """A word, in lower case where only A-Z change, and the punctuation after it."""
        word = chunk.rstrip(".,;:!?#*$%&")
        if not word.lower()[-1:].isalnum():  # the lower case of some letters ends in a mark, which joins what follows
            return chunk, ""
        return (word.lower() if word.isascii() else word), chunk[len(word):]

    def learn(new: set[str]) -> None:
        split = {chunk: parts(chunk) for chunk in new}
        wanted = {x for pair in split.values() for x in pair}
        if len(words) > WORD_MEMO:
            words.clear()
        unknown = list(wanted.difference(words))
        words.update(zip(unknown, map(pack, tokenizer.encode_batch_fast(unknown, add_special_tokens=False)), strict=True))
        chunks.update((chunk, words[word] + words[tail]) for chunk, (word, tail) in split.items())

    def encode(texts: list[str]) -> list[bytes]:
        whole = {k: pack(tokenizer.encode(text, add_special_tokens=False)) for k, text in enumerate(texts) if any(s in text for s in special)}
        found = [[] if k in whole else text.replace("\n", " ").split(" ") for k, text in enumerate(texts)]
        if len(chunks) > CHUNK_MEMO:
            chunks.clear()
        packed = [list(map(chunks.get, own)) for own in found]
        late = [k for k, own in enumerate(packed) if None in own]
        learn({chunk for k in late for chunk, ids in zip(found[k], packed[k], strict=True) if ids is None})
        for k in late:
            packed[k] = list(map(chunks.__getitem__, found[k]))
        return [whole[k] if k in whole else b"".join(own) for k, own in enumerate(packed)]

    return encode


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the records to ``folder`` in ascending doc_id order.

    Each text is followed by ``end_id``; a null text has only that. Rows without a doc_id are left out, and
    rows that repeat one are all written. ``tokenizer_path`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    Returns one row per file: part, records, tokens, width (bytes per id).
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    width = "<u2" if max(end_id, Tokenizer.from_str(tokenizer).get_vocab_size() - 1) < 2**16 else "<u4"
    described = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, end, bytes_each = word_encoder(described.value, width), np.array([end_id], width).tobytes(), np.dtype(width).itemsize
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        part, entries = TaskContext.get().partitionId(), []

        def fill(out) -> None:
            offset = 0
            for batch in (b for some in ([first], batches) for b in some):
                for a, b in text_blocks(batch.column("text"), BLOCK_BYTES):
                    texts = batch.column("text").slice(a, b - a).fill_null("").to_pylist()
                    for doc_id, ids in zip(batch.column("doc_id").slice(a, b - a).to_pylist(), encode(texts), strict=True):
                        payload = ids + end
                        out.write(frame(payload))
                        entries.append((doc_id, offset, len(payload) // bytes_each))
                        offset += len(payload) + 16

        write_file(folder, f"part-{part:06}.records", fill)
        index = np.array(entries, ENTRY)
        write_file(folder, f"part-{part:06}.index", lambda out: out.write(index.tobytes()))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "records": [len(index)],
                                          "tokens": [int(index["tokens"].sum())], "width": pa.array([bytes_each], pa.int32())})

    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, FILES_SCHEMA).collect())  # a few numbers per file
    return docs.sparkSession.createDataFrame(files, FILES_SCHEMA)


def read_token_records(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read the files that ``write_token_records`` told of: doc_id, start, ids.

    ``start`` counts the ids of all records before, over all files; ``ids`` are packed in 4 bytes each.
    """
    rows, before = [], 0
    for part, _, tokens, width in sorted(files.collect()):
        rows.append((part, width, before))
        before += tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for part, width, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_stream(f"{path}/part-{part:06}.index") as file:
                    index = np.frombuffer(file.read(), ENTRY)
                starts = start + np.cumsum(index["tokens"]) - index["tokens"]
                with system.open_input_file(f"{path}/part-{part:06}.records") as file:
                    for a in range(0, len(index), 200):
                        some = index[a : a + 200]
                        size = int(some["offset"][-1] - some["offset"][0] + some["tokens"][-1] * width + 16)
                        data = memoryview(file.read_at(size, int(some["offset"][0])))
                        ids = [np.frombuffer(unframe(data, int(o - some["offset"][0])), f"<u{width}").astype("<u4").tobytes() for o in some["offset"]]
                        yield pa.RecordBatch.from_arrays([pa.array(some["doc_id"]), pa.array(starts[a : a + 200]), pa.array(ids, pa.binary())],
                                                         names=["doc_id", "start", "ids"])

    if not rows:
        return spark.createDataFrame([], "doc_id bigint, start bigint, ids binary")
    listed = spark.createDataFrame(rows, "part int, width int, start bigint")
    return listed.repartitionByRange(len(rows), "part").mapInArrow(read, "doc_id bigint, start bigint, ids binary")
