"""Byte-level BPE encoding and decoding with a two-tier lookup.

A minimal perfect hash finds the pre-tokens that are vocabulary entries as a whole. The others are merged
pair by pair: their bytes form a linked list, and a heap gives the pair of lowest rank next.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO = 400_000  # pre-tokens whose ids a worker remembers before it starts anew


class PerfectHash:
    """Minimal perfect hash of distinct byte strings: each gets a slot of its own, and no slot stays free.

    Keys fall into buckets, and each bucket has the seed that sends its keys to free slots. Buckets with
    one key point at a slot directly. A string that isn't a key also gets a slot, so compare ``keys``.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: dict[int, list[int]] = {}
        for i, key in enumerate(keys):
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.size, []).append(i)
        self.seeds = [0] * self.size
        self.slots = [-1] * self.size
        by_size = sorted(buckets.items(), key=lambda x: -len(x[1]))
        free = None
        for bucket, members in by_size:
            if len(members) == 1:
                free = free or (s for s in range(self.size) if self.slots[s] < 0)
                slot = next(free)
                self.seeds[bucket] = -slot - 1
                self.slots[slot] = members[0]
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(keys[i], seed) % self.size for i in members}
                if len(slots) == len(members) and all(self.slots[s] < 0 for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for i in members:
                self.slots[xxhash.xxh3_64_intdigest(keys[i], seed) % self.size] = i
        self.keys = [keys[i] for i in self.slots]

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        return -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size


class Vocabulary:
    """Token bytes and ranks, where a token's rank is also its id."""

    def __init__(self, tokens: dict[bytes, int]):
        self.ranks = tokens  # of the pairs that merging tries
        self.hash = PerfectHash(list(tokens))
        self.ids = [tokens[key] for key in self.hash.keys]
        self.bytes_of = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            self.bytes_of[rank] = token

    def rank(self, token: bytes) -> int | None:
        slot = self.hash.slot(token)
        return self.ids[slot] if self.hash.keys[slot] == token else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that isn't an entry itself: the adjacent pair of lowest rank merges first, the left one on ties."""
        n, rank_of = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # of the part that begins here; 0 once it is part of another
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := rank_of(piece[i : end[stop]])) is not None:
                    heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := rank_of(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        return [rank_of(piece[i:stop]) for i, stop in enumerate(end) if stop]


class _Memo(dict):
    """Packed ids by pre-token; forgets all when full, so a worker's memory stays bounded."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMO:
            self.clear()
        raw = piece.encode()
        rank = self.vocabulary.rank(raw)
        packed = np.array([rank] if rank is not None else self.vocabulary.merge(raw), np.int32).tobytes()
        if len(raw) < 100:
            self[piece] = packed
        return packed


@cache
def _remembered(vocabulary: Vocabulary) -> _Memo:
    """The worker's memo, kept from task to task."""
    return _Memo(vocabulary)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Read a rank file (a base64 token and its rank per line); by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``ids``; a null text is empty and has none.

    Special tokens' strings are ordinary text. Repeated rows get repeated results; other columns are ignored.
    The vocabulary is broadcast; its size doesn't depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, pieces = _remembered(shared.value).__getitem__, regex.compile(SPLIT).findall
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.slice(a, 500)
                packed = [b"".join(map(ids_of, pieces(text or ""))) for text in part.column("text").to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(packed))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(offsets, ids)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for (null ids: none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes_of)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bytes_of = shared.value.__getitem__
        return pa.array([b"".join(map(bytes_of, x.values.to_numpy().tolist())) if x.is_valid else b"" for x in ids], pa.binary())

    return encoded.withColumn("decoded", decode("ids"))
