"""Interpolated n-gram language model with modified Kneser-Ney smoothing.

Spark first numbers the words, frequent ones low, and then counts the n-grams of their numbers, which tasks pass on in
packed blocks. Each task owns a share of the n-grams and writes it as sorted arrays to the shared folder; workers map
those arrays into memory to score texts, so all workers of a machine share one copy. Words are compared in lower case
(A-Z) and end at ASCII white space; every text ends with one end token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import local_path, new_folder, write_file
from tessera.llm.words import SPACED, hash_words, mix, text_blocks

ORDER = 3
BEGIN, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)  # stand for the start and end of a text
STEP = np.uint64(0xD1342543DE82EF95)
CONTEXTS, GRAMS, TOTALS = range(3)  # kinds of rows between the steps of training; totals of n-grams of k words are TOTALS + k


def _tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes with ``order - 1`` begin marks before and one end token after each text; where texts start; which are real."""
    words, first = hash_words(texts, SPACED)
    n = np.diff(first)
    start = first[:-1] + np.arange(len(n)) * order
    out = np.full(len(words) + len(n) * order, BEGIN, np.uint64)
    real = np.ones(len(out), bool)
    for k in range(order - 1):
        real[start + k] = False
    out[start + order - 1 + n] = END
    inner = real.copy()
    inner[start + order - 1 + n] = False
    out[inner] = words
    return out, start, real


def _grouped(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Distinct rows of the columns ``keys`` in order, with the sums of their values."""
    if not len(keys[0]):
        return keys, values
    bits = max(1, *(int(k.max()).bit_length() for k in keys))
    if bits * len(keys) <= 64:  # one number a row sorts much faster
        row = reduce(lambda a, b: a << np.uint64(bits) | b, keys)
        order = np.argsort(row)
        new = np.diff(row[order], prepend=~row[order[:1]]) != 0
    else:
        order = np.lexsort(keys[::-1])
        new = _changes([k[order] for k in keys])
    at = np.flatnonzero(new)
    return [k[order[at]] for k in keys], [np.add.reduceat(v[order], at) for v in values]


def _changes(keys: list[np.ndarray]) -> np.ndarray:
    """Whether each row differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _hash(words: list[np.ndarray]) -> np.ndarray:
    return mix(reduce(lambda a, b: a * STEP + b, words))


def _place(words: list[np.ndarray]) -> np.ndarray:
    """Where on a ring of 2**32 places each n-gram lies, by its first two words: n-grams lie with their contexts of two words or more."""
    return mix(_hash(words[:2])) >> np.uint64(32)


def _pack(columns: list[np.ndarray]) -> bytes:
    """Numbers of 64 bits, the first column in order; all first bytes come first, then all second ones, since many are alike."""
    columns = [np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]]
    body = b"".join(c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return len(columns[0]).to_bytes(8, "little") + len(columns).to_bytes(8, "little") + pa.compress(body, codec="zstd", asbytes=True)


def _unpack(block: bytes) -> list[np.ndarray]:
    rows, columns = np.frombuffer(block, np.int64, 2).tolist()
    body = np.frombuffer(pa.decompress(block[16:], decompressed_size=8 * rows * columns, codec="zstd"), np.uint8)
    out = [np.ascontiguousarray(c.T).view(np.uint64)[:, 0] for c in body.reshape(columns, 8, rows)]
    return [np.cumsum(out[0], dtype=np.uint64), *out[1:]]


def _merged(blocks: list[bytes], size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The rows of all blocks, those with equal ``size`` first columns added up."""
    columns = [np.concatenate(c) for c in zip(*map(_unpack, blocks), strict=True)]
    return _grouped(columns[:size], [c.view(np.int64) for c in columns[size:]])


def _rows(kind: int, part: list[int], blocks: list[bytes | None], totals: list[int] | None = None) -> pa.RecordBatch:
    columns = [pa.array(part, pa.int32()), pa.array([kind] * len(part), pa.int32()), pa.array(blocks, pa.binary())]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array([t] * len(part), pa.int64()) for t in totals or [None] * 4)], names=["part", "kind", "block", *"abcd"])


def _dealt(kind: int, keys: list[np.ndarray], values: list[np.ndarray], parts: int, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Sorted n-grams in blocks for the parts of the model that they belong to."""
    part = (_place(keys) * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    columns, part = [c[order].astype(np.uint64) for c in (*keys, *values)], part[order]
    edges = np.flatnonzero(_changes([part])) if len(part) else []
    for start, end in zip(edges, [*edges[1:], len(part)], strict=False):
        for a in range(start, end, most):
            yield _rows(kind, [int(part[a])], [_pack([c[a : min(a + most, end)] for c in columns])])


def _save(folder: str, name: str, hashes: np.ndarray, values: list[np.ndarray]) -> None:
    """Write a table from hashes to rows of values.

    The first bits of a hash name a bucket of about ten, and the next 32 are kept in it: an n-gram that the model doesn't
    have is taken for another with a chance of about 2**-28. Each distinct row of values is written once and has a code:
    one byte, where few n-grams need a longer one.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    bits = max(1, (len(hashes) >> 4).bit_length())
    buckets = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.uint32)
    _, first, code, n = np.unique(_hash([v.astype(np.uint64) for v in values]), return_index=True, return_inverse=True, return_counts=True)
    frequent = np.argsort(-n, kind="stable")
    first = first[frequent]
    code = np.argsort(frequent)[code[order]].astype(np.min_scalar_type(len(first)))
    rare = np.flatnonzero(code >= 255)
    rare = np.stack([rare, code[rare]]).astype(np.uint32)
    if rare.nbytes < len(code) * (code.itemsize - 1):
        code = np.minimum(code, 255).astype(np.uint8)
    else:
        rare = rare[:, :0]
    for kind, array in (("buckets", buckets), ("rest", (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)), ("codes", code), ("rare", rare),
                        ("values", np.stack([v[first] for v in values], 1).astype(np.int64))):
        write_file(f"{folder}/{name}", f"{TaskContext.get().partitionId():06}.{kind}", lambda out, array=array: out.write(array.tobytes()))


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the few numbers that hold for the whole corpus."""

    folder: str
    order: int
    parts: int
    discounts: tuple[tuple[float, float, float], ...]  # by length of the n-gram: for counts of 1, 2, and 3 or more
    tokens: int
    types: int
    continuations: int  # sum of the single words' adjusted counts
    single: tuple[int, int, int]  # words with an adjusted count of 1, 2, and 3 or more


def discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many n-grams occur once, twice, three and four times.

    Where a corpus is too small for these to be defined, or a value would leave [0, count], it is 0.5.
    """
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    found = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] and y else -1.0 for k in range(3)]
    return tuple(d if 0 < d <= k + 1 else 0.5 for k, d in enumerate(found))


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count the n-grams of ``docs`` (text) of up to ``order`` words, at least two, and write the model.

    A null or empty text is one end token. Nothing is pruned: the arrays grow with the corpus. Without any text, every
    word is as unknown as the next.
    """
    spark = docs.sparkSession
    folder, parts = new_folder(spark, "ngrams"), int(spark.conf.get("spark.sql.shuffle.partitions"))

    form = "part int, kind int, block binary, a bigint, b bigint, c bigint, d bigint"

    def held(batches: Iterator[pa.RecordBatch], size: int, most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of many texts at once, and where n-grams of ``size`` words end."""
        blocks: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for a, b in text_blocks(batch.column("text")):
                tokens, _, real = _tokens(batch.column("text").slice(a, b - a), size)
                blocks.append((tokens, real))
                if sum(len(x[0]) for x in blocks) > most:
                    tokens, real = (np.concatenate(c) for c in zip(*blocks, strict=True))
                    blocks.clear()
                    yield tokens, np.flatnonzero(real)
        if blocks:
            tokens, real = (np.concatenate(c) for c in zip(*blocks, strict=True))
            yield tokens, np.flatnonzero(real)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in held(batches, 1):
            distinct, n = np.unique(tokens, return_counts=True)
            yield from _dealt(GRAMS, [distinct], [n], parts)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [b.as_py() for batch in batches for b in batch.column("block")]
        if blocks:
            (word,), (n,) = _merged(blocks, 1)
            rank = np.empty(len(word), np.int64)
            rank[np.argsort(-n, kind="stable")] = np.arange(len(word))
            part = TaskContext.get().partitionId()
            _save(folder, "words", _hash([word]), [(rank + 2) * parts + part])  # no word has 0 or 1
            yield _rows(GRAMS, [part], [None])

    texts = docs.select("text")
    texts.mapInArrow(words, form).repartitionById(parts, F.col("part")).mapInArrow(number, form).count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, end in held(batches, order):
            numbers = _numbers(folder, parts, tokens)
            grams, n = _grouped([numbers[end - order + 1 + k] for k in range(order)], [np.ones(len(end), np.int64)])
            yield from _dealt(GRAMS, grams, n, parts)

    def store(size: int):
        """Write the n-grams of ``size`` words and the contexts they leave; pass on sums for the next shorter ones."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks: dict[int, list[bytes]] = {CONTEXTS: [], GRAMS: []}
            for batch in batches:
                kinds = batch.column("kind").to_numpy()
                yield batch.filter(pa.array(kinds >= TOTALS))  # these only pass through, to the last step
                for kind, block in zip(kinds, batch.column("block"), strict=True):
                    if kind < TOTALS:
                        blocks[kind].append(block.as_py())
            if blocks[CONTEXTS]:
                word, sums = _merged(blocks[CONTEXTS], 1)
                _save(folder, "contexts-1", _hash(word), sums)
            if not blocks[GRAMS]:
                return
            keys, values = _merged(blocks[GRAMS], size)
            adjusted, raw = values[0], values[-1]
            _save(folder, f"grams-{size}", _hash(keys), [adjusted, raw] if size == 1 else [adjusted])
            here = [TaskContext.get().partitionId()]
            yield _rows(TOTALS + size, here, [None], [int((adjusted == k).sum()) for k in (1, 2, 3, 4)])
            if size == 1:
                yield _rows(TOTALS, here, [None], [int(x) for x in (adjusted.sum(), raw.sum(), len(raw), (adjusted > 2).sum())])
                return
            at = np.flatnonzero(_changes(keys[:-1]))
            left, sums = [k[at] for k in keys[:-1]], [np.add.reduceat(v.astype(np.int64), at) for v in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2)]
            if size > 2:
                _save(folder, f"contexts-{size - 1}", _hash(left), sums)
            else:
                yield from _dealt(CONTEXTS, left, sums, parts)
            yield from _dealt(GRAMS, *_grouped(keys[1:], [np.ones(len(raw), np.int64), raw]), parts)

        return run

    rows = texts.mapInArrow(count, form)
    for size in range(order, 0, -1):
        rows = rows.repartitionById(parts, F.col("part")).mapInArrow(store(size), form)
    totals = {r["kind"] - TOTALS: [r[c] or 0 for c in "abcd"] for r in rows.groupBy("kind").agg(*[F.sum(c).alias(c) for c in "abcd"]).collect()}
    everything, once = totals.get(0, [0] * 4), totals.get(1, [0] * 4)
    return Model(folder, order, parts, tuple(discounts(totals.get(k, [0] * 4)) for k in range(1, order + 1)),
                 everything[1], everything[2], everything[0], (once[0], once[1], everything[3]))


@cache
def _mapped(folder: str, part: int, width: int) -> tuple[np.ndarray, ...] | None:
    path = f"{local_path(folder)}/{part:06}"
    os.stat(os.path.dirname(path))  # a machine that can't see the shared folder must fail, not score by an empty model
    if not os.path.exists(f"{path}.rest"):  # no n-gram lies in this part
        return None
    rest = np.memmap(f"{path}.rest", np.uint32, "r")
    code = f"u{os.path.getsize(f'{path}.codes') // len(rest)}"
    return tuple(np.asarray(a) for a in (np.memmap(f"{path}.buckets", np.uint32, "r"), rest, np.memmap(f"{path}.codes", code, "r"),
                                         np.fromfile(f"{path}.rare", np.uint32).reshape(2, -1), np.fromfile(f"{path}.values", np.int64).reshape(-1, width)))


def _search(buckets: np.ndarray, rest: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the table has, and where these stand."""
    bits = (len(buckets) - 1).bit_length() - 1
    bucket, wanted = hashes >> np.uint64(64 - bits), (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    at, end = buckets[bucket].astype(np.int64), buckets[bucket + np.uint64(1)].astype(np.int64)
    step = 1 << int((end - at).max()).bit_length() >> 1
    while step:  # halve all buckets at once
        ahead = at + step
        at += step * ((ahead <= end) & (rest[np.minimum(ahead, len(rest)) - 1] < wanted))
        step >>= 1
    found = (at < end) & (rest[np.minimum(at, len(rest) - 1)] == wanted)
    return found, at[found]


def _look_up(folder: str, parts: int, name: str, words: list[np.ndarray], width: int) -> np.ndarray:
    """Values of the n-grams ``words``, 0 for those that the model doesn't have. Sorted first, so that reads go forward."""
    hashes, place = _hash(words), _place(words)
    order = np.argsort(place << np.uint64(32) | hashes >> np.uint64(32))
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    asked, part = hashes[order][new], (place[order][new] * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    back = np.empty(len(order), np.int64)
    back[order] = np.cumsum(new) - 1
    out = np.zeros((len(asked), width), np.int64)
    edges = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(asked)], strict=True):
        if (table := _mapped(f"{folder}/{name}", int(part[a]), width)) is not None:
            buckets, rest, codes, rare, values = table
            found, at = _search(buckets, rest, asked[a:b])
            code = codes[at]
            if rare.size:
                long = code == 255
                code = code.astype(np.uint32)
                code[long] = rare[1][np.searchsorted(rare[0], at[long])]
            out[a:b][found] = values[code]
    return out[back]


def _numbers(folder: str, parts: int, tokens: np.ndarray) -> np.ndarray:
    """The model's number of each token: 0 if training had none such, 1 for the start of a text."""
    distinct, back = np.unique(tokens, return_inverse=True)
    numbers = _look_up(folder, parts, "words", [distinct], 1)[:, 0].astype(np.uint64)
    numbers[distinct == BEGIN] = 1
    return numbers[back]


def _log_probabilities(model: Model, tokens: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each real token, and its count in training."""

    def discount(level: int, n: np.ndarray) -> np.ndarray:
        return np.array([0.0, *model.discounts[level - 1]])[np.minimum(n, 3)]

    def look_up(name: str, words: list[np.ndarray], width: int) -> np.ndarray:
        if not model.tokens:  # a model of no texts has no files
            return np.zeros((len(words[0]), width), np.int64)
        return _look_up(model.folder, model.parts, name, words, width)

    at = np.flatnonzero(real)
    tokens = _numbers(model.folder, model.parts, tokens) if model.tokens else tokens
    adjusted, raw = look_up("grams-1", [tokens[at]], 2).T
    total = max(1, model.continuations)
    spare = sum(d * n for d, n in zip(model.discounts[0], model.single, strict=True)) if model.continuations else 1.0
    chance = (adjusted - discount(1, adjusted)) / total + spare / total / (model.types + 1)
    for size in range(2, model.order + 1):
        words = [tokens[at - size + 1 + k] for k in range(size)]
        n = look_up(f"grams-{size}", words, 1)[:, 0]
        sums, once, twice, more = look_up(f"contexts-{size - 1}", words[:-1], 4).T
        d1, d2, d3 = model.discounts[size - 1]
        with np.errstate(invalid="ignore", divide="ignore"):
            mixed = (n - discount(size, n) + (d1 * once + d2 * twice + d3 * more) * chance) / sums
        chance = np.where(sums > 0, mixed, chance)
    return np.log10(chance), raw


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text, so 10 ** (-score / n_tokens) is its perplexity.
    ``base_score`` is that of single words with add-one smoothing, and ``n_known`` counts the tokens seen in
    training. The end token counts as one. A null text is empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column("text")):
                part = batch.slice(a, b - a)
                tokens, start, real = _tokens(part.column("text"), model.order)
                log, seen = _log_probabilities(model, tokens, real)
                first = start - np.arange(len(start)) * (model.order - 1)
                base = np.log10((seen + 1) / (model.tokens + model.types + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first, append=len(log))), pa.array(np.add.reduceat((seen > 0).astype(np.int64), first)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(log, first))],
                    names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, n_known bigint, base_score double, score double")
