"""Word and n-gram hashes of whole Arrow text columns, computed with numpy inside tasks.

A word's hash is the sum of one random 64-bit value per byte times a power of its place in the word,
so all words of a block of texts are hashed in a few vector operations. Equal words always get equal
hashes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000  # text hashed at once; a longer single text is a block of its own

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = [0x20, *range(0x09, 0x0E)]


def byte_values(separators: list[int], fold: bool = True) -> np.ndarray:
    """One random value per byte, A-Z as a-z if ``fold``; separators have 0."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if fold:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


SPACED = byte_values(_SPACE)  # words end at ASCII white space
CASED = byte_values(_SPACE, fold=False)  # the same, and case counts
LETTERS = byte_values([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])  # letters, digits, non-ASCII


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, step, np.uint64)])) for step in (_STEP, _STEP_INVERSE))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 (a one-to-one map)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each, so that working memory doesn't follow the batch size."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right")))
        yield first, last
        first = last


def hash_words(texts: pa.Array, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and the first word's index of each text (one more at the end).

    A null has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body is not None and body.size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = (values != 0)[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    start[edges] = inside[edges]
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    powers, inverses = _powers(1 << max(16, (len(data) - 1).bit_length()))
    weighed = values[data]
    weighed *= powers[: len(data)]
    return mix(np.add.reduceat(weighed, starts) * inverses[starts]), np.searchsorted(starts, bounds)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word; runs may cross texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out *= _STEP
        out += words[k : len(words) - size + 1 + k]
    return mix(out)


def hash_spans(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of words from ``start`` to before ``end``; equal runs have equal hashes wherever they stand."""
    powers, inverses = _powers(1 << max(16, len(words).bit_length()))
    upto = np.concatenate([[np.uint64(0)], np.cumsum(mix(words) * powers[: len(words)], dtype=np.uint64)])
    return mix((upto[end] - upto[start]) * inverses[start])


def window_bounds(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, the first window and the one after the last that lie wholly inside it."""
    return first[:-1], np.maximum(first[:-1], first[1:] - size + 1)
