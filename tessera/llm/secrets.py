"""Find credentials in texts: fixed formats, and values after a credential word that are hard to guess.

How hard a value is to guess is the cost of its cheapest split into words, dates, repeats, keyboard walks
and characters tried one by one, in powers of ten. ``password: changeme`` is cheap and no secret;
``password: vK9#qLw2`` is one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.spelling import count_words

LEAST_COST = 8.0  # powers of ten of guesses from which a value counts as secret
SPLIT_COST = log10(2)  # of each further part
PIECE_CHARS = 24  # longest word, date, repeat unit or walk that is looked for at once

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CONTEXT = re.compile(
    r"""(?<![^\W_])(?:pass(?:word|wd|phrase|code)|pwd|secret(?:[_ -](?:access[_ -])?key)?|token|credentials?|api[_ -]?key|bearer)\b["']?(?:[\x20\t]*+(?:[:=]|\bis\b)|(?<=bearer))[\x20\t]*+["']?([^\s"'<>]+)""",
    re.I | re.A)
#: Values that name a place where the secret is kept: variables, templates, and addresses without a login.
REFERENCE = re.compile(r"\$[({A-Za-z_]|\{\{|%\w+%|[A-Za-z][A-Za-z0-9+.-]*://[^\s/@]*(?:/[^@]*)?$")
HINT = re.compile(r"pass|pwd|secret|token|credential|api|bearer", re.I | re.A)

CORPUS_WORDS = 20_000  # most frequent words of the texts that count as known

#: Frequent parts of passwords and placeholders, the most frequent first. The words of the texts come after them.
WORDS = """password qwerty admin welcome letmein secret monkey dragon master login princess sunshine football
shadow baseball superman hello freedom whatever trustno love summer winter spring autumn test user guest root
default change changeme example sample dummy placeholder your here none null true false token key pass access
api value string insert enter redacted hidden xxx abc the and for my new old company server database""".split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?)?|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)[0-9]{2}")


def word_ranks(words: list[str]) -> dict[str, int]:
    """Ranks of the parts of passwords, and then of ``words``, the most frequent first."""
    return {word: k + 1 for k, word in enumerate(dict.fromkeys([*WORDS, *words]))}


def _each(char: str) -> float:
    """Cost of one character tried on its own."""
    return log10(10 if char.isdigit() else 26 if char.isalpha() else 33)


def _pieces(value: str, i: int, ranks: Mapping[str, int]) -> Iterator[tuple[int, float]]:
    """Ends and costs of the known patterns that begin at ``i``."""
    lower = value[i : i + PIECE_CHARS].lower()
    plain = lower.translate(str.maketrans("013457@$", "oieastas"))
    for n in range(3, len(lower) + 1):
        for form, more in ((lower[:n], 0.0), (plain[:n], log10(4))):
            if rank := ranks.get(form):
                yield i + n, log10(rank) + 0.5 + more + (log10(2) if value[i : i + n] != lower[:n] else 0)
                break
    if date := DATE.match(value, i):
        yield date.end(), log10(365 * 60) if date.end() - i > 4 else log10(120)
    for row in KEY_ROWS:
        for keys in (row, row[::-1]):
            if (at := keys.find(lower[0])) >= 0:
                n = next((k for k in range(1, len(lower)) if keys[at + k : at + k + 1] != lower[k]), len(lower))
                if n >= 3:
                    yield i + n, log10(10 * len(KEY_ROWS) * n)
    for n in range(1, PIECE_CHARS // 2 + 1):
        unit, end = value[i : i + n], i + n
        while len(unit) == n and value.startswith(unit, end):
            end += n
        if end >= i + max(3, 2 * n):
            yield end, sum(map(_each, unit)) + log10((end - i) // n)


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Powers of ten of guesses for the cheapest split of ``value``; 0 for an empty one."""
    best = [0.0] + [float("inf")] * len(value)
    reach = 0  # a repeat that covers what follows is not looked for again from inside
    for i in range(len(value)):
        best[i + 1] = min(best[i + 1], best[i] + _each(value[i]))
        if i < reach:
            continue
        for end, cost in _pieces(value, i, ranks):
            best[end] = min(best[end], best[i] + cost + SPLIT_COST)
            if end - i > 4 * PIECE_CHARS:
                reach = end - PIECE_CHARS
    return best[-1]


def secret_spans(text: str, ranks: Mapping[str, int]) -> list[tuple[int, int, str, float | None]]:
    """(start, end, kind, guess cost) of each secret, by start and then kind; only values in context have a cost."""
    found = []
    if HINT.search(text):
        found += [(m.start(), 0, m.end(), "assign", None) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        starts, ends = [f[0] for f in found], [f[2] for f in found]
        for m in CONTEXT.finditer(text):
            before = bisect_right(starts, m.start(1)) - 1
            if before >= 0 and m.start(1) < ends[before] or REFERENCE.match(m[1]):
                continue
            value = m[1].rstrip(".,;:!?)]}")
            if value and (cost := guess_cost(value, ranks)) >= LEAST_COST:
                found.append((m.start(1), 3, m.start(1) + len(value), "guarded", cost))
    found += [(m.start(), 1, m.end(), "access", None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex", None) for m in HEX.finditer(text)]
    return [(start, end, kind, cost) for start, _, end, kind, cost in sorted(found, key=lambda x: x[:3])]


def find_secrets(docs: DataFrame, words: list[str] | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans`` with start, end (exclusive), kind and cost.

    Kinds: ``assign`` (a credential word, a sign and a value of 12 characters or more), ``access`` (cloud
    access keys), ``hex`` (16 digits or more) and ``guarded`` (any other value after a credential word that
    is hard to guess; plain words aren't). Places are in code points. A null text has no spans. Repeated rows
    get repeated results; other columns are ignored.

    ``words`` are those that a guesser knows, the most frequent first. By default they are the ``CORPUS_WORDS`` most
    frequent ones of ``docs``.
    """
    if words is None:
        frequent = count_words(docs, least_chars=3).orderBy(F.desc("n"), "word").limit(CORPUS_WORDS)
        words = [r.word for r in frequent.collect()]
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(words))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("cost", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind", "cost"), s, strict=True)) for s in secret_spans(text.as_py() or "", ranks.value)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<start: int, end: int, kind: string, cost: double>>")
