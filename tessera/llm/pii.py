"""Find and redact personal data with Spark's own string functions.

A pattern per kind proposes spans, a check (number ranges, digit counts, the Luhn sum, the mod-97 remainder)
confirms them, and words shortly before a span raise its score. Spans that reach ``LEAST_SCORE`` count.
Confirmed e-mail addresses, IP addresses, card and international phone numbers reach it on their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 60
CONTEXT_SCORE = 40
CONTEXT_CHARS = 40  # before a span that are searched for context words, not counting earlier matches


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    n = F.length(digits)
    return F.when(n.between(14, 19), F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0).otherwise(False)


def _mod_97(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks, what every text that holds it contains, and what confirms it."""

    name: str
    pattern: str  # possessive, so that a long run of characters is passed over once
    hint: str
    check: Callable[[Column], Column]
    score: int
    context: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 90, "mail|contact"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"), 60, r"\bip\b|address|host"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", _luhn, 70, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), 70, "phone|tel|call|mobile"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b", r"[A-Z]{2}[0-9]{2}", _mod_97, 80, "iban|account|konto"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         lambda v: F.lit(True), 40, r"\bssn\b|social security"),
    Kind("local_phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])", r"[0-9]{3}[.-][0-9]{4}",
         lambda v: F.lit(True), 40, "phone|tel|call|mobile|fax"),
)
BASE_KINDS = 4  # of KINDS that need no context

_SPAN = "array<struct<start: int, rank: int, end: int, score: int, kind: string>>"


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind, in code points. Text between matches gives their places."""
    pattern = F.lit(kind.pattern)
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))

    def add(acc: Column, part: Column) -> Column:
        start = acc["upto"] + F.length(part["gap"])
        last = lambda x: F.substring(x, -CONTEXT_CHARS, CONTEXT_CHARS)
        before = last(F.concat_ws(" ", acc["before"], last(part["gap"])))
        score = F.lit(kind.score) + F.when(F.lower(before).rlike(kind.context), CONTEXT_SCORE).otherwise(0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(part["value"])).alias("end"),
                        F.least(score, F.lit(100)).alias("score"), F.lit(kind.name).alias("kind"))
        good = part["value"].isNotNull() & kind.check(part["value"]) & (score >= LEAST_SCORE)
        return F.struct((start + F.coalesce(F.length(part["value"]), F.lit(0))).alias("upto"), before.alias("before"),
                        F.when(good, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    empty = F.array().cast(_SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("upto"), F.lit("").alias("before"), empty.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(text.rlike(kind.hint), found).otherwise(empty)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ``spans``, sorted by start and then by kind.

    A span has start, end (exclusive, in code points), kind and score. Spans of different kinds may overlap.
    A null text has none. Repeated rows get repeated results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sort_array(F.concat(*[_spans(text, k, kind) for k, kind in enumerate(KINDS)])).alias("spans"))


def redacted(text: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; a null stays null."""
    spans = F.sort_array(F.concat(*[_spans(text, k, kind) for k, kind in enumerate(KINDS)]))

    def add(acc: Column, span: Column) -> Column:
        apart = span["start"] >= acc["upto"]
        piece = F.concat(F.substring(text, acc["upto"] + 1, span["start"] - acc["upto"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(acc["upto"], span["end"]).alias("upto"),
                        F.when(apart, F.concat(acc["text"], piece)).otherwise(acc["text"]).alias("text"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), add,
                       lambda acc: F.concat(acc["text"], F.substring(text, acc["upto"] + 1, F.length(text))))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay."""
    return docs.withColumn("text", redacted(F.col("text")))
