"""Quality rules for documents: repetition inside a text, and lines that a host repeats across its documents.

A line is boilerplate when more than ``MOST_TEXTS`` different texts of one host carry it. Lines are compared
without case, digits and spacing. Copies and near copies of a text count once, so that what only they share
isn't boilerplate and a later step can keep one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.sizes import broadcast_small
from tessera.llm.near_duplicates import THRESHOLD, connected_components
from tessera.llm.rows import row_key
from tessera.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5  # words of a repeated passage

LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated passages
MOST_TEXTS = 20  # different texts of a host that may share a line
BAND_HASHES, BANDS = 3, 16  # a pair with a similarity of 0.8 shares no band with a chance of 1e-5
LEAST_LEFT = 30  # percent of a text's characters that must be left without its boilerplate


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Nd}]+", " "))


def _windows(words: Column) -> Column:
    """Hashes of the passages of ``WINDOW`` words; null for fewer words."""
    return F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line; ``n_repeat_words`` the words in
    windows of five that the text holds twice or more, the first time included. A null text has no words.
    """
    text, words, windows, places = F.col("text"), F.col("words"), F.col("windows"), F.col("places")
    ranked = F.col("ranked")
    twice = lambda x, k: F.coalesce(F.get(ranked, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(ranked, k + 1)["h"] == x["h"], F.lit(False))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"), _lines(text).alias("lines"))
        .select("doc_id", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
                F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
                (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                _windows(words).alias("windows"))
        .withColumn("ranked", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("places", F.sort_array(F.transform(F.filter(
            F.transform(ranked, lambda x, k: F.struct(x["i"].alias("i"), twice(x, k).alias("twice"))), lambda x: x["twice"]), lambda x: x["i"])))
        .withColumn("covered", F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW)))))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                F.coalesce(F.aggregate("covered", F.lit(0).cast("bigint"), lambda n, x: n + x), F.lit(0).cast("bigint")).alias("n_repeat_words"))
    )


def _passages(texts: DataFrame) -> DataFrame:
    """(copy, passages): hashes of each text's distinct passages; null for a text of fewer words."""
    return (texts.select("copy", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"))
            .select("copy", F.array_distinct(F.transform(_windows(F.col("words")), lambda h: F.hash(h))).alias("passages")))


def near_copies(texts: DataFrame) -> DataFrame:
    """Classes of near copies among ``texts`` (copy, text), where ``copy`` is a hash of the text: node, component.

    Texts without a near copy have no row. MinHash values of the texts' passages of ``WINDOW`` words propose links,
    each to the first and the last text of a band; those with a Jaccard similarity of ``THRESHOLD`` hold, and linked
    texts are one class. Only the values are shuffled for all texts; passages are for those in a proposed link.
    """
    # explode_outer: for explode, Spark would find the passages once more to leave out empty lists
    signed = (_passages(texts).select("copy", F.explode_outer("passages").alias("passage")).where("passage is not null")
              .groupBy("copy").agg(*[F.min(F.xxhash64("passage", F.lit(k))).alias(f"h{k}") for k in range(BAND_HASHES * BANDS)]))
    bands = cut_lineage(signed.select("copy", F.explode(F.array(*[
        F.xxhash64(F.lit(b), *[f"h{b * BAND_HASHES + k}" for k in range(BAND_HASHES)]) for b in range(BANDS)])).alias("band")))
    heads = bands.groupBy("band").agg(F.array(F.min("copy"), F.max("copy")).alias("heads"), F.count("*").alias("n")).where("n > 1")
    pairs = cut_lineage(bands.join(heads, "band").select("copy", F.explode("heads").alias("head")).where("copy != head").select(
        F.least("copy", "head").alias("copy"), F.greatest("copy", "head").alias("head")).distinct())
    proposed = broadcast_small(pairs.select(F.explode(F.array("copy", "head")).alias("copy")).distinct())
    held = cut_lineage(_passages(texts.join(proposed, "copy")).groupBy("copy").agg(F.first("passages").alias("passages")))
    both = F.size(F.array_intersect("passages", "head_passages"))
    links = (pairs.join(held, "copy").join(held.select(F.col("copy").alias("head"), F.col("passages").alias("head_passages")), "head")
             .where(both >= THRESHOLD * (F.size("passages") + F.size("head_passages") - both)))
    return connected_components(links.select(F.col("copy").alias("a"), F.col("head").alias("b")))


def common_lines(docs: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """Boilerplate per document (doc_id, text, source): doc_id, lines (hashes), chars (how many the lines' words have).

    Only documents with boilerplate have a row. Documents without a source form one host.
    """
    lines = (
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("copy"),
                    F.explode_outer(F.transform(_lines(F.coalesce("text", F.lit(""))), lambda x: F.struct(_normal(x).alias("line"), F.length(F.regexp_replace(x, BLANK, "")).alias("chars")))).alias("l")).where("l is not null")
        .select("doc_id", "host", "copy", F.xxhash64("l.line").alias("line"), "l.chars"))
    def shared(lines: DataFrame, copy: str) -> DataFrame:
        frequent = lines.groupBy("host", "line").agg(F.count_distinct(copy).alias("texts")).where(F.col("texts") > most_texts)
        return lines.join(broadcast_small(frequent.select("host", "line")), ["host", "line"])

    # only texts with a line that enough others have too are compared with each other
    lines = cut_lineage(shared(lines, "copy"))
    texts = docs.select(F.xxhash64("text").alias("copy"), "text").join(broadcast_small(lines.select("copy").distinct()), "copy")
    classes = near_copies(texts).withColumnRenamed("node", "copy")
    lines = lines.join(classes, "copy", "left").withColumn("class", F.coalesce("component", "copy"))
    return shared(lines, "class").groupBy("doc_id").agg(F.collect_set("line").alias("lines"), F.sum("chars").alias("chars"))


def _judged(docs: DataFrame, common: DataFrame, least_left: int) -> DataFrame:
    common = common.select(F.col("doc_id").alias("common_id"), F.col("chars").alias("boilerplate_chars"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = 100 * F.col("boilerplate_chars") > (100 - least_left) * F.col("word_chars")
    return (text_statistics(docs).join(common, F.col("doc_id").eqNullSafe(F.col("common_id")), "left").drop("common_id")
            .withColumn("boilerplate_chars", F.coalesce("boilerplate_chars", F.lit(0).cast("bigint")))
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted))


def judge_documents(docs: DataFrame, most_texts: int = MOST_TEXTS, least_left: int = LEAST_LEFT) -> DataFrame:
    """``text_statistics`` with base_failed, boilerplate_chars and kept, for ``docs`` (doc_id, text, source).

    A text fails when it has under ten words, or over a fifth of them in repeated passages. It is also
    rejected when boilerplate leaves less than ``least_left`` percent of its characters. Rows that repeat a
    doc_id are judged on their own statistics and their common boilerplate. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "source")
    return _judged(docs, common_lines(docs, most_texts), least_left)


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents, and without boilerplate lines in the others; all columns kept.

    Rows without a doc_id, or with a repeated one, are judged by their own texts.
    """
    key = row_key("source", "text")
    keyed = docs.select(key.alias("doc_id"), "text", "source")
    common = cut_lineage(common_lines(keyed))
    # written down first: a filter would be pushed below the statistics and compute them again for each word
    judged = cut_lineage(_judged(keyed, common, LEAST_LEFT).select("doc_id", "kept")).where("kept").select("doc_id").distinct()
    # the document's own columns stay together, so that their names meet no others
    rows = docs.select(key.alias("doc_id"), F.struct(*docs.columns).alias("row")).join(judged, "doc_id", "left_semi").join(
        common.select("doc_id", "lines"), "doc_id", "left")
    left = F.array_join(F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("lines", F.xxhash64(_normal(x)))), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(left)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
