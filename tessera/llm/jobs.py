"""The corpus operators over whole tables: each job takes (spark, folder of tables) and returns a DataFrame.

Long outputs (token ids, texts, lists) are returned as counts and digests, so that two runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_bpe,
    decontamination,
    kneser_ney,
    near_duplicates,
    pii,
    quality,
    repeated_spans,
    secrets,
    sharding,
    token_records,
    warc,
)
from tessera.llm.storage import new_folder


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_round_trip_job(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    vocabulary = byte_bpe.load_vocabulary(spark)
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, base, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, counted by kind."""
    names = [kind.name for kind in pii.KINDS[: pii.BASE_KINDS]]
    found = pii.find_personal_data(_table(spark, base, "documents"))
    return found.select("doc_id", *[_count(n) for n in names],
                        _sha256(_listed(F.filter("spans", lambda s: s["rank"] < pii.BASE_KINDS))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def quality_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality.judge_documents(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_chars")


def benchmark_overlap_job(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with benchmark items."""
    found = decontamination.find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, counted by kind."""
    names = ["assign", "access", "hex"]
    found = secrets.find_secrets(_table(spark, base, "documents"))
    return found.select("doc_id", *[_count(n) for n in names],
                        _sha256(_listed(F.filter("spans", lambda s: s["kind"].isin(names)))).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def sharding_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of equally many rows, equal texts together."""
    return sharding.shard_documents(_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, base, "documents"))


def language_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them; the rest are held out."""
    docs = _table(spark, base, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def token_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of every document as binary records and read them back."""
    folder = new_folder(spark, "token-records")
    files = token_records.write_token_records(_table(spark, base, "documents"), folder)
    return token_records.read_token_records(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    return warc.derive_records(_table(spark, base, "pages"))


def repeated_spans_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the long passages that an earlier one has."""
    left = repeated_spans.drop_repeated_spans(_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))
