"""Structured Streaming over the provenance log.

A redelivered record can arrive days late (and some event times lie before
the log week), and no record may be dropped or counted twice. The hourly
counts therefore keep every seen ``link_id`` in the state store, without a
watermark; RocksDB holds that state on disk and in checkpoints rather than in
executor heap. The alerts, which are few, are compared with those already
written. Both outputs are overwritten batch by batch, so a restart from the
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.matching import substring_matches
from tessera.operators.provenance import distinct_iocs, norm
from tessera.session import path_exists
from tessera.sources.tables import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERTS = ("link_id long, host string, source string, target string, relation string, event_time timestamp, "
          "matched_iocs array<string>, batch_id long")


def use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def source_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path: a folder as is, a single file as a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_link_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The log as a stream; ``max_files`` limits the files of one micro-batch."""
    reader = spark.readStream.schema(SCHEMAS["prov_links"])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source_path(spark, path))


# ----------------------------------------------------------- hourly counts

def hourly_count_stream(links: DataFrame) -> DataFrame:
    """Running distinct-record counts per (host, hour of event time, normalised relation)."""
    d = links.dropDuplicates(["link_id"])
    return d.groupBy("host", F.date_trunc("hour", "event_time").alias("hour"), norm("relation").alias("relation")).agg(
        F.count(F.lit(1)).alias("n"))


def run_link_counts(spark: SparkSession, source: str, checkpoint: str, result: str, max_files: int | None = None) -> None:
    """Process everything available, upserting counts into ``result`` (one partition per micro-batch)."""
    use_rocksdb_state(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(result))

    q = (hourly_count_stream(read_link_stream(spark, source, max_files)).writeStream.outputMode("update")
         .foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_counts(spark: SparkSession, result: str) -> DataFrame:
    """The upserted table: for each key the count of its latest batch."""
    r = spark.read.parquet(result)
    w = Window.partitionBy("host", "hour", "relation").orderBy(F.col("batch_id").desc())
    return r.withColumn("_k", F.row_number().over(w)).filter("_k = 1").select("host", "hour", "relation", "n")


# ------------------------------------------------------- suspicious links

def suspicious_links(links: DataFrame, iocs: DataFrame) -> DataFrame:
    """Records with an indicator inside the lower-cased source or target, once per link_id."""
    ends = links.select("link_id", F.explode(F.array(F.lower("source"), F.lower("target"))).alias("end"))
    matched = substring_matches(ends, "end", distinct_iocs(iocs), "ioc").groupBy("link_id").agg(
        F.array_sort(F.collect_set("ioc")).alias("matched_iocs"))
    return links.join(matched, "link_id").dropDuplicates(["link_id"]).select(
        "link_id", "host", "source", "target", norm("relation").alias("relation"), "event_time", "matched_iocs")


def run_suspicious_links(spark: SparkSession, source: str, iocs: DataFrame, checkpoint: str, alerts: str,
                         max_files: int | None = None) -> None:
    """Write the alerts of everything available, one partition per micro-batch.

    A repeated batch overwrites its own partition, and a record that an earlier batch has reported is left out, so
    each is reported once.
    """
    def report(batch: DataFrame, batch_id: int) -> None:
        found = suspicious_links(batch, iocs)
        if path_exists(batch.sparkSession, alerts):
            earlier = batch.sparkSession.read.schema(ALERTS).parquet(alerts).filter(F.col("batch_id") != batch_id)
            found = found.join(earlier.select("link_id"), "link_id", "left_anti")
        (found.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts))

    q = (read_link_stream(spark, source, max_files).writeStream.foreachBatch(report)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(alerts).drop("batch_id")


# Reference SQL (DuckDB dialect): the batch result each finished stream must equal.
STREAM_LINK_COUNTS_SQL = """
SELECT host, date_trunc('hour', event_time) AS hour, lower(trim(relation)) AS relation, count(DISTINCT link_id) AS n
FROM prov_links GROUP BY ALL
"""

STREAM_SUSPICIOUS_LINKS_SQL = """
WITH l AS (SELECT DISTINCT link_id, host, source, target, relation, event_time FROM prov_links),
  i AS (SELECT DISTINCT ioc FROM ioc_entries),
  m AS (SELECT l.link_id, list_sort(list(DISTINCT i.ioc)) AS matched_iocs FROM l JOIN i
        ON contains(lower(l.source), i.ioc) OR contains(lower(l.target), i.ioc) GROUP BY l.link_id)
SELECT l.link_id, l.host, l.source, l.target, lower(trim(l.relation)) AS relation, l.event_time, m.matched_iocs
FROM l JOIN m USING (link_id)
"""
