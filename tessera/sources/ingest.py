"""Ingestion of raw provenance logs into clean, host-partitioned tables.

Both jobs read with the declared schema, remove redelivered copies,
normalise case, split valid rows from a quarantine table that records a
reason, and overwrite their outputs whole, so a rerun or a restart after a
stop produces the same tables without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.provenance import NODE_TYPES, RELATIONS, norm
from tessera.sources.tables import SCHEMAS


def read_raw(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def clean_links(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) for raw link records; one row per link_id in either table."""
    d = raw.dropDuplicates(["link_id"])
    rel, st, tt = norm("relation"), norm("source_type"), norm("target_type")
    reason = (
        F.when(~F.coalesce(rel.isin(RELATIONS), F.lit(False)), F.lit("unknown relation"))
        .when(~F.coalesce(st.isin(NODE_TYPES), F.lit(False)), F.lit("unknown source type"))
        .when(F.col("target_type").isNotNull() & ~tt.isin(NODE_TYPES), F.lit("unknown target type"))
    )
    tagged = d.withColumn("_reason", reason)
    clean = tagged.filter(F.col("_reason").isNull()).select(
        "link_id", "host", "source", "target", "link_key", rel.alias("relation"), st.alias("source_type"),
        tt.alias("target_type"), "event_time", "ingest_time", "detail")
    bad = tagged.filter(F.col("_reason").isNotNull()).select("link_id", F.col("_reason").alias("reason"))
    return clean, bad


def clean_nodes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per (host, node_id) with a single valid normalised type."""
    t = norm("node_type")
    valid_t = F.when(t.isin(NODE_TYPES), t)
    g = raw.groupBy("host", "node_id").agg(
        F.collect_set(valid_t).alias("_types"), F.min("first_seen").alias("first_seen"))
    n = F.size("_types")
    clean = g.filter(n == 1).select("host", "node_id", F.element_at("_types", 1).alias("node_type"), "first_seen")
    bad = g.filter(n != 1).select(
        "host", "node_id", F.when(n == 0, "no valid type").otherwise("conflicting types").alias("reason"))
    return clean, bad


def _by_host(df: DataFrame) -> DataFrame:
    """Rows of a host close together, in as many partitions as its size needs, so that hosts get few and full files."""
    return df.hint("rebalance", "host")


def ingest_links(spark: SparkSession, raw_path: str, out: str) -> DataFrame:
    """Write the clean link table (partitioned by host) and its quarantine under ``out``; return the clean table."""
    clean, bad = clean_links(read_raw(spark, raw_path, "prov_links"))
    _by_host(clean).write.mode("overwrite").partitionBy("host").parquet(out + "/links")
    bad.write.mode("overwrite").parquet(out + "/links_quarantine")
    return spark.read.schema(clean.schema).parquet(out + "/links").select(*clean.columns)


def ingest_nodes(spark: SparkSession, raw_path: str, out: str) -> DataFrame:
    clean, bad = clean_nodes(read_raw(spark, raw_path, "prov_nodes"))
    _by_host(clean).write.mode("overwrite").partitionBy("host").parquet(out + "/nodes")
    bad.write.mode("overwrite").parquet(out + "/nodes_quarantine")
    return spark.read.schema(clean.schema).parquet(out + "/nodes").select(*clean.columns)


# Reference SQL (DuckDB dialect) stating what the clean tables hold.
_REL = ", ".join(f"'{r}'" for r in RELATIONS)
_TYPES = ", ".join(f"'{t}'" for t in NODE_TYPES)

INGEST_LINKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM prov_links)
SELECT link_id, host, source, target, link_key, lower(trim(relation)) AS relation, lower(trim(source_type)) AS source_type,
       lower(trim(target_type)) AS target_type, event_time, ingest_time, detail
FROM d WHERE lower(trim(relation)) IN ({_REL}) AND lower(trim(source_type)) IN ({_TYPES})
  AND (target_type IS NULL OR lower(trim(target_type)) IN ({_TYPES}))
"""

INGEST_NODES_SQL = f"""
WITH g AS (SELECT host, node_id, list(DISTINCT lower(trim(node_type))) FILTER (WHERE lower(trim(node_type)) IN ({_TYPES})) AS ts,
                  min(first_seen) AS first_seen FROM prov_nodes GROUP BY host, node_id)
SELECT host, node_id, ts[1] AS node_type, first_seen FROM g WHERE len(ts) = 1
"""
