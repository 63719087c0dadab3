"""Ingestion and streaming jobs over the raw provenance log in folder ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import work_path
from tessera.sources import ingest
from tessera.sources.tables import Tables, table_path
from tessera.streaming import links as st


def ingest_provenance_links_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_links(spark, table_path(base, "prov_links"), work_path(spark, "ingest_links", base))


def ingest_provenance_nodes_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest.ingest_nodes(spark, table_path(base, "prov_nodes"), work_path(spark, "ingest_nodes", base))


def stream_link_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the hourly-count stream to the end of the available log, then read the upserted counts."""
    root = work_path(spark, "stream_link_counts", base)
    st.run_link_counts(spark, table_path(base, "prov_links"), root + "/checkpoint", root + "/counts")
    return st.current_counts(spark, root + "/counts")


def stream_suspicious_links_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the alert stream to the end of the available log, then read the alert table."""
    root = work_path(spark, "stream_suspicious_links", base)
    st.run_suspicious_links(spark, table_path(base, "prov_links"), Tables(spark, base).ioc_entries,
                            root + "/checkpoint", root + "/alerts")
    return st.current_alerts(spark, root + "/alerts")
