from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.plans import stream_jobs as sj
from tessera.sources import ingest
from tessera.sources.tables import Tables
from tessera.streaming import links as st


def test_ingest_links(spark, sf01):
    assert_same(sj.ingest_provenance_links_job(spark, sf01).select(
        "link_id", "host", "source", "target", "link_key", "relation", "source_type", "target_type",
        "event_time", "ingest_time", "detail"), duck(sf01), ingest.INGEST_LINKS_SQL)
    again = sj.ingest_provenance_links_job(spark, sf01)
    assert again.count() == again.select("link_id").distinct().count()


def test_ingest_nodes(spark, sf01):
    assert_same(sj.ingest_provenance_nodes_job(spark, sf01).select("host", "node_id", "node_type", "first_seen"),
                duck(sf01), ingest.INGEST_NODES_SQL)


def test_quarantine_reasons(spark, sf01):
    t = Tables(spark, sf01)
    clean, bad = ingest.clean_links(t.prov_links)
    n = t.prov_links.select("link_id").distinct().count()
    assert clean.count() + bad.count() == n
    assert bad.filter(F.col("reason").isNull()).count() == 0
    cn, bn = ingest.clean_nodes(t.prov_nodes)
    assert {r.reason for r in bn.collect()} <= {"no valid type", "conflicting types"}


def _split_source(spark, sf01, tmp_path):
    src = str(tmp_path / "log")
    links = Tables(spark, sf01).prov_links
    first = links.filter(F.col("ingest_time") < "2026-03-05")
    second = links.filter(F.col("ingest_time") >= "2026-03-05")
    first.repartition(3).write.parquet(src)
    return src, second


def test_stream_counts_restart(spark, sf01, tmp_path):
    src, second = _split_source(spark, sf01, tmp_path)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "counts")
    st.run_link_counts(spark, src, ck, out)
    second.repartition(3).write.mode("append").parquet(src)
    st.run_link_counts(spark, src, ck, out)
    st.run_link_counts(spark, src, ck, out)
    assert_same(st.current_counts(spark, out), duck(sf01), st.STREAM_LINK_COUNTS_SQL)


def test_stream_alerts_restart(spark, sf01, tmp_path):
    src, second = _split_source(spark, sf01, tmp_path)
    iocs = Tables(spark, sf01).ioc_entries
    ck, out = str(tmp_path / "ck"), str(tmp_path / "alerts")
    st.run_suspicious_links(spark, src, iocs, ck, out)
    second.repartition(3).write.mode("append").parquet(src)
    st.run_suspicious_links(spark, src, iocs, ck, out)
    got = st.current_alerts(spark, out)
    assert got.count() == got.select("link_id").distinct().count()
    assert_same(got, duck(sf01), st.STREAM_SUSPICIOUS_LINKS_SQL)


def test_stream_jobs_on_single_file(spark, sf01):
    assert_same(sj.stream_link_counts_job(spark, sf01), duck(sf01), st.STREAM_LINK_COUNTS_SQL)
    assert_same(sj.stream_suspicious_links_job(spark, sf01), duck(sf01), st.STREAM_SUSPICIOUS_LINKS_SQL)
