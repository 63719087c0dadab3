"""Readers for the JSON files the two workloads start from, mapped onto the declared tables.

* provenance graphs: one node-link JSON document per host (``directed``,
  ``multigraph``, ``nodes`` with ``id`` and ``type``, ``links`` with
  ``source``, ``target``, ``key`` and an optional relation attribute); the
  host is the last ``_``-separated token of the file name;
* indicators of compromise: one JSON object mapping a category to a list of
  indicator values;
* benchmark questions: ``{"questions": [{"id", "question": [{"language",
  "string"}]}]}``;
* saved query results: the SPARQL JSON results format, one file per
  question, the question id taken from the digits of the file name.

Every reader is a Spark scan with a declared schema, so many files are read in
parallel and no file is loaded on the driver. Provenance graphs can be larger
than a worker's memory; each of their files is read by many tasks. The other
documents are parsed whole with ``from_json``. The results carry the columns of
:data:`tessera.sources.tables.SCHEMAS` and can be written as those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.json_lists import read_list_entries
from tessera.sources.tables import SCHEMAS

NODE_SCHEMA = "id string, type string"
LINK_SCHEMA = ("source string, target string, key int, relation string, type string, label string, "
               "link_id bigint, event_time string, detail string")
QUESTIONS_SCHEMA = "questions array<struct<id: string, question: array<struct<language: string, string: string>>>>"
RESULTS_SCHEMA = (
    "head struct<vars: array<string>>, "
    "results struct<bindings: array<map<string, struct<type: string, value: string, datatype: string>>>>"
)


def _documents(spark: SparkSession, path: str) -> DataFrame:
    """(file, text): one row per file below ``path`` (a file, folder or glob)."""
    return spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), F.col("value").alias("text"))


def _conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def host_of(file: F.Column) -> F.Column:
    """Last ``_``-separated token of the file name, without ``.json``."""
    return F.regexp_extract(file, r"_([^_/]*?)(\.json)?$", 1)


def read_node_link_graphs(spark: SparkSession, path: str, host: F.Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(links, nodes) in the ``prov_links`` and ``prov_nodes`` layouts from node-link JSON files.

    ``host`` tells the host from the column ``file``, the file's path; by default
    it is ``host_of`` it. A link's relation is its ``relation`` attribute, else
    ``type``, else ``label``; ``link_key`` is the parallel-edge key (0 when absent).
    Links keep their ``link_id``, ``event_time`` and ``detail`` if they have them; else
    the id is a hash of the identifying columns, so a reread gives the same one.
    A link's end has the type of the host's last node entry with its id.
    """
    entries = read_list_entries(spark, path).withColumn("host", host_of(F.col("file")) if host is None else host)
    nodes = cut_lineage(entries.where("list = 'nodes'").select("host", "block", "number", F.from_json("entry", NODE_SCHEMA).alias("n")).select(
        "host", F.col("n.id").alias("node_id"), F.col("n.type").alias("node_type"), F.struct("block", "number").alias("place")))
    links = entries.where("list = 'links'").select("host", F.from_json("entry", LINK_SCHEMA).alias("l")).select(
        "host", "l.source", "l.target", F.coalesce("l.key", F.lit(0)).alias("link_key"), F.coalesce("l.relation", "l.type", "l.label").alias("relation"),
        "l.link_id", "l.event_time", "l.detail")
    types = cut_lineage(nodes.groupBy("host", "node_id").agg(F.max_by("node_type", "place").alias("node_type")))
    links = (links.join(types.toDF("host", "source", "source_type"), ["host", "source"], "left")
             .join(types.toDF("host", "target", "target_type"), ["host", "target"], "left")
             .withColumn("link_id", F.coalesce("link_id", F.xxhash64("host", "source", "target", "link_key")))
             .withColumn("ingest_time", F.lit(None)))
    nodes = nodes.withColumn("node_uid", F.xxhash64("host", "node_id")).withColumn("first_seen", F.lit(None))
    return _conform(links, "prov_links"), _conform(nodes, "prov_nodes")


def read_ioc_json(spark: SparkSession, path: str) -> DataFrame:
    """``ioc_entries`` (category, ioc) from category-to-list JSON objects, values kept as written."""
    m = _documents(spark, path).select(F.from_json("text", "map<string, array<string>>").alias("m"))
    per_cat = m.select(F.explode("m").alias("category", "iocs"))
    return _conform(per_cat.select("category", F.explode("iocs").alias("ioc")), "ioc_entries")


def read_question_json(spark: SparkSession, path: str) -> DataFrame:
    """``bench_questions`` (question_id, position, language, text): every language variant, in list order."""
    q = _documents(spark, path).select(F.explode(F.from_json("text", QUESTIONS_SCHEMA)["questions"]).alias("q"))
    rows = q.select(F.col("q.id").alias("question_id"), F.posexplode("q.question").alias("position", "v"))
    return _conform(rows.select("question_id", "position", F.col("v.language").alias("language"),
                                F.col("v.string").alias("text")), "bench_questions")


def read_result_json(spark: SparkSession, path: str, run: str) -> DataFrame:
    """``sparql_bindings`` rows of saved query results, one file per question.

    The question id is the last run of digits in the file name; ``position``
    is the binding's place in the result; expected answer types and classes
    are not part of the format and stay null. A result without bindings
    (for example the empty answer of an over-long request) gives no rows.
    """
    docs = _documents(spark, path).select(
        F.regexp_extract("file", r"(\d+)[^/\d]*$", 1).alias("question_id"),
        F.from_json("text", RESULTS_SCHEMA).alias("r"))
    b = docs.select("question_id", F.posexplode("r.results.bindings").alias("position", "b"))
    cells = b.select("question_id", "position", F.explode("b").alias("var", "cell"))
    return _conform(cells.select(
        F.lit(run).alias("run"), "question_id", "position", "var", F.col("cell.type").alias("kind"),
        F.col("cell.datatype").alias("datatype"), F.col("cell.value").alias("value"),
        F.lit(None).alias("answer_type"), F.lit(None).alias("class_uri")), "sparql_bindings")
