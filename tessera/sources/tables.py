"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of inferring one) keeps column types
stable across files and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "prov_links": _schema(
        ("link_id", L), ("host", S), ("source", S), ("target", S), ("link_key", I), ("relation", S),
        ("source_type", S), ("target_type", S), ("event_time", TS), ("ingest_time", TS), ("detail", S),
    ),
    "prov_nodes": _schema(("node_uid", L), ("host", S), ("node_id", S), ("node_type", S), ("first_seen", TS)),
    "ioc_entries": _schema(("category", S), ("ioc", S)),
    "kg_triples": _schema(("subject", S), ("predicate", S), ("object", S)),
    "bench_questions": _schema(("question_id", L), ("position", I), ("language", S), ("text", S)),
    "question_tags": _schema(("question_id", L), ("tokens", T.ArrayType(S)), ("tags", T.ArrayType(S))),
    "generated_triples": _schema(("question_id", L), ("generated", S)),
    "sparql_bindings": _schema(
        ("run", S), ("question_id", L), ("position", I), ("var", S), ("kind", S), ("datatype", S),
        ("value", S), ("answer_type", S), ("class_uri", S),
    ),
    "word_vectors": _schema(("word", S), ("vec", T.ArrayType(D))),
    "graph_catalog": _schema(("gid", L), ("name", S), ("host", S), ("split", S), ("has_s1", I), ("has_s4", I)),
    "graph_edges": _schema(("gid", L), ("eid", I), ("src", I), ("dst", I), ("relation", S)),
    "graph_nodes": _schema(("gid", L), ("node", I), ("node_type", S)),
    "edit_costs": _schema(("item", S), ("operation", S), ("label", S), ("other_label", S), ("cost", D)),
    "pair_log": _schema(("i", L), ("j", L), ("ged", D), ("score", D)),
    "model_weights": _schema(("param", S), ("k", I), ("r", I), ("c", I), ("value", D)),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).prov_links`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
