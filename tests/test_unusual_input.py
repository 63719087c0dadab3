"""Rows that are rare in practice, each with its expected result."""

from __future__ import annotations


from tessera.functions.sizes import spread
from tessera.operators import answers, ged, questions
from tessera.sources import ingest
from tessera.sources.tables import SCHEMAS


def test_year_of_five_digits_keeps_them(spark):
    rows = [("gold", 1, 0, "x", "typed-literal", "http://www.w3.org/2001/XMLSchema#gYear", year, "date", None) for year in ("12000", "33")]
    out = answers.filter_answers(spark.createDataFrame(rows, SCHEMAS["sparql_bindings"])).collect()
    assert {r.value_out for r in out} == {"12000-01-01", "0033-01-01"}


def test_numeric_host_names_stay_text(spark, tmp_path):
    nodes = spark.createDataFrame([(1, "007", "process/a", "process", None)], SCHEMAS["prov_nodes"])
    nodes.write.parquet(str(tmp_path / "prov_nodes.parquet"))
    assert [r.host for r in ingest.ingest_nodes(spark, str(tmp_path / "prov_nodes.parquet"), str(tmp_path / "out")).collect()] == ["007"]


def test_label_table_follows_its_graphs(spark, tmp_path):
    edges = spark.createDataFrame([(g, e, e, e + 1, "read") for g in range(5) for e in range(g + 1)], SCHEMAS["graph_edges"])
    catalog = lambda n: spark.createDataFrame([(g, f"h_benign_{g}", "h", "train", None, None) for g in range(n)], SCHEMAS["graph_catalog"])
    rows = lambda df: sorted(map(tuple, df.collect()))
    for step, graphs in enumerate((3, 5, 2)):
        fresh = rows(ged.ged_label_table(spark, catalog(graphs), edges, str(tmp_path / f"fresh{step}")))
        assert len(fresh) == graphs**2
        assert rows(ged.ged_label_table(spark, catalog(graphs), edges, str(tmp_path / "kept"))) == fresh


def test_entity_tags(spark):
    asked = spark.createDataFrame([(k, "text") for k in range(5)], "question_id long, text string")
    tagged = spark.createDataFrame([(0, ["a"], ["B-PER"]), (1, ["a", "b"], ["O", None]), (2, [], []), (3, ["a"], None)], SCHEMAS["question_tags"])
    assert dict(map(tuple, questions.has_entity_tag(asked, tagged).collect())) == {0: True, 1: False, 2: False, 3: None, 4: None}


def test_few_rows_that_take_long_are_spread_over_tasks(spark):
    assert spread(spark.range(80), ["id"], 10).rdd.getNumPartitions() == 8
    assert spread(spark.range(0), ["id"], 10).count() == 0
