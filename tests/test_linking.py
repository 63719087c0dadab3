import pytest
from tessera.operators import questions as qo
from tessera.plans import linking_jobs as lj


def test_parse_quirks(spark):
    # Invented generated texts exercising tag noise and slicing edge cases.
    rows = [(1, "</s><s>var0<P>born in<o) Paris</s>"), (2, "</s>x<o>y<p>z</s>"), (3, "no tags at all"),
            (4, "</s><s>a<p>b<o></s>|</s>c<p>d<oo> e"), (5, None)]
    g = spark.createDataFrame(rows, "question_id long, generated string")
    got = {(r.question_id, r.part): (r.subject, r.predicate, r.object)
           for r in qo.parse_triples(qo.clean_generated_triples(g)).collect()}
    assert got[(1, 0)] == ("var0", "born in", "Paris")
    assert got[(2, 0)] == ("x<o>y", "", "y<p>z")
    assert got[(4, 0)] == ("a", "b", "")
    assert got[(4, 1)] == ("c", "d", "e")
    assert 3 not in {k[0] for k in got} and 5 not in {k[0] for k in got}


def test_link_rerun_replaces(spark, sf01, tmp_path):
    path = str(tmp_path / "links")
    r1 = spark.createDataFrame([(1, "none", None, None, None, None, None), (2, "none", None, None, None, None, None)],
                               "question_id long, element string, item string, uri string, incoming boolean, score double, rank int")
    lj.write_link_results(spark, r1, path, n_buckets=1)
    r2 = spark.createDataFrame([(2, "vertex", "e", "u", None, 0.5, 1)],
                               "question_id long, element string, item string, uri string, incoming boolean, score double, rank int")
    out = sorted((r.question_id, r.element) for r in lj.write_link_results(spark, r2, path, n_buckets=1).collect())
    assert out == [(1, "none"), (2, "vertex")]


def test_rephrase_question_applies_the_repairs_in_order(spark):
    rows = [(1, "Is the sun a company nad a song?"), (2, "Who sang for Whitney?"), (3, None)]
    out = qo.rephrase_question(spark.createDataFrame(rows, "question_id long, text string"))
    assert {r.question_id: r.rephrased for r in out.collect()} == {
        1: "Is the Sun a Company and a Song?", 2: "Who sang for Whitey?", 3: None}
