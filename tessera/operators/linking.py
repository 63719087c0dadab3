"""Linking question graphs to the knowledge graph: vertices first, then predicates.

Candidates are scored, ranked and chosen per entity and then handed to all
questions that ask for it; predicates are keyed by (question_id, edge_id).
Per-key top-n choices are ``row_number`` filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.ranking import group_positions
from tessera.functions.sizes import broadcast_small
from tessera.operators import kg as kgo
from tessera.operators.questions import QUESTION_GRAPH_SQL, READ_QUESTIONS_SQL

# Vertices kept per entity and predicates kept per question edge; None in their place keeps all.
MAX_VERTICES = 1
MAX_EDGES = 21


def graph_entities(qgraph: DataFrame) -> DataFrame:
    """(question_id, entity) for the entity nodes of the query graphs."""
    return qgraph.filter((F.col("element") == "node") & (F.col("kind") == "entity")).select(
        "question_id", F.col("label").alias("entity"))


def rank_vertices(scored: DataFrame) -> DataFrame:
    """Rank the candidates of each entity by score descending, then URI."""
    w = Window.partitionBy("entity").orderBy(F.col("score").desc(), "uri")
    return scored.select("entity", "uri", "score", F.row_number().over(w).cast("int").alias("rank"))


def choose_vertices(ranked: DataFrame, kg: DataFrame, vpreds: DataFrame, max_vs: int | None = MAX_VERTICES) -> DataFrame:
    """Per entity, the first ``max_vs`` accepted candidates in rank order.

    A candidate with predicates is accepted as itself. Otherwise its redirect
    target is used when that has predicates; a candidate without a redirect
    is accepted with no predicates; a redirect without predicates is skipped.
    """
    counts = vpreds.groupBy("uri").agg(F.count(F.lit(1)).alias("n"))
    red = kgo.redirects(kg)
    c = ranked.join(counts.select("uri", F.col("n").alias("n_u")), "uri", "left").join(red, "uri", "left")
    c = c.join(counts.select(F.col("uri").alias("redirect"), F.col("n").alias("n_r")), "redirect", "left")
    has_u = F.col("n_u").isNotNull()
    vertex = F.when(has_u, F.col("uri")).when(F.col("redirect").isNull(), F.col("uri")).when(
        F.col("n_r").isNotNull(), F.col("redirect"))
    n_pred = F.when(has_u, F.col("n_u")).when(F.col("redirect").isNull(), F.lit(0)).otherwise(F.col("n_r"))
    redirected = ~has_u & F.col("redirect").isNotNull()
    acc = c.select(
        "entity", F.col("uri").alias("candidate"), vertex.alias("vertex"), redirected.alias("redirected"),
        "rank", n_pred.cast("bigint").alias("n_predicates"), "score",
    ).filter(F.col("vertex").isNotNull())
    return kgo.first_n(acc, ["entity"], ["rank"], max_vs)


def relation_candidates(qgraph: DataFrame, chosen: DataFrame, kg: DataFrame, vpreds: DataFrame,
                        names: DataFrame, max_per_direction: int | None = kgo.MAX_PREDICATES) -> DataFrame:
    """Candidate predicates of each question edge with a non-empty relation.

    With one variable end, the predicates of the other end's first chosen
    vertex. With two entity ends, predicates of triples between a chosen
    source vertex and a chosen destination vertex in either direction.
    """
    nodes = qgraph.filter(F.col("element") == "node").select("question_id", "label", "kind")
    edges = qgraph.filter((F.col("element") == "edge") & (F.trim(F.coalesce("relation", F.lit(""))) != "")).select(
        "question_id", "edge_id", F.col("label").alias("src"), F.col("destination").alias("dst"), "relation")
    e = edges.join(nodes.select("question_id", F.col("label").alias("src"), F.col("kind").alias("src_kind")),
                   ["question_id", "src"], "left")
    e = e.join(nodes.select("question_id", F.col("label").alias("dst"), F.col("kind").alias("dst_kind")),
               ["question_id", "dst"], "left")
    src_var = F.col("src_kind") == "variable"
    dst_var = F.col("dst_kind") == "variable"

    # one variable end: predicates of the other end's first vertex
    w = Window.partitionBy("question_id", "entity").orderBy("rank")
    first = chosen.withColumn("_n", F.row_number().over(w)).filter("_n = 1").select("question_id", "entity", "vertex")
    one_var = e.filter(src_var != dst_var).select(
        "question_id", "edge_id", "relation", F.when(src_var, F.col("dst")).otherwise(F.col("src")).alias("entity"))
    via_vertex = one_var.join(first, ["question_id", "entity"]).join(
        vpreds.withColumnRenamed("uri", "vertex"), "vertex").select(
        "question_id", "edge_id", "relation", "predicate", "incoming", "name")

    # two entity ends: triples between the chosen vertices
    both = e.filter(~src_var & ~dst_var).select("question_id", "edge_id", "relation", "src", "dst")
    a = chosen.select("question_id", F.col("entity").alias("src"), F.col("vertex").alias("a"))
    b = chosen.select("question_id", F.col("entity").alias("dst"), F.col("vertex").alias("b"))
    pairs = both.join(a, ["question_id", "src"]).join(b, ["question_id", "dst"]).filter(F.col("a") != F.col("b"))
    # an unordered vertex pair is used once per edge, in its (smaller, larger) orientation when both occur
    pw = Window.partitionBy("question_id", "edge_id", F.least("a", "b"), F.greatest("a", "b")).orderBy("a")
    pairs = pairs.withColumn("_n", F.row_number().over(pw)).filter("_n = 1").select(
        "question_id", "edge_id", "relation", "a", "b")
    vp = broadcast_small(pairs.select("a", "b").distinct())
    # join first, then drop repeats: only triples between chosen pairs are ever shuffled
    t = kg.select("subject", "predicate", "object")
    fwd = t.join(vp, (t.subject == vp.a) & (t.object == vp.b)).select("a", "b", "predicate", F.lit(False).alias("incoming"))
    bwd = t.join(vp, (t.subject == vp.b) & (t.object == vp.a)).select("a", "b", "predicate", F.lit(True).alias("incoming"))
    found = fwd.unionByName(bwd).distinct()
    found = kgo.first_n(found, ["a", "b", "incoming"], ["predicate"], max_per_direction)
    keep = names.filter(~F.col("stop")).select(F.col("uri").alias("predicate"), "name")
    between = pairs.join(found, ["a", "b"]).join(keep, "predicate").select(
        "question_id", "edge_id", "relation", "predicate", "incoming", "name")

    return via_vertex.unionByName(between).dropDuplicates(["question_id", "edge_id", "predicate", "incoming"])


def choose_predicates(scored: DataFrame, max_es: int | None = MAX_EDGES) -> DataFrame:
    """Keep the best ``max_es`` predicates per edge: score desc, predicate asc, outgoing first."""
    w = Window.partitionBy("question_id", "edge_id").orderBy(F.col("score").desc(), "predicate", "incoming")
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("int"))
    return (ranked if max_es is None else ranked.filter(F.col("rank") <= max_es)).select(
        "question_id", "edge_id", "predicate", "incoming", "score", "rank")


def answer_questions(questions: DataFrame, qgraph: DataFrame, chosen: DataFrame, predicates: DataFrame, kg: DataFrame) -> DataFrame:
    """(question_id, variable, answer, score, rank): values that every usable edge of a variable leads to.

    An edge between a variable and an entity is usable if the entity has a chosen vertex and the edge has kept
    predicates. It proposes what these predicates link to the vertex, at the score of the best one; an answer's score
    is the sum over the variable's edges. Ranks go by score, then by answer.
    """
    nodes = qgraph.filter("element = 'node'").select("question_id", "label", "kind")
    edges = qgraph.filter("element = 'edge'").select("question_id", "edge_id", F.explode(F.array(
        F.struct(F.col("label").alias("variable"), F.col("destination").alias("entity")),
        F.struct(F.col("destination").alias("variable"), F.col("label").alias("entity")))).alias("end")).select(
        "question_id", "edge_id", "end.variable", "end.entity")
    for end, kind in (("variable", "variable"), ("entity", "entity")):
        edges = edges.join(nodes.filter(F.col("kind") == kind).select("question_id", F.col("label").alias(end)), ["question_id", end])
    lookups = broadcast_small(
        edges.join(questions.select("question_id"), "question_id", "left_semi")
        .join(chosen.select("question_id", "entity", "vertex"), ["question_id", "entity"])
        .join(predicates.select("question_id", "edge_id", "predicate", "incoming", "score"), ["question_id", "edge_id"])
        .select("question_id", "edge_id", "variable", "vertex", "predicate", "incoming", "score"))
    found = [kg.select(F.col(known).alias("vertex"), "predicate", F.col(asked).alias("answer")).join(
        lookups.filter(F.col("incoming") == incoming), ["vertex", "predicate"])
        for known, asked, incoming in (("subject", "object", False), ("object", "subject", True))]
    proposed = found[0].unionByName(found[1]).groupBy("question_id", "variable", "answer", "edge_id").agg(F.max("score").alias("score"))
    needed = lookups.groupBy("question_id", "variable").agg(F.count_distinct("edge_id").alias("n_edges"))
    answers = proposed.groupBy("question_id", "variable", "answer").agg(
        F.count(F.lit(1)).alias("n"), F.round(F.sum("score"), 6).alias("score")).join(
        needed, ["question_id", "variable"]).filter("n = n_edges").withColumn("_far", -F.col("score"))
    return group_positions(answers, ["question_id", "variable"], ["_far", "answer"], "rank").select(
        "question_id", "variable", "answer", "score", (F.col("rank") + 1).alias("rank"))


def link_rows(questions: DataFrame, vertices: DataFrame, predicates: DataFrame) -> DataFrame:
    """One result table: chosen vertices, chosen predicates, and 'none' for questions without any."""
    v = vertices.select("question_id", F.lit("vertex").alias("element"), F.col("entity").alias("item"),
                        F.col("vertex").alias("uri"), F.lit(None).cast("boolean").alias("incoming"), "score", "rank")
    p = predicates.select("question_id", F.lit("predicate").alias("element"), F.col("edge_id").cast("string").alias("item"),
                          F.col("predicate").alias("uri"), "incoming", "score", "rank")
    q = questions.select("question_id")
    rows = v.unionByName(p).join(q, "question_id", "left_semi")
    none = q.join(rows.select("question_id").distinct(), "question_id", "left_anti").select(
        "question_id", F.lit("none").alias("element"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("string").alias("uri"), F.lit(None).cast("boolean").alias("incoming"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("rank"))
    return rows.unionByName(none)


# Reference SQL (DuckDB dialect) for the linking chain, built on the question and KG statements.
def _linking_sql():
    cand = kgo.keyword_candidates_sql(QUESTION_GRAPH_SQL)
    phrase = kgo.phrase_similarity_sql(cand, ["question_id", "entity", "uri"], "entity", "name")
    rank = f"""
SELECT question_id, entity, uri, score,
       CAST(row_number() OVER (PARTITION BY question_id, entity ORDER BY score DESC, uri) AS INTEGER) AS rank
FROM ({phrase})
"""
    chosen = f"""
WITH r AS ({rank}), vp AS ({kgo.VERTEX_PREDICATES_SQL}),
  cnt AS (SELECT uri, count(*) AS n FROM vp GROUP BY uri),
  red AS (SELECT subject AS uri, min(object) AS redirect FROM kg_triples
          WHERE ends_with(predicate, '{kgo.REDIRECT_SUFFIX}') GROUP BY subject),
  c AS (SELECT r.*, cu.n AS n_u, red.redirect, cr.n AS n_r FROM r LEFT JOIN cnt cu ON cu.uri = r.uri
        LEFT JOIN red ON red.uri = r.uri LEFT JOIN cnt cr ON cr.uri = red.redirect),
  a AS (SELECT question_id, entity, uri AS candidate,
               CASE WHEN n_u IS NOT NULL THEN uri WHEN redirect IS NULL THEN uri WHEN n_r IS NOT NULL THEN redirect END AS vertex,
               (n_u IS NULL AND redirect IS NOT NULL) AS redirected, rank,
               CAST(CASE WHEN n_u IS NOT NULL THEN n_u WHEN redirect IS NULL THEN 0 ELSE n_r END AS BIGINT) AS n_predicates,
               score FROM c),
  f AS (SELECT *, row_number() OVER (PARTITION BY question_id, entity ORDER BY rank) AS k FROM a WHERE vertex IS NOT NULL)
SELECT question_id, entity, candidate, vertex, redirected, rank, n_predicates, score FROM f WHERE k <= {MAX_VERTICES}
"""
    relations = f"""
WITH g AS ({QUESTION_GRAPH_SQL}), ch AS ({chosen}), vp AS ({kgo.VERTEX_PREDICATES_SQL}), pn AS ({kgo.PREDICATE_NAMES_SQL}),
  nodes AS (SELECT question_id, label, kind FROM g WHERE element = 'node'),
  edges AS (SELECT question_id, edge_id, label AS src, destination AS dst, relation FROM g
            WHERE element = 'edge' AND trim(coalesce(relation, '')) <> ''),
  e AS (SELECT edges.*, ns.kind AS sk, nd.kind AS dk FROM edges
        LEFT JOIN nodes ns ON ns.question_id = edges.question_id AND ns.label = edges.src
        LEFT JOIN nodes nd ON nd.question_id = edges.question_id AND nd.label = edges.dst),
  first_v AS (SELECT question_id, entity, vertex FROM
              (SELECT *, row_number() OVER (PARTITION BY question_id, entity ORDER BY rank) AS k FROM ch) WHERE k = 1),
  one AS (SELECT e.question_id, e.edge_id, e.relation, vp.predicate, vp.incoming, vp.name FROM e
          JOIN first_v f ON f.question_id = e.question_id AND f.entity = CASE WHEN e.sk = 'variable' THEN e.dst ELSE e.src END
          JOIN vp ON vp.uri = f.vertex WHERE (e.sk = 'variable') <> (e.dk = 'variable')),
  pairs AS (SELECT e.question_id, e.edge_id, e.relation, a.vertex AS a, b.vertex AS b FROM e
            JOIN ch a ON a.question_id = e.question_id AND a.entity = e.src
            JOIN ch b ON b.question_id = e.question_id AND b.entity = e.dst
            WHERE e.sk <> 'variable' AND e.dk <> 'variable' AND a.vertex <> b.vertex),
  pairs1 AS (SELECT question_id, edge_id, relation, a, b FROM
             (SELECT *, row_number() OVER (PARTITION BY question_id, edge_id, least(a, b), greatest(a, b) ORDER BY a) AS k
              FROM pairs) WHERE k = 1),
  t AS (SELECT DISTINCT subject, predicate, object FROM kg_triples),
  vpair AS (SELECT DISTINCT a, b FROM pairs1),
  found AS (SELECT p.a, p.b, t.predicate, false AS incoming FROM vpair p JOIN t ON t.subject = p.a AND t.object = p.b
            UNION ALL SELECT p.a, p.b, t.predicate, true FROM vpair p JOIN t ON t.subject = p.b AND t.object = p.a),
  f2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY a, b, incoming ORDER BY predicate) AS k FROM found)
         WHERE k <= {kgo.MAX_PREDICATES}),
  btw AS (SELECT p.question_id, p.edge_id, p.relation, f2.predicate, f2.incoming, pn.name FROM pairs1 p
          JOIN f2 ON f2.a = p.a AND f2.b = p.b JOIN pn ON pn.uri = f2.predicate WHERE NOT pn.stop),
  u AS (SELECT * FROM one UNION ALL SELECT * FROM btw)
SELECT question_id, edge_id, any_value(relation) AS relation, predicate, incoming, any_value(name) AS name
FROM u GROUP BY question_id, edge_id, predicate, incoming
"""
    pscore = kgo.phrase_similarity_sql(relations, ["question_id", "edge_id", "predicate", "incoming"], "relation", "name")
    predicates = f"""
SELECT question_id, edge_id, predicate, incoming, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY question_id, edge_id ORDER BY score DESC, predicate, incoming) AS INTEGER)
         AS rank FROM ({pscore})) WHERE rank <= {MAX_EDGES}
"""
    link = f"""
WITH q AS ({READ_QUESTIONS_SQL}), v AS ({chosen}), p AS ({predicates}),
  rows AS (SELECT question_id, 'vertex' AS element, entity AS item, vertex AS uri, CAST(NULL AS BOOLEAN) AS incoming,
                  score, rank FROM v
           UNION ALL SELECT question_id, 'predicate', CAST(edge_id AS VARCHAR), predicate, incoming, score, rank FROM p),
  kept AS (SELECT * FROM rows WHERE question_id IN (SELECT question_id FROM q))
SELECT * FROM kept
UNION ALL
SELECT question_id, 'none', NULL, NULL, NULL, NULL, NULL FROM q WHERE question_id NOT IN (SELECT question_id FROM kept)
"""
    return cand, phrase, rank, chosen, relations, predicates, link


(KEYWORD_CANDIDATES_SQL, PHRASE_SIMILARITY_SQL, RANK_VERTICES_SQL, _CHOSEN_WITH_SCORE_SQL,
 RELATION_CANDIDATES_SQL, CHOOSE_PREDICATES_SQL, LINK_QUESTIONS_SQL) = _linking_sql()

CHOOSE_VERTICES_SQL = f"""
SELECT question_id, entity, candidate, vertex, redirected, rank, n_predicates FROM ({_CHOSEN_WITH_SCORE_SQL})
"""

LINK_BY_LABELS_SQL = f"""
WITH e AS (SELECT DISTINCT question_id, label AS entity FROM ({QUESTION_GRAPH_SQL}) WHERE element = 'node' AND kind = 'entity'),
  k AS (SELECT question_id, entity, list_transform(list_filter(string_split_regex(entity, '\\s+'),
               lambda t: t <> '' AND t <> '’s'), lambda t: lower(t)) AS kws FROM e),
  l AS (SELECT DISTINCT subject AS uri, object AS label FROM kg_triples WHERE predicate = '{kgo.LABEL}'),
  m AS (SELECT DISTINCT question_id, entity, uri, label FROM k
        JOIN l ON len(kws) > 0 AND list_has_all(regexp_extract_all(lower(label), '{kgo.TOKEN}'), kws)),
  s AS ({kgo.phrase_similarity_sql("SELECT * FROM m", ["question_id", "entity", "uri", "label"], "entity", "label")}),
  b AS (SELECT question_id, entity, uri, label AS name, round(score, 6) AS score, row_number() OVER (
               PARTITION BY question_id, entity, uri ORDER BY round(score, 6) DESC, label) AS r FROM s)
SELECT question_id, entity, uri, name, score,
       row_number() OVER (PARTITION BY question_id, entity ORDER BY score DESC, uri) AS rank
FROM b WHERE r = 1
"""

ANSWER_QUESTIONS_SQL = f"""
WITH g AS ({QUESTION_GRAPH_SQL}), v AS ({CHOOSE_VERTICES_SQL}), p AS ({CHOOSE_PREDICATES_SQL}), q AS ({READ_QUESTIONS_SQL}),
  n AS (SELECT question_id, label, kind FROM g WHERE element = 'node'),
  e AS (SELECT g.question_id, g.edge_id, if(a.kind = 'variable', g.label, g.destination) AS variable,
               if(a.kind = 'variable', g.destination, g.label) AS entity
        FROM g JOIN n a ON a.question_id = g.question_id AND a.label = g.label
        JOIN n b ON b.question_id = g.question_id AND b.label = g.destination
        WHERE g.element = 'edge' AND a.kind <> b.kind),
  l AS (SELECT e.question_id, e.edge_id, e.variable, v.vertex, p.predicate, p.incoming, p.score
        FROM e JOIN v USING (question_id, entity) JOIN p USING (question_id, edge_id) SEMI JOIN q USING (question_id)),
  x AS (SELECT l.*, t.object AS answer FROM l JOIN kg_triples t
        ON NOT l.incoming AND t.subject = l.vertex AND t.predicate = l.predicate
        UNION ALL SELECT l.*, t.subject FROM l JOIN kg_triples t
        ON l.incoming AND t.object = l.vertex AND t.predicate = l.predicate),
  y AS (SELECT question_id, variable, answer, edge_id, max(score) AS score FROM x GROUP BY ALL),
  z AS (SELECT question_id, variable, answer, count(*) AS n, round(sum(score), 6) AS score FROM y GROUP BY ALL),
  c AS (SELECT question_id, variable, count(DISTINCT edge_id) AS n FROM l GROUP BY ALL)
SELECT question_id, variable, answer, z.score,
       row_number() OVER (PARTITION BY question_id, variable ORDER BY z.score DESC, answer) AS rank
FROM z JOIN c USING (question_id, variable, n)
"""
