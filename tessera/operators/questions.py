"""Questions: pick the English text, repair and parse generated triples, build query graphs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ordered literal repairs of tag noise in generated triple text (search, replacement).
TAG_REPAIRS = [
    ('"', ""), ("_", " "), ("<s>", ""), ("<P>", "<p>"), ("<O>", "<o>"), ("<o)", "<o>"), ("<o|", "<o>"),
    ("<e> ", "<o>"), ("<pp> ", "<p>"), ("<oo> ", "<o>"), ("<os> ", "<o>"), ("<ol> ", "<o>"),
    ("<o1 ", "<o>"), ("<o] ", "<o>"), ("<p1 ", "<p>"),
]

# Ordered casing and typo repairs of question text before it is parsed (search, replacement).
REPHRASE_RULES = [
    ("earth", "Earth"), ("sun", "Sun"), ("sky", "Sky"), ("baguette", "Baguette"), ("libraries", "Libraries"),
    ("song", "Song"), ("fire", "Fire"), (" ice ", " Ice "), ("oscar", "Oscar"), ("English", "english"),
    ("company", "Company"), ("Whichlocation", "Which location"), ("Whitney", "Whitey"), (" nad ", " and "),
    ("Fuountain", "Fountain"), ("Hanses", "Hansen"), ("momoki", "momoko"), ("Gombitov", "Gombitova"),
    ("Demiville", "Demieville"), ("prochzka", "prochazka"), ("Tedd", "Teddy"), ("Merendin", "Merendon"),
    ("Institue", "Institute"), ("Toru", "Torun"), ("Piqu", "Pique"), ("Ramerez", "Ramirez"),
    ("Gdask", "Gdansk"), ("Bhler", "Buhler"), ("Uniamsi", "Uniamesi"), ("Raa", "Rasa"),
    ("Trn Vit Hng", "Tran Viet Huong"), ("I'Isle", "l'Isle"),
]

# Leading and trailing white space (Unicode-aware), as str.strip removes it.
EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(col: F.Column) -> F.Column:
    return F.regexp_replace(col, EDGE_SPACE, "")


def replace_all(col: F.Column, rules: list[tuple[str, str]]) -> F.Column:
    """Apply literal replacements of every occurrence, in order."""
    return reduce(lambda c, r: F.replace(c, F.lit(r[0]), F.lit(r[1])), rules, col)


def read_questions(bench: DataFrame) -> DataFrame:
    """(question_id, text): first English variant of each question, trimmed; no English, no row."""
    en = bench.filter(F.col("language") == "en")
    return en.groupBy("question_id").agg(F.min_by("text", "position").alias("text")).select(
        "question_id", strip_space(F.col("text")).alias("text"))


def rephrase_question(questions: DataFrame) -> DataFrame:
    """(question_id, text, rephrased) after the fixed casing and typo repairs."""
    return questions.select("question_id", "text", replace_all(F.col("text"), REPHRASE_RULES).alias("rephrased"))


def has_entity_tag(questions: DataFrame, tagged: DataFrame) -> DataFrame:
    """(question_id, has_entity): some token carries a named-entity tag other than O; null where nothing was tagged."""
    found = F.size(F.filter("tags", lambda t: t != "O")) > 0
    tags = tagged.select("question_id", F.when(F.col("tags").isNotNull(), found).alias("has_entity"))
    return questions.select("question_id").join(tags, "question_id", "left")


def clean_generated_triples(generated: DataFrame) -> DataFrame:
    """(question_id, generated, cleaned) for distinct non-null generated texts."""
    g = generated.filter(F.col("generated").isNotNull()).select("question_id", "generated").distinct()
    return g.withColumn("cleaned", replace_all(F.col("generated"), TAG_REPAIRS))


def parse_triples(cleaned: DataFrame) -> DataFrame:
    """(question_id, generated, part, subject, predicate, object) for every complete '|' part."""
    parts = cleaned.select("question_id", "generated", F.posexplode(F.split("cleaned", r"\|", -1)).alias("part", "t"))
    parts = parts.filter(F.col("t").contains("</s>") & F.col("t").contains("<p>") & F.col("t").contains("<o>"))
    t = F.col("t")
    p0 = F.instr(t, "<p>") - 1
    o0 = F.instr(t, "<o>") - 1
    n = F.length(t)
    starts = t.startswith("</s>")
    ends = t.endswith("</s>")
    subj = F.when(starts, F.expr("substring(t, 5, greatest(instr(t, '<p>') - 1 - 4, 0))")).otherwise(
        F.expr("substring(t, 1, instr(t, '<p>') - 1)"))
    pred_len = F.greatest(o0 - (p0 + 3), F.lit(0))
    obj_end = F.when(ends, n - 4).otherwise(n)
    obj_len = F.greatest(obj_end - (o0 + 3), F.lit(0))
    return parts.select(
        "question_id", "generated", F.col("part").cast("int").alias("part"),
        strip_space(subj).alias("subject"),
        strip_space(F.substring(t, p0 + 4, pred_len)).alias("predicate"),
        strip_space(F.substring(t, o0 + 4, obj_len)).alias("object"),
    )


def is_variable(label: F.Column) -> F.Column:
    """A query-graph label is a variable when it contains 'var' anywhere (case-sensitive)."""
    return label.contains("var")


def question_graph(triples: DataFrame) -> DataFrame:
    """Node and edge rows of each question's undirected query multigraph.

    Only the smallest generated text of a question counts. Nodes are the
    distinct subject and object labels; edges are one per triple.
    """
    first = triples.groupBy("question_id").agg(F.min("generated").alias("generated"))
    t = triples.join(first, ["question_id", "generated"], "left_semi")
    labels = t.select("question_id", F.col("subject").alias("label")).unionByName(
        t.select("question_id", F.col("object").alias("label"))).distinct()
    nodes = labels.select(
        "question_id", F.lit("node").alias("element"), F.lit(None).cast("int").alias("edge_id"), "label",
        F.lit(None).cast("string").alias("destination"), F.lit(None).cast("string").alias("relation"),
        F.when(is_variable(F.col("label")), "variable").otherwise("entity").alias("kind"))
    edges = t.select(
        "question_id", F.lit("edge").alias("element"), F.col("part").alias("edge_id"), F.col("subject").alias("label"),
        F.col("object").alias("destination"), F.col("predicate").alias("relation"), F.lit(None).cast("string").alias("kind"))
    return nodes.unionByName(edges)


# Reference SQL (DuckDB dialect) stating what the operators above return.
def _sql_lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _replace_chain_sql(expr: str, rules: list[tuple[str, str]]) -> str:
    for a, b in rules:
        expr = f"replace({expr}, {_sql_lit(a)}, {_sql_lit(b)})"
    return expr


_TRIM_SQL = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

READ_QUESTIONS_SQL = f"""
SELECT question_id, {_TRIM_SQL.format('arg_min(text, position)')} AS text
FROM bench_questions WHERE language = 'en' GROUP BY question_id
"""

CLEAN_GENERATED_TRIPLES_SQL = f"""
SELECT question_id, generated, {_replace_chain_sql('generated', TAG_REPAIRS)} AS cleaned
FROM (SELECT DISTINCT question_id, generated FROM generated_triples WHERE generated IS NOT NULL)
"""

PARSE_TRIPLES_SQL = f"""
WITH c AS ({CLEAN_GENERATED_TRIPLES_SQL}),
  s AS (SELECT question_id, generated, string_split(cleaned, '|') AS parts FROM c),
  p AS (SELECT question_id, generated, unnest(range(len(parts))) AS part, unnest(parts) AS t FROM s),
  k AS (SELECT *, instr(t, '<p>') - 1 AS p0, instr(t, '<o>') - 1 AS o0, length(t) AS n FROM p
        WHERE contains(t, '</s>') AND contains(t, '<p>') AND contains(t, '<o>'))
SELECT question_id, generated, CAST(part AS INTEGER) AS part,
  {_TRIM_SQL.format("CASE WHEN starts_with(t, '</s>') THEN substring(t, 5, greatest(p0 - 4, 0)) ELSE substring(t, 1, p0) END")} AS subject,
  {_TRIM_SQL.format("substring(t, p0 + 4, greatest(o0 - (p0 + 3), 0))")} AS predicate,
  {_TRIM_SQL.format("substring(t, o0 + 4, greatest(CASE WHEN ends_with(t, '</s>') THEN n - 4 ELSE n END - (o0 + 3), 0))")} AS object
FROM k
"""

QUESTION_GRAPH_SQL = f"""
WITH t AS ({PARSE_TRIPLES_SQL}),
  f AS (SELECT question_id, min(generated) AS g FROM t GROUP BY question_id),
  tt AS (SELECT t.* FROM t JOIN f ON t.question_id = f.question_id AND t.generated = f.g),
  labels AS (SELECT question_id, subject AS label FROM tt UNION SELECT question_id, object FROM tt)
SELECT question_id, 'node' AS element, CAST(NULL AS INTEGER) AS edge_id, label,
       CAST(NULL AS VARCHAR) AS destination, CAST(NULL AS VARCHAR) AS relation,
       CASE WHEN contains(label, 'var') THEN 'variable' ELSE 'entity' END AS kind
FROM labels
UNION ALL
SELECT question_id, 'edge', part, subject, object, predicate, CAST(NULL AS VARCHAR) FROM tt
"""
