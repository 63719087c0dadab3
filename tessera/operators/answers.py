"""Answers: group saved result bindings, check answer types, filter and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Closed list of expected answer types; null and empty mean unknown.
ANSWER_TYPES = ["number", "date", "string", "resource"]
# Datatype fragments that make a typed literal a number, and a date.
NUMBER_MARKS = ["integer", "usDollar", "double"]
DATE_MARKS = ["date", "gYear"]

ANSWER_KEY = ["run", "question_id", "kind", "datatype", "value"]


def split_valid_bindings(bindings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): rows whose answer type is outside the closed list are quarantined."""
    t = F.col("answer_type")
    ok = t.isNull() | (t == "") | t.isin(ANSWER_TYPES)
    bad = bindings.filter(~ok).withColumn("reason", F.lit("unknown answer type"))
    return bindings.filter(ok), bad


def answer_groups(bindings: DataFrame) -> DataFrame:
    """Distinct answers per (run, question) in first-seen order, each with its ordered class list."""
    valid, _bad = split_valid_bindings(bindings)
    per_class = valid.filter(F.col("class_uri").isNotNull()).groupBy(*ANSWER_KEY, "class_uri").agg(
        F.min("position").alias("cpos"))
    classes = per_class.groupBy(*ANSWER_KEY).agg(
        F.array_sort(F.collect_list(F.struct("cpos", "class_uri"))).alias("_c")).select(
        *ANSWER_KEY, F.transform("_c", lambda e: e["class_uri"]).alias("classes"))
    first = valid.groupBy(*ANSWER_KEY).agg(F.min("position").alias("_p"))
    w = Window.partitionBy("run", "question_id").orderBy("_p", "kind", F.col("datatype").asc_nulls_first(), "value")
    out = _null_safe_left(first, classes, ANSWER_KEY)
    return out.select(
        "run", "question_id", (F.row_number().over(w) - 1).cast("int").alias("answer_pos"), "kind", "datatype", "value",
        F.coalesce("classes", F.array().cast("array<string>")).alias("classes"))


def _null_safe_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def answer_type_check(bindings: DataFrame) -> DataFrame:
    """Per (run, question): expected type, number and date evidence, and whether answers fit."""
    typed = F.col("kind") == "typed-literal"
    dt = F.coalesce(F.col("datatype"), F.lit(""))
    is_num = typed & F.exists(F.array(*[F.lit(m) for m in NUMBER_MARKS]), lambda m: F.instr(dt, m) > 0)
    is_date = typed & F.exists(F.array(*[F.lit(m) for m in DATE_MARKS]), lambda m: F.instr(dt, m) > 0)
    g = bindings.groupBy("run", "question_id").agg(
        F.min("answer_type").alias("answer_type"),
        F.coalesce(F.bool_or(is_num), F.lit(False)).alias("is_number"),
        F.coalesce(F.bool_or(is_date), F.lit(False)).alias("is_date"))
    t = F.col("answer_type")
    compatible = (
        F.when(t.isNull() | (t == ""), True)
        .when(t == "number", F.col("is_number"))
        .when(t.contains("string") | t.contains("resource"), ~F.col("is_number") & ~F.col("is_date"))
        .when(t == "date", F.col("is_date"))
        .otherwise(True)
    )
    return g.select("run", "question_id", "answer_type", "is_number", "is_date", compatible.alias("compatible"))


def _positive_year(value: F.Column) -> F.Column:
    """The value as a year when it is a positive integer written in digits, else null."""
    y = F.when(value.rlike(r"^[0-9]+$"), F.expr("try_cast(value AS BIGINT)"))
    return F.when(y > 0, y)


def gyear_to_date(bindings: DataFrame) -> DataFrame:
    """January 1 of each positive gYear value (years up to 9999); null otherwise."""
    g = bindings.filter((F.col("kind") == "typed-literal") & F.col("datatype").contains("gYear")).select(
        "run", "question_id", "position", "value").distinct()
    y = _positive_year(F.col("value"))
    day = F.when(y <= 9999, F.make_date(y.cast("int"), F.lit(1), F.lit(1)))
    return g.select("run", "question_id", "position", "value", day.alias("day"))


def filter_answers(bindings: DataFrame) -> DataFrame:
    """Answers of compatible questions, gYear values written as YYYY-01-01."""
    groups = answer_groups(bindings)
    ok = answer_type_check(bindings).filter("compatible").select("run", "question_id")
    kept = groups.join(ok, ["run", "question_id"], "left_semi")
    y = _positive_year(F.col("value"))
    as_date = (F.col("kind") == "typed-literal") & F.coalesce(F.col("datatype"), F.lit("")).contains("gYear") & \
        y.isNotNull()
    value_out = F.when(as_date, F.format_string("%04d-01-01", y)).otherwise(F.col("value"))
    return kept.select("run", "question_id", "answer_pos", "kind", value_out.alias("value_out"), "classes")


def qa_metrics(bindings: DataFrame) -> DataFrame:
    """Precision, recall and F1 of system answers against gold answers per question, plus macro means."""
    ans = filter_answers(bindings).select("run", "question_id", F.col("value_out").alias("v")).distinct()
    gold = ans.filter(F.col("run") == "gold").select("question_id", "v")
    sysa = ans.filter(F.col("run") == "system").select("question_id", "v")
    qs = bindings.filter(F.col("run") == "gold").select("question_id").distinct()
    g_n = gold.groupBy("question_id").agg(F.count(F.lit(1)).alias("g"))
    s_n = sysa.groupBy("question_id").agg(F.count(F.lit(1)).alias("s"))
    both = gold.join(sysa, ["question_id", "v"]).groupBy("question_id").agg(F.count(F.lit(1)).alias("hit"))
    m = qs.join(g_n, "question_id", "left").join(s_n, "question_id", "left").join(both, "question_id", "left")
    hit = F.coalesce("hit", F.lit(0)).cast("double")
    p = F.when(F.coalesce("s", F.lit(0)) > 0, hit / F.col("s"))
    r = F.when(F.coalesce("g", F.lit(0)) > 0, hit / F.col("g"))
    per = m.select("question_id", p.alias("precision"), r.alias("recall"))
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None).cast("double")).when(
        (F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    per = per.withColumn("f1", f1)
    means = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1")).select(
        F.lit(None).cast("bigint").alias("question_id"), "precision", "recall", "f1")
    return per.unionByName(means)


# Reference SQL (DuckDB dialect) stating what the operators above return.
_VALID_SQL = "SELECT * FROM sparql_bindings WHERE answer_type IS NULL OR answer_type IN ('', 'number', 'date', 'string', 'resource')"

ANSWER_GROUPS_SQL = f"""
WITH v AS ({_VALID_SQL}),
  f AS (SELECT run, question_id, kind, datatype, value, min(position) AS p FROM v GROUP BY ALL),
  pc AS (SELECT run, question_id, kind, datatype, value, class_uri, min(position) AS cp FROM v
         WHERE class_uri IS NOT NULL GROUP BY ALL),
  c AS (SELECT run, question_id, kind, datatype, value, list(class_uri ORDER BY cp, class_uri) AS classes FROM pc GROUP BY ALL)
SELECT f.run, f.question_id,
       CAST(row_number() OVER (PARTITION BY f.run, f.question_id ORDER BY f.p, f.kind, f.datatype NULLS FIRST, f.value) - 1
            AS INTEGER) AS answer_pos,
       f.kind, f.datatype, f.value, coalesce(c.classes, CAST([] AS VARCHAR[])) AS classes
FROM f LEFT JOIN c ON c.run = f.run AND c.question_id = f.question_id AND c.kind = f.kind
     AND c.datatype IS NOT DISTINCT FROM f.datatype AND c.value = f.value
"""

ANSWER_TYPE_CHECK_SQL = """
WITH g AS (
  SELECT run, question_id, min(answer_type) AS answer_type,
         coalesce(bool_or(kind = 'typed-literal' AND (contains(coalesce(datatype, ''), 'integer')
                  OR contains(coalesce(datatype, ''), 'usDollar') OR contains(coalesce(datatype, ''), 'double'))), false) AS is_number,
         coalesce(bool_or(kind = 'typed-literal' AND (contains(coalesce(datatype, ''), 'date')
                  OR contains(coalesce(datatype, ''), 'gYear'))), false) AS is_date
  FROM sparql_bindings GROUP BY run, question_id)
SELECT run, question_id, answer_type, is_number, is_date,
       CASE WHEN answer_type IS NULL OR answer_type = '' THEN true
            WHEN answer_type = 'number' THEN is_number
            WHEN contains(answer_type, 'string') OR contains(answer_type, 'resource') THEN NOT is_number AND NOT is_date
            WHEN answer_type = 'date' THEN is_date ELSE true END AS compatible
FROM g
"""

_YEAR_SQL = "CASE WHEN regexp_matches(value, '^[0-9]+$') AND TRY_CAST(value AS BIGINT) > 0 THEN TRY_CAST(value AS BIGINT) END"

GYEAR_TO_DATE_SQL = f"""
SELECT run, question_id, position, value,
       CASE WHEN {_YEAR_SQL} <= 9999 THEN make_date(CAST({_YEAR_SQL} AS INTEGER), 1, 1) END AS day
FROM (SELECT DISTINCT run, question_id, position, value FROM sparql_bindings
      WHERE kind = 'typed-literal' AND contains(datatype, 'gYear'))
"""

FILTER_ANSWERS_SQL = f"""
WITH g AS ({ANSWER_GROUPS_SQL}), t AS ({ANSWER_TYPE_CHECK_SQL})
SELECT g.run, g.question_id, g.answer_pos, g.kind,
       CASE WHEN g.kind = 'typed-literal' AND contains(coalesce(g.datatype, ''), 'gYear')
                 AND {_YEAR_SQL.replace('value', 'g.value')} IS NOT NULL
            THEN printf('%04d-01-01', {_YEAR_SQL.replace('value', 'g.value')})
            ELSE g.value END AS value_out,
       g.classes
FROM g JOIN t ON t.run = g.run AND t.question_id = g.question_id WHERE t.compatible
"""

QA_METRICS_SQL = f"""
WITH a AS (SELECT DISTINCT run, question_id, value_out AS v FROM ({FILTER_ANSWERS_SQL})),
  qs AS (SELECT DISTINCT question_id FROM sparql_bindings WHERE run = 'gold'),
  gn AS (SELECT question_id, count(*) AS g FROM a WHERE run = 'gold' GROUP BY 1),
  sn AS (SELECT question_id, count(*) AS s FROM a WHERE run = 'system' GROUP BY 1),
  hit AS (SELECT x.question_id, count(*) AS h FROM a x JOIN a y ON x.question_id = y.question_id AND x.v = y.v
          WHERE x.run = 'gold' AND y.run = 'system' GROUP BY 1),
  per AS (SELECT qs.question_id,
                 CASE WHEN coalesce(sn.s, 0) > 0 THEN coalesce(hit.h, 0) / sn.s END AS precision,
                 CASE WHEN coalesce(gn.g, 0) > 0 THEN coalesce(hit.h, 0) / gn.g END AS recall
          FROM qs LEFT JOIN gn USING (question_id) LEFT JOIN sn USING (question_id) LEFT JOIN hit USING (question_id)),
  per2 AS (SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
                          ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM per)
SELECT question_id, precision, recall, f1 FROM per2
UNION ALL SELECT NULL, avg(precision), avg(recall), avg(f1) FROM per2
"""
