"""Question-linking jobs: from benchmark questions and generated triples to linked vertices and predicates."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kg as kgo
from tessera.operators import linking as lk
from tessera.operators import questions as qo
from tessera.operators import redirects
from tessera.session import cut_lineage, path_exists, work_path
from tessera.sources.tables import Tables

PARSE_LABEL = kgo.LABEL


class LinkingPlan:
    """The stages of the linking job over one input folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, base: str, max_vs: int | None = lk.MAX_VERTICES, max_es: int | None = lk.MAX_EDGES,
                 max_candidates: int | None = kgo.MAX_CANDIDATES, max_predicates: int | None = kgo.MAX_PREDICATES):
        self.spark, self.base = spark, base
        self.t = Tables(spark, base)
        self.max_vs, self.max_es = max_vs, max_es
        self.max_candidates, self.max_predicates = max_candidates, max_predicates

    @cached_property
    def kg(self) -> DataFrame:
        return self.t.kg_triples

    @cached_property
    def cleaned(self) -> DataFrame:
        return qo.clean_generated_triples(self.t.generated_triples)

    @cached_property
    def triples(self) -> DataFrame:
        return qo.parse_triples(self.cleaned)

    @cached_property
    def qgraph(self) -> DataFrame:
        return cut_lineage(qo.question_graph(self.triples))

    @cached_property
    def names(self) -> DataFrame:
        return kgo.predicate_names(self.kg)

    @cached_property
    def lookup_uris(self) -> DataFrame:
        """Ranked candidates and their redirect targets: every resource whose predicates the job reads."""
        cand = self.entity_ranks.select("uri").distinct()
        red = kgo.redirects(self.kg).join(cand, "uri", "left_semi").select(F.col("redirect").alias("uri"))
        return cand.unionByName(red)

    @cached_property
    def vpreds(self) -> DataFrame:
        return cut_lineage(kgo.vertex_predicates(self.kg, self.max_predicates, self.lookup_uris))

    @cached_property
    def entities(self) -> DataFrame:
        return lk.graph_entities(self.qgraph)

    @cached_property
    def entity_candidates(self) -> DataFrame:
        """Candidates of each entity, which all questions that ask for it share."""
        return cut_lineage(kgo.entity_candidates(self.entities, self.kg, self.max_candidates))

    @cached_property
    def candidates(self) -> DataFrame:
        return kgo.for_questions(self.entities, self.entity_candidates)

    @cached_property
    def entity_scores(self) -> DataFrame:
        s = kgo.phrase_similarity(self.entity_candidates, "entity", "name", self.t.word_vectors)
        return cut_lineage(s.select("entity", "uri", "score"))

    @cached_property
    def scored(self) -> DataFrame:
        return kgo.for_questions(self.entities, self.entity_scores)

    @cached_property
    def entity_ranks(self) -> DataFrame:
        return lk.rank_vertices(self.entity_scores)

    @cached_property
    def ranked(self) -> DataFrame:
        return kgo.for_questions(self.entities, self.entity_ranks)

    @cached_property
    def chosen(self) -> DataFrame:
        vertices = lk.choose_vertices(self.entity_ranks, self.kg, self.vpreds, self.max_vs)
        return cut_lineage(kgo.for_questions(self.entities, vertices))

    @cached_property
    def relations(self) -> DataFrame:
        return cut_lineage(lk.relation_candidates(self.qgraph, self.chosen, self.kg, self.vpreds, self.names,
                                                  self.max_predicates))

    @cached_property
    def predicates(self) -> DataFrame:
        s = kgo.phrase_similarity(self.relations, "relation", "name", self.t.word_vectors)
        return lk.choose_predicates(s, self.max_es)


def read_questions_job(spark: SparkSession, base: str) -> DataFrame:
    return qo.read_questions(Tables(spark, base).bench_questions)


def rephrase_question_job(spark: SparkSession, base: str) -> DataFrame:
    return qo.rephrase_question(qo.read_questions(Tables(spark, base).bench_questions))


def has_entity_tag_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return qo.has_entity_tag(qo.read_questions(t.bench_questions), t.question_tags)


def clean_generated_triples_job(spark: SparkSession, base: str) -> DataFrame:
    return LinkingPlan(spark, base).cleaned


def parse_triples_job(spark: SparkSession, base: str) -> DataFrame:
    return LinkingPlan(spark, base).triples


def question_graph_job(spark: SparkSession, base: str) -> DataFrame:
    return LinkingPlan(spark, base).qgraph


def triple_pattern_scan_job(spark: SparkSession, base: str, s: str | None = None, p: str | None = PARSE_LABEL,
                            o: str | None = None, limit: int | None = None) -> DataFrame:
    """Pattern scan; by default every label triple (predicate bound to rdfs:label)."""
    return kgo.triple_pattern_scan(Tables(spark, base).kg_triples, s, p, o, limit)


def resource_names_job(spark: SparkSession, base: str) -> DataFrame:
    return kgo.resource_names(Tables(spark, base).kg_triples)


def predicate_names_job(spark: SparkSession, base: str) -> DataFrame:
    return kgo.predicate_names(Tables(spark, base).kg_triples)


def vertex_predicates_job(spark: SparkSession, base: str, max_predicates: int | None = kgo.MAX_PREDICATES) -> DataFrame:
    return kgo.vertex_predicates(Tables(spark, base).kg_triples, max_predicates)


def link_by_labels_job(spark: SparkSession, base: str) -> DataFrame:
    plan = LinkingPlan(spark, base)
    return kgo.link_by_labels(plan.entities, plan.kg, plan.t.word_vectors)


def answer_questions_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    plan = LinkingPlan(spark, base, **limits)
    return lk.answer_questions(qo.read_questions(plan.t.bench_questions), plan.qgraph, plan.chosen, plan.predicates, plan.kg)


def keyword_candidates_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).candidates


def phrase_similarity_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).scored


def rank_vertices_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).ranked


def choose_vertices_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).chosen.drop("score")


def relation_candidates_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).relations


def choose_predicates_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    return LinkingPlan(spark, base, **limits).predicates


def write_link_results(spark: SparkSession, rows: DataFrame, path: str, n_buckets: int = 16) -> DataFrame:
    """Write linking rows partitioned by question bucket; a rerun replaces its own questions only.

    Rows of other questions in the touched buckets are carried over, the
    merged buckets are materialised to the checkpoint folder, and only those
    bucket partitions are overwritten.
    """
    new = rows.withColumn("bucket", F.pmod(F.xxhash64("question_id"), F.lit(n_buckets)).cast("int"))
    if path_exists(spark, path):
        old = spark.read.parquet(path)
        touched = new.select("bucket").distinct()
        carried = old.join(touched, "bucket", "left_semi").join(new.select("question_id").distinct(), "question_id",
                                                                "left_anti")
        merged = cut_lineage(carried.select(*new.columns).unionByName(new))
    else:
        merged = new
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)
    return spark.read.parquet(path).drop("bucket")


def link_questions_job(spark: SparkSession, base: str, **limits: int | None) -> DataFrame:
    """The whole linking job, written as one result table below the checkpoint folder."""
    plan = LinkingPlan(spark, base, **limits)
    questions = qo.read_questions(plan.t.bench_questions)
    rows = lk.link_rows(questions, plan.chosen, plan.predicates)
    cols = ["question_id", "element", "item", "uri", "incoming", "score", "rank"]
    written = write_link_results(spark, rows, work_path(spark, "link_questions", base)).select(*cols)
    return written.join(questions.select("question_id"), "question_id", "left_semi")


def canonical_triples_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the knowledge graph without redirects and return it."""
    path = work_path(spark, "canonical_triples", base)
    redirects.canonical_triples(Tables(spark, base).kg_triples).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
