"""Graph feature and scoring jobs over the small-graph tables and model weights in folder ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as fe
from tessera.session import work_path
from tessera.sources.tables import Tables


def encode_graphs_job(spark: SparkSession, base: str) -> DataFrame:
    """Encoded nodes; the renumbered edge table and the graph tables by split are written as side outputs."""
    t = Tables(spark, base)
    nodes, enc_edges = fe.encode_graphs(t.graph_edges)
    out = work_path(spark, "encode_graphs", base)
    split = t.graph_catalog.select("gid", "split")
    enc_edges.write.mode("overwrite").parquet(out + "/edges")
    nodes.join(split, "gid", "left").write.mode("overwrite").partitionBy("split").parquet(out + "/nodes_by_split")
    enc_edges.join(split, "gid", "left").write.mode("overwrite").partitionBy("split").parquet(out + "/edges_by_split")
    return nodes


def gcn_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fe.gcn_embeddings(t.graph_edges, fe.Weights(t.model_weights))


def rgcn_layer_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fe.rgcn_layer(t.graph_edges, fe.Weights(t.model_weights))


def gin_aggregate_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fe.gin_aggregate(t.graph_edges, fe.Weights(t.model_weights))


def attention_pool_job(spark: SparkSession, base: str) -> DataFrame:
    """Pooled graph vectors; the per-node attention weights are written as a side output."""
    t = Tables(spark, base)
    w = fe.Weights(t.model_weights)
    pooled, node_w = fe.attention_pool(fe.gcn_embeddings(t.graph_edges, w), w)
    node_w.write.mode("overwrite").parquet(work_path(spark, "attention_weights", base))
    return pooled


def _log_pairs(t: Tables) -> DataFrame:
    return t.pair_log.select("i", "j").distinct()


def tensor_scores_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    w = fe.Weights(t.model_weights)
    pooled, _ = fe.attention_pool(fe.gcn_embeddings(t.graph_edges, w), w)
    return fe.tensor_scores(_log_pairs(t), pooled, w)


def pair_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    w = fe.Weights(t.model_weights)
    return fe.pair_histogram(_log_pairs(t), fe.gcn_embeddings(t.graph_edges, w))


def predict_similarity_job(spark: SparkSession, base: str, save: bool = True) -> DataFrame:
    """Scores of every predict graph against every query graph; optionally saved as a table."""
    t = Tables(spark, base)
    s = fe.predict_similarity(t.graph_catalog, t.graph_edges, fe.Weights(t.model_weights))
    if save:
        path = work_path(spark, "similarity_scores", base)
        s.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return s


def raise_alarms_job(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    t = Tables(spark, base)
    return fe.raise_alarms(predict_similarity_job(spark, base, save=False), t.graph_catalog, threshold)


def alarm_confusion_job(spark: SparkSession, base: str) -> DataFrame:
    """Alarm counts of the annotated query graphs; only these are scored."""
    t = Tables(spark, base)
    scores = fe.predict_similarity(t.graph_catalog, t.graph_edges, fe.Weights(t.model_weights),
                                   fe.annotated_queries(t.graph_catalog))
    return fe.alarm_confusion(scores, t.graph_catalog)


def alarm_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return fe.alarm_metrics(alarm_confusion_job(spark, base))


def similarity_of(spark: SparkSession, base: str) -> DataFrame:
    """Model scores of the logged pairs, for comparison with the logged scores."""
    t = Tables(spark, base)
    return fe.score_pairs(_log_pairs(t), t.graph_edges, fe.Weights(t.model_weights)).select(
        "i", "j", F.col("score"))
