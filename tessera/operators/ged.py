"""Graph edit distance (GED) between small directed multigraphs, for every labelled pair.

Graphs are edge tables ``(gid, eid, src, dst, relation)``; a graph's nodes
are its edge ends. Costs are unit: node and edge insertion and deletion cost
1, substitution costs 0, so labels and relations play no part.

The label of a pair is the Hausdorff edit distance, a lower bound of GED.
Under unit costs it depends on each node only through its signature
(self-loops, incoming, outgoing edge counts). Graphs are packed into blocks
by their signatures, and each two blocks that share pairs are compared at
once: a signature meets every graph of the other block a single time, and
the pairs between the blocks are read off the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.blocks import meet_in_blocks, places, rows_of
from tessera.functions.sizes import broadcast_small, fits_broadcast, spread
from tessera.operators.matching import match_graphs
from tessera.session import cut_lineage, path_exists

TASK_PAIRS = 4_000_000  # pairs that a task forms
BLOCK_GRAPHS = 256  # graphs whose signatures are compared with those of as many others in one go
BLOCK_CELLS = 1_000_000  # signature pairs that are held at a time


def ged_pairs(catalog: DataFrame) -> DataFrame:
    """Labelled pairs: train x train with i <= j, and test x train.

    Forming all pairs is the definition of the job; the train list is
    broadcast (after a size check) so the pair join never shuffles the pairs,
    and the other side is dealt out so that no task forms too many of them.
    """
    train = catalog.filter(F.col("split") == "train").select(F.col("gid").alias("j")).distinct()
    test = catalog.filter(F.col("split") == "test").select(F.col("gid").alias("i")).distinct()
    right = F.broadcast(train) if fits_broadcast(train) else train
    each = max(1, TASK_PAIRS // max(1, train.count()))
    left_train = spread(train.select(F.col("j").alias("i")), ["i"], each)
    tt = left_train.join(right, F.col("i") <= F.col("j")).withColumn("kind", F.lit("train"))
    st = spread(test, ["i"], each).join(right, how="cross").withColumn("kind", F.lit("test"))
    return tt.unionByName(st).select("i", "j", "kind")


def paired_graphs(catalog: DataFrame) -> dict[str, DataFrame]:
    """The distinct ids (gid) on either side of ``ged_pairs``, found without forming the pairs."""
    return {side: catalog.filter(F.col("split").isin(splits)).select("gid").distinct() for side, splits in (("i", ["train", "test"]), ("j", ["train"]))}


def graph_nodes(edges: DataFrame) -> DataFrame:
    """(gid, node) for every edge end."""
    return edges.select("gid", F.explode(F.array("src", "dst")).alias("node")).distinct()


def node_counts(edges: DataFrame) -> DataFrame:
    return graph_nodes(edges).groupBy("gid").agg(F.count(F.lit(1)).cast("int").alias("n"))


SIGNATURE = ["self_loops", "n_in", "n_out"]


def node_signature(edges: DataFrame) -> DataFrame:
    """Per node: self-loops, incoming and outgoing edge rows (self-loops excluded), and degree."""
    loop = F.col("src") == F.col("dst")
    outs = edges.select("gid", F.col("src").alias("node"), F.when(loop, 1).otherwise(0).alias("sl"),
                        F.lit(0).alias("ni"), F.when(loop, 0).otherwise(1).alias("no"))
    ins = edges.filter(~loop).select("gid", F.col("dst").alias("node"), F.lit(0).alias("sl"),
                                     F.lit(1).alias("ni"), F.lit(0).alias("no"))
    sig = outs.unionByName(ins).groupBy("gid", "node").agg(
        F.sum("sl").cast("int").alias("self_loops"), F.sum("ni").cast("int").alias("n_in"),
        F.sum("no").cast("int").alias("n_out"))
    return sig.withColumn("degree", (F.col("self_loops") + F.col("n_in") + F.col("n_out")).cast("int"))


def signature_multiplicity(edges: DataFrame) -> DataFrame:
    """(gid, self_loops, n_in, n_out, degree, mult): nodes grouped by signature."""
    return node_signature(edges).groupBy("gid", "self_loops", "n_in", "n_out", "degree").agg(
        F.count(F.lit(1)).alias("mult"))


def _side_costs(own: np.ndarray, starts: np.ndarray, other: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
    """Cost of all nodes of each own graph against each other graph, and in the last column against no graph.

    Rows are signatures (self_loops, n_in, n_out, multiplicity), those of a graph together from its start on.
    """
    kinds, which = np.unique(own[:, :3], axis=0, return_inverse=True)
    degree, other_degree = kinds.sum(1), other[:, :3].sum(1)
    least = np.repeat(1 + degree[:, None] / 2, len(other_starts) + 1, 1)
    step = max(1, BLOCK_CELLS // max(1, len(other)))
    for k in range(0, len(kinds) if len(other) else 0, step):
        part = kinds[k : k + step, None]
        differ = np.where((part > 0) & (other[None, :, :3] > 0), 0, part + other[None, :, :3]).sum(2)
        cost = 0.25 * np.maximum(differ, np.abs(degree[k : k + step, None] - other_degree))
        least[k : k + step, :-1] = np.minimum(least[k : k + step, :-1], np.minimum.reduceat(cost, other_starts, 1))
    return np.add.reduceat(least[which.ravel()] * own[:, 3:], starts, 0) if len(own) else np.zeros((0, least.shape[1]))


def _unit_costs(nodes: dict[str, pa.StructArray], starts: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    tables = {side: np.stack([np.asarray(own.field(c), np.int64) for c in (*SIGNATURE, "mult")], 1) for side, own in nodes.items()}
    for own, other in ("ij", "ji"):
        yield _side_costs(tables[own], starts[own], tables[other], starts[other])


def _block_distances(batches: Iterator[pa.RecordBatch], costs: Callable = _unit_costs, least_node: float = 1) -> Iterator[pa.RecordBatch]:
    """Per row, the pairs between two blocks of graphs with their distances and node counts.

    ``costs`` gives, for either block, what all nodes of each graph cost against each graph of the other block, and in the
    last column against no graph. Graphs that differ in size are at least ``least_node`` per node apart.
    """
    for batch in batches:
        for k in range(batch.num_rows):
            pairs = batch.column("pairs")[k].values
            nodes, starts, place, counts = {}, {}, {}, {}
            for side in "ij":
                nodes[side] = rows_of(batch, f"graphs_{side}", k)
                graphs, starts[side] = np.unique(np.asarray(nodes[side].field("gid"), np.int64), return_index=True)
                place[side] = places(pairs.field(side), graphs)  # a graph without edges has the last place
                own = np.asarray(nodes[side].field("mult"), np.int64)
                counts[side] = np.append(np.add.reduceat(own, starts[side]) if len(own) else np.zeros(0, int), 0)[place[side]]
            there, back = (np.pad(c, ((0, 1), (0, 0))) for c in costs(nodes, starts))
            total = there[place["i"], place["j"]] + back[place["j"], place["i"]]
            found = [np.maximum(np.abs(counts["i"] - counts["j"]) * least_node, total), counts["i"].astype(np.int32), counts["j"].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*pairs.flatten(), *map(pa.array, found)], [*(f.name for f in pairs.type), "ged", "n_i", "n_j"])


def _compare_blocks(pairs: DataFrame, nodes: DataFrame, compare: Callable = _block_distances, asked: dict[str, DataFrame] | None = None) -> DataFrame:
    """``pairs`` (i, j and other columns) with ``ged``, ``n_i`` and ``n_j`` by ``compare``; ``nodes`` has gid, mult and what that needs."""
    return meet_in_blocks(pairs, nodes, compare, "ged double, n_i int, n_j int", BLOCK_GRAPHS, asked)


def with_distances(pairs: DataFrame, edges: DataFrame, asked: dict[str, DataFrame] | None = None) -> DataFrame:
    """``pairs`` (i, j and other columns) with the Hausdorff lower bound ``ged`` and the node counts ``n_i`` and ``n_j``."""
    return _compare_blocks(pairs, cut_lineage(signature_multiplicity(edges)), asked=asked)


def ged_hausdorff(pairs: DataFrame, edges: DataFrame, asked: dict[str, DataFrame] | None = None) -> DataFrame:
    """Hausdorff lower bound of GED for every pair: (i, j, ged, n_i, n_j). ``asked``: the ids on either side, if known."""
    return with_distances(pairs.select("i", "j"), edges, asked)


LABEL_SCHEMA = "i bigint, j bigint, ged double, print_i bigint, print_j bigint, slice int"


def edge_fingerprints(edges: DataFrame) -> DataFrame:
    """(gid, print): a hash that changes with any edge of the graph."""
    rows = F.bit_xor(F.xxhash64("eid", "src", "dst"))
    return edges.groupBy("gid").agg(F.count("*").alias("n"), rows.alias("rows")).select("gid", F.xxhash64("n", "rows").alias("print"))


def ged_label_table(spark, catalog: DataFrame, edges: DataFrame, path: str, n_slices: int = 8) -> DataFrame:
    """Write the label table under ``path`` slice by slice and return it.

    Labels are stored with fingerprints of the two graphs' edges. A run computes
    the pairs without a label for today's edges and adds them, one slice (a hash
    of i) at a time, so a restarted job computes what is missing, an added graph
    its own pairs, and a changed graph gets new labels. Labels of earlier edges
    stay in the files but are left out of the result.
    """
    graphs = catalog.select("gid", "split").distinct().join(edge_fingerprints(edges), "gid", "left").fillna(0, "print")
    graphs = broadcast_small(graphs.filter("split IN ('train', 'test')"))

    def printed(rows: DataFrame) -> DataFrame:
        for side in ("i", "j"):
            own = graphs.select(F.col("gid").alias(side), F.col("print").alias(f"print_{side}")).distinct()
            rows = rows.join(own, side)
        return rows

    keys = ["i", "j", "print_i", "print_j"]
    pairs = printed(ged_pairs(catalog)).withColumn("slice", F.pmod(F.xxhash64("i"), F.lit(n_slices)).cast("int"))
    missing = pairs
    if path_exists(spark, path):
        stored = spark.read.schema(LABEL_SCHEMA).parquet(path)
        lost = cut_lineage(both_ways(pairs).join(stored, keys, "left_anti").select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b")).distinct())
        missing = cut_lineage(pairs.withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")}).join(lost, ["a", "b"], "left_semi").drop("a", "b"))
    signatures = cut_lineage(signature_multiplicity(edges))
    slices = sorted(r.slice for r in missing.select("slice").distinct().collect())  # n_slices rows at most
    for s in slices:
        rows = both_ways(_compare_blocks(missing.filter(F.col("slice") == s), signatures))
        rows.select("i", "j", "ged", "print_i", "print_j", "slice").write.mode("append").partitionBy("slice").parquet(path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "i bigint, j bigint, ged double")
    stored = spark.read.schema(LABEL_SCHEMA).parquet(path)
    for side, splits in (("i", ["train", "test"]), ("j", ["train"])):
        today = graphs.filter(F.col("split").isin(splits)).select(F.col("gid").alias(side), F.col("print").alias(f"print_{side}"))
        stored = stored.join(today, [side, f"print_{side}"], "left_semi")
    # a run that stopped while it published a slice can leave a label twice
    return stored.select("i", "j", "ged").dropDuplicates(["i", "j"])


def both_ways(pairs: DataFrame) -> DataFrame:
    """Train pairs both ways (once on the diagonal), test pairs one way. ``pairs`` are computed only once for it."""
    swap = {"i": "j", "j": "i", "print_i": "print_j", "print_j": "print_i"}
    one, turned = (F.struct(*[F.col(names.get(c, c)).alias(c) for c in pairs.columns]) for names in ({}, swap))
    return pairs.select(F.inline(F.when((F.col("kind") == "train") & (F.col("i") != F.col("j")), F.array(one, turned)).otherwise(F.array(one))))


def ged_matrix_rows(labels: DataFrame) -> DataFrame:
    """One row per i: map from partner j to distance, and the entry count."""
    return labels.groupBy("i").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("j", "ged")))).alias("distances"),
        F.count(F.lit(1)).cast("int").alias("n"),
    )


# ---------------------------------------------------------------- upper bound

def ged_upper_bound(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Per pair: a node mapping and the edit cost it implies (an upper bound of GED)."""
    return match_graph_nodes(pairs, edges).select("i", "j", "upper", "mapping")


def match_graph_nodes(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(i, j, matching_cost, upper, mapping): the cheapest node mapping of each pair and the edit cost it implies.

    Unmapped nodes of i are deleted, nodes of j outside the image inserted; edge rows with an unmapped end are deleted or
    inserted; for mapped ordered pairs the edge-row counts are compared after mapping. So a pair costs all its nodes and
    edge rows, less those that meet a partner.
    """
    return match_graphs(pairs.where("i is not null and j is not null"), node_signature(edges), edges)


def ged_edit_paths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """How one graph of each pair becomes the other: what is mapped, deleted and inserted, and the cost at 1 per edit.

    Lists are ascending; those of a graph without edges are empty.
    """
    return match_graphs(pairs, node_signature(edges), edges, paths=True)


# ---------------------------------------------------------- normalised targets

def normalised_ged_targets(pair_log: DataFrame, edges: DataFrame) -> DataFrame:
    """nged = ged / (0.5 (n_i + n_j)) and target = exp(-nged) for logged exact distances."""
    counts = node_counts(edges)
    p = pair_log.filter(F.col("ged").isNotNull() & ~F.isnan("ged")).select("i", "j", "ged").dropDuplicates(["i", "j"])
    p = p.join(counts.select(F.col("gid").alias("i"), F.col("n").alias("n_i")), "i", "left").join(
        counts.select(F.col("gid").alias("j"), F.col("n").alias("n_j")), "j", "left")
    half = 0.5 * (F.coalesce("n_i", F.lit(0)) + F.coalesce("n_j", F.lit(0)))
    nged = F.try_divide(F.col("ged"), half)
    return p.select("i", "j", "ged", nged.alias("nged"), F.exp(-nged).alias("target"))


def denormalise_scores(pair_log: DataFrame, edges: DataFrame) -> DataFrame:
    """Predicted GED from a similarity score: round(-ln(score) (n_i + n_j) / 2), half to even."""
    counts = node_counts(edges)
    p = pair_log.filter(F.col("score").isNotNull() & ~F.isnan("score") & (F.col("score") > 0)).select(
        "i", "j", "score").dropDuplicates(["i", "j"])
    p = p.join(counts.select(F.col("gid").alias("i"), F.col("n").alias("n_i")), "i", "left").join(
        counts.select(F.col("gid").alias("j"), F.col("n").alias("n_j")), "j", "left")
    nged = -F.log(F.col("score"))
    size = F.coalesce("n_i", F.lit(0)) + F.coalesce("n_j", F.lit(0))
    return p.select("i", "j", "score", nged.alias("nged"),
                    F.bround(nged * size / 2.0, 0).cast("bigint").alias("predicted_ged"))


# Reference SQL (DuckDB dialect): a node-level statement of the same results.
GED_PAIRS_SQL = """
WITH train AS (SELECT DISTINCT gid FROM graph_catalog WHERE split = 'train'),
  test AS (SELECT DISTINCT gid FROM graph_catalog WHERE split = 'test')
SELECT a.gid AS i, b.gid AS j, 'train' AS kind FROM train a JOIN train b ON a.gid <= b.gid
UNION ALL
SELECT t.gid, b.gid, 'test' FROM test t CROSS JOIN train b
"""

NODE_SIGNATURE_SQL = """
WITH rows AS (
  SELECT gid, src AS node, CASE WHEN src = dst THEN 1 ELSE 0 END AS sl, 0 AS ni,
         CASE WHEN src = dst THEN 0 ELSE 1 END AS no FROM graph_edges
  UNION ALL SELECT gid, dst, 0, 1, 0 FROM graph_edges WHERE src <> dst)
SELECT gid, node, CAST(sum(sl) AS INTEGER) AS self_loops, CAST(sum(ni) AS INTEGER) AS n_in,
       CAST(sum(no) AS INTEGER) AS n_out, CAST(sum(sl) + sum(ni) + sum(no) AS INTEGER) AS degree
FROM rows GROUP BY gid, node
"""

GED_HAUSDORFF_SQL = f"""
WITH pairs AS ({GED_PAIRS_SQL}),
  sig AS ({NODE_SIGNATURE_SQL}),
  nc AS (SELECT gid, count(*) AS n FROM sig GROUP BY gid),
  cross_cost AS (
    SELECT p.i, p.j, a.node AS an, b.node AS bn, a.degree AS ad, b.degree AS bd,
           0.25 * greatest(
             (CASE WHEN a.self_loops > 0 AND b.self_loops > 0 THEN 0 ELSE a.self_loops + b.self_loops END)
           + (CASE WHEN a.n_in > 0 AND b.n_in > 0 THEN 0 ELSE a.n_in + b.n_in END)
           + (CASE WHEN a.n_out > 0 AND b.n_out > 0 THEN 0 ELSE a.n_out + b.n_out END),
             abs(a.degree - b.degree)) AS sc
    FROM pairs p JOIN sig a ON a.gid = p.i JOIN sig b ON b.gid = p.j),
  ca AS (SELECT p.i, p.j, a.node, a.degree,
                (SELECT min(sc) FROM cross_cost x WHERE x.i = p.i AND x.j = p.j AND x.an = a.node) AS m
         FROM pairs p JOIN sig a ON a.gid = p.i),
  cb AS (SELECT p.i, p.j, b.node, b.degree,
                (SELECT min(sc) FROM cross_cost x WHERE x.i = p.i AND x.j = p.j AND x.bn = b.node) AS m
         FROM pairs p JOIN sig b ON b.gid = p.j),
  sa AS (SELECT i, j, sum(CASE WHEN m IS NULL OR 1 + degree / 2.0 < m THEN 1 + degree / 2.0 ELSE m END) AS s
         FROM ca GROUP BY i, j),
  sb AS (SELECT i, j, sum(CASE WHEN m IS NULL OR 1 + degree / 2.0 < m THEN 1 + degree / 2.0 ELSE m END) AS s
         FROM cb GROUP BY i, j)
SELECT p.i, p.j,
       greatest(CAST(abs(coalesce(ni.n, 0) - coalesce(nj.n, 0)) AS DOUBLE), coalesce(sa.s, 0) + coalesce(sb.s, 0)) AS ged,
       CAST(coalesce(ni.n, 0) AS INTEGER) AS n_i, CAST(coalesce(nj.n, 0) AS INTEGER) AS n_j
FROM pairs p LEFT JOIN sa USING (i, j) LEFT JOIN sb USING (i, j)
LEFT JOIN nc ni ON ni.gid = p.i LEFT JOIN nc nj ON nj.gid = p.j
"""

GED_LABEL_TABLE_SQL = f"""
WITH h AS ({GED_HAUSDORFF_SQL}), pairs AS ({GED_PAIRS_SQL}),
  hk AS (SELECT h.i, h.j, h.ged, pairs.kind FROM h JOIN pairs USING (i, j))
SELECT i, j, ged FROM hk
UNION ALL SELECT j, i, ged FROM hk WHERE kind = 'train' AND i <> j
"""

GED_MATRIX_ROWS_SQL = f"""
WITH l AS ({GED_LABEL_TABLE_SQL})
SELECT i, map_from_entries(list((j, ged) ORDER BY j)) AS distances, CAST(count(*) AS INTEGER) AS n
FROM l GROUP BY i
"""

_NODE_COUNTS_SQL = "SELECT gid, count(*) AS n FROM (SELECT gid, src AS node FROM graph_edges UNION SELECT gid, dst FROM graph_edges) GROUP BY gid"

NORMALISED_GED_TARGETS_SQL = f"""
WITH nc AS ({_NODE_COUNTS_SQL}),
  p AS (SELECT DISTINCT i, j, ged FROM pair_log WHERE ged IS NOT NULL AND NOT isnan(ged)),
  s AS (SELECT p.i, p.j, p.ged, 0.5 * (coalesce(a.n, 0) + coalesce(b.n, 0)) AS half
        FROM p LEFT JOIN nc a ON a.gid = p.i LEFT JOIN nc b ON b.gid = p.j)
SELECT i, j, ged, CASE WHEN half = 0 THEN NULL ELSE ged / half END AS nged,
       CASE WHEN half = 0 THEN NULL ELSE exp(-(ged / half)) END AS target
FROM s
"""

DENORMALISE_SCORES_SQL = f"""
WITH nc AS ({_NODE_COUNTS_SQL}),
  p AS (SELECT DISTINCT i, j, score FROM pair_log WHERE score IS NOT NULL AND NOT isnan(score) AND score > 0)
SELECT p.i, p.j, p.score, -ln(p.score) AS nged,
       CAST(round_even(-ln(p.score) * (coalesce(a.n, 0) + coalesce(b.n, 0)) / 2.0, 0) AS BIGINT) AS predicted_ged
FROM p LEFT JOIN nc a ON a.gid = p.i LEFT JOIN nc b ON b.gid = p.j
"""


# ------------------------------------------------------------- label costs

class EditCosts:
    """Edit costs by edge label and node type.

    ``edge_sub`` maps (label, label) to a substitution cost (same label costs
    0, a missing pair costs ``default_sub``); ``edge_ins`` and ``edge_del`` map
    a label to its cost (missing labels cost ``default_edge``). ``type_sub``,
    ``type_ins`` and ``type_del`` do the same for nodes, with the defaults
    ``default_type_sub``, ``node_ins`` and ``node_del``. Cost tables are
    bounded by the label vocabulary and go to every task.
    """

    def __init__(self, node_ins: float = 1.0, node_del: float = 1.0, edge_ins: dict | None = None,
                 edge_del: dict | None = None, edge_sub: dict | None = None, default_edge: float = 1.0,
                 default_sub: float = 1.0, type_ins: dict | None = None, type_del: dict | None = None,
                 type_sub: dict | None = None, default_type_sub: float = 0.0):
        self.node_ins, self.node_del = node_ins, node_del
        self.type_ins, self.type_del = type_ins or {}, type_del or {}
        self.type_sub = self._by_first(type_sub or {})
        self.default_type_sub = default_type_sub
        self.edge_ins, self.edge_del = edge_ins or {}, edge_del or {}
        self.edge_sub = self._by_first(edge_sub or {})
        self.default_edge, self.default_sub = default_edge, default_sub

    @classmethod
    def from_table(cls, table: DataFrame) -> EditCosts:
        """Costs from rows (item, operation, label, other_label, cost), one per label or pair.

        Edits without a row cost 1, as do those whose row has no cost.
        """
        costs: dict[tuple[str, str], dict] = {(item, op): {} for item in ("node", "edge") for op in ("insert", "delete", "substitute")}
        for r in table.dropna(subset=["item", "operation", "label", "cost"]).collect():
            costs[r.item, r.operation][(r.label, r.other_label) if r.operation == "substitute" else r.label] = r.cost
        return cls(edge_ins=costs["edge", "insert"], edge_del=costs["edge", "delete"], edge_sub=costs["edge", "substitute"],
                   type_ins=costs["node", "insert"], type_del=costs["node", "delete"], type_sub=costs["node", "substitute"],
                   default_type_sub=1.0)

    @staticmethod
    def _by_first(costs: dict) -> dict[str, dict]:
        out: dict[str, dict] = {}
        for (a, b), cost in costs.items():
            out.setdefault(a, {})[b] = cost
        return out

    @staticmethod
    def _change(table: dict, default: float, labels: list[str | None]) -> np.ndarray:
        return np.array([[0.0 if a == b and a is not None else table.get(a, {}).get(b, default) for b in labels] for a in labels]).reshape(len(labels), -1)

    def edges(self, labels: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What it costs to change each of some edge labels into each, to delete it and to insert it."""
        return (self._change(self.edge_sub, self.default_sub, labels), np.array([self.edge_del.get(x, self.default_edge) for x in labels]),
                np.array([self.edge_ins.get(x, self.default_edge) for x in labels]))

    def nodes(self, types: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for node types."""
        return (self._change(self.type_sub, self.default_type_sub, types), np.array([self.type_del.get(x, self.node_del) for x in types]),
                np.array([self.type_ins.get(x, self.node_ins) for x in types]))

    def min_edge(self) -> float:
        vals = [self.default_edge, *self.edge_ins.values(), *self.edge_del.values()]
        return float(min(vals))

    def min_node(self) -> float:
        return float(min(self.node_ins, self.node_del, *self.type_ins.values(), *self.type_del.values()))


def incident_labels(edges: DataFrame) -> DataFrame:
    """(gid, node, inc, degree): incident edge counts by (category, label); category 0 self, 1 in, 2 out."""
    loop = F.col("src") == F.col("dst")
    outs = edges.select("gid", F.col("src").alias("node"), F.when(loop, 0).otherwise(2).alias("t"), "relation")
    ins = edges.filter(~loop).select("gid", F.col("dst").alias("node"), F.lit(1).alias("t"), "relation")
    c = outs.unionByName(ins).groupBy("gid", "node", "t", F.col("relation").alias("l")).agg(
        F.count(F.lit(1)).cast("double").alias("c"))
    return c.groupBy("gid", "node").agg(
        F.collect_list(F.struct("t", "l", "c")).alias("inc"), F.sum("c").alias("degree"))


def alike_nodes(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(gid, node, kind, inc, degree, mult): nodes of a graph with equal type and incident labels as one row.

    ``node`` is the smallest of them and ``mult`` their number. Without ``nodes`` (gid, node, node_type) types
    play no part; a node without a type has the empty one.
    """
    inc = incident_labels(edges).withColumn("inc", F.array_sort("inc"))
    if nodes is not None:
        inc = inc.join(nodes.select("gid", "node", F.lower("node_type").alias("kind")), ["gid", "node"], "left")
    kind = F.lit("") if nodes is None else F.coalesce("kind", F.lit(""))
    return inc.groupBy("gid", kind.alias("kind"), "inc", "degree").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("mult"))


def _numbered(values: list[pa.Array]) -> tuple[list, list[np.ndarray]]:
    """Distinct values of some arrays, and each array as places among them."""
    coded = pa.chunked_array(values).combine_chunks().dictionary_encode(null_encoding="encode")
    return coded.dictionary.to_pylist(), np.split(np.asarray(coded.indices, np.int64), np.cumsum([len(v) for v in values])[:-1])


def _cheapest_edges(there: np.ndarray, change: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Least cost of an edge of each direction and label beside each of some nodes, which have the edges ``there``."""
    out = np.broadcast_to(gone, there.shape)
    for label in range(len(gone)):
        out = np.where(there[:, :, label, None] > 0, np.minimum(out, change[:, label] / 2), out)
    return out.reshape(len(there), -1)


def _label_costs(costs: EditCosts) -> Callable:
    """Costs between the graphs of two blocks, for ``_block_distances``. Nodes that look alike are compared once per two blocks."""

    def run(nodes: dict[str, pa.StructArray], starts: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
        types, kinds = _numbered([nodes[side].field("kind") for side in "ij"])
        incident = {side: nodes[side].field("inc") for side in "ij"}
        labels, label = _numbered([incident[side].flatten().field("l") for side in "ij"])
        sides = {}
        for n, side in enumerate("ij"):
            edges = np.zeros((len(kinds[n]), 3, len(labels)))
            of = np.repeat(np.arange(len(edges)), np.asarray(pc.list_value_length(incident[side]), np.int64))
            flat = incident[side].flatten()
            np.add.at(edges, (of, np.asarray(flat.field("t"), np.int64), label[n]), np.asarray(flat.field("c"), np.float64))
            alike, which = np.unique(np.column_stack([kinds[n], edges.reshape(len(edges), 3 * len(labels))]), axis=0, return_inverse=True)
            sides[side] = alike[:, 0].astype(np.int64), alike[:, 1:].reshape(-1, 3, len(labels)), which.ravel()
        (change, gone, come), (turn, lost, new) = costs.edges(labels), costs.nodes(types)
        yield _side_label_costs(sides["i"], starts["i"], nodes["i"], sides["j"], starts["j"], change, gone, come, turn, lost, costs.min_edge())
        yield _side_label_costs(sides["j"], starts["j"], nodes["j"], sides["i"], starts["i"], change.T, come, gone, turn.T, new, costs.min_edge())

    return run


def _side_label_costs(own: tuple, starts: np.ndarray, nodes: pa.StructArray, other: tuple, other_starts: np.ndarray, change: np.ndarray,
                      gone: np.ndarray, come: np.ndarray, turn: np.ndarray, lost: np.ndarray, min_edge: float) -> np.ndarray:
    """As ``_side_costs``, for nodes given as types and edge counts of the distinct ones, and which of these each node is."""
    (kind, edges, which), (other_kind, other_edges, other_which) = own, other
    counts, other_counts = edges.reshape(len(edges), -1), other_edges.reshape(len(other_edges), -1)
    alone = lost[kind] + (edges * gone).sum((1, 2)) / 2
    least = np.repeat(alone[:, None], len(other_starts) + 1, 1)
    if not len(which):
        return np.zeros((0, least.shape[1]))
    against, facing = _cheapest_edges(other_edges, change, gone), _cheapest_edges(edges, change.T, come)
    step = max(1, BLOCK_CELLS // max(1, len(other_which)))
    for k in range(0, len(kind) if len(other_which) else 0, step):
        part = slice(k, k + step)
        apart = np.abs(counts[part].sum(1)[:, None] - other_counts.sum(1)) * min_edge
        cost = turn[kind[part]][:, other_kind] / 2 + np.maximum(counts[part] @ against.T + facing[part] @ other_counts.T, apart) / 4
        least[part, :-1] = np.minimum(least[part, :-1], np.minimum.reduceat(cost[:, other_which], other_starts, 1))
    return np.add.reduceat(least[which] * np.asarray(nodes.field("mult"), np.int64)[:, None], starts, 0)


def ged_label_costs(pairs: DataFrame, edges: DataFrame, costs: EditCosts | None = None, nodes: DataFrame | None = None) -> DataFrame:
    """Hausdorff lower bound of GED under costs that depend on labels: (i, j, ged, n_i, n_j).

    Same construction as the unit-cost bound: a node's substitution cost is
    a quarter of the Hausdorff distance of its incident edge sets (each edge
    matched to its cheapest same-category counterpart at half the
    substitution cost, or inserted/deleted), bounded below by the degree
    difference times the cheapest edge cost, plus half the cost of changing
    its type; a node is deleted or inserted with its incident edges at half
    cost. Graphs are compared block by block, too.
    """
    k = costs or EditCosts()
    alike = cut_lineage(alike_nodes(edges, nodes).select("gid", "kind", "inc", "mult"))
    return _compare_blocks(pairs.select("i", "j"), alike, partial(_block_distances, costs=_label_costs(k), least_node=k.min_node()))
