"""Provenance graphs: indicator labelling, profiling and neighbourhood extraction.

A provenance graph is the edge table ``prov_links`` (one row per logged
event between two nodes of a host, parallel edges told apart by
``link_key``) plus the node table ``prov_nodes``. All operators keep the
host as part of every key, so indicator matches and neighbourhoods never
cross hosts, and every shuffle is on a key that spreads work across the
cluster (a node or a link), never on the host alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.matching import substring_matches
from tessera.functions.ranking import global_positions, group_positions
from tessera.functions.sizes import broadcast_small
from tessera.session import cut_lineage

# The 14 event relations of the provenance log, in model index order.
RELATIONS = [
    "read", "write", "execute", "fork", "connect", "bind", "send",
    "recv", "resolve", "request", "refer", "launch", "access", "delete",
]
# The 7 node types, in one-hot index order.
NODE_TYPES = ["process", "file", "ip_address", "web_object", "connection", "session", "domain_name"]


def norm(col: str | F.Column) -> F.Column:
    """Lower-cased, trimmed text (relation and type values arrive in mixed case)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def distinct_links(links: DataFrame) -> DataFrame:
    """One row per link_id: a redelivered record repeats the whole row, so any copy will do."""
    return links.dropDuplicates(["link_id"])


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.select("host", "node_id").distinct()


def distinct_iocs(iocs: DataFrame) -> DataFrame:
    return iocs.select("ioc").distinct()


def node_ioc_matches(nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    """(host, node_id, ioc) for every indicator that occurs in the lower-cased node id.

    Indicators are used exactly as stored: not lower-cased and not trimmed.
    """
    keyed = distinct_nodes(nodes).withColumn("_lid", F.lower("node_id"))
    hits = substring_matches(keyed, "_lid", distinct_iocs(iocs), "ioc")
    return hits.select("host", "node_id", "ioc")


def label_suspicious_nodes(nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    """Every node with a suspicious flag and its sorted list of matching indicators."""
    hits = node_ioc_matches(nodes, iocs).groupBy("host", "node_id").agg(F.array_sort(F.collect_set("ioc")).alias("_m"))
    return (
        distinct_nodes(nodes)
        .join(hits, ["host", "node_id"], "left")
        .select(
            "host",
            "node_id",
            F.col("_m").isNotNull().alias("suspicious"),
            F.coalesce("_m", F.array().cast("array<string>")).alias("matched_iocs"),
            F.col("node_id").alias("display"),
        )
    )


def process_nodes(nodes: DataFrame) -> DataFrame:
    """(host, node_id) having some row typed process (case-insensitive)."""
    return nodes.filter(F.lower("node_type") == "process").select("host", "node_id").distinct()


def matched_nodes(nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    return node_ioc_matches(nodes, iocs).select("host", "node_id").distinct()


def allowed_nodes(nodes: DataFrame, iocs: DataFrame, matched: DataFrame | None = None) -> DataFrame:
    """Nodes a suspicious traversal may enter: indicator matches and processes of the same host.

    A node that is both has two rows.
    """
    m = matched if matched is not None else matched_nodes(nodes, iocs)
    return m.unionByName(process_nodes(nodes))


def ioc_match_counts(nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    """Per host and indicator the matched-node count and cover order, with host totals."""
    hits = node_ioc_matches(nodes, iocs)
    per_ioc = hits.groupBy("host", "ioc").agg(F.count_distinct("node_id").alias("n_matched"))
    w = Window.partitionBy("host").orderBy("n_matched", "ioc")
    host_matched = hits.groupBy("host").agg(F.count_distinct("node_id").alias("host_matched"))
    host_process = process_nodes(nodes).groupBy("host").agg(F.count(F.lit(1)).alias("host_process"))
    return (
        per_ioc.withColumn("first_rank", F.row_number().over(w))
        .join(host_matched, "host")
        .join(host_process, "host", "left")
        .select(
            "host", "ioc", "n_matched", F.col("first_rank").cast("int").alias("first_rank"), "host_matched",
            F.coalesce("host_process", F.lit(0)).cast("bigint").alias("host_process"),
        )
    )


def node_types(nodes: DataFrame) -> DataFrame:
    """(host, node_id, type): smallest normalised non-null type of the node, null if none."""
    return nodes.groupBy("host", "node_id").agg(F.min(norm("node_type")).alias("type"))


def explore_graph(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per host: node and edge totals, nodes per type and edges per relation."""
    typed = node_types(nodes)
    node_rows = typed.groupBy("host", "type").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("node"))
    node_tot = typed.groupBy("host").agg(F.count(F.lit(1)).alias("n")).select(
        "host", F.lit("*").alias("type"), "n", F.lit("node").alias("kind"))
    edges = distinct_links(links).select("host", norm("relation").alias("type"))
    edge_rows = edges.groupBy("host", "type").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("edge"))
    edge_tot = edges.groupBy("host").agg(F.count(F.lit(1)).alias("n")).select(
        "host", F.lit("*").alias("type"), "n", F.lit("edge").alias("kind"))
    hosts = links.select("host").union(nodes.select("host")).distinct()
    zeros = hosts.select(
        "host", F.lit("*").alias("type"), F.lit(0).cast("bigint").alias("n"),
        F.explode(F.array(F.lit("node"), F.lit("edge"))).alias("kind"))
    totals = node_tot.unionByName(edge_tot).unionByName(zeros).groupBy("host", "kind", "type").agg(F.max("n").alias("n"))
    return node_rows.unionByName(edge_rows).select("host", "kind", "type", "n").unionByName(
        totals.select("host", "kind", "type", "n"))


def _edge_view(links: DataFrame) -> DataFrame:
    return distinct_links(links).select("host", "link_id", "source", "target", "link_key")


def ego_edges(links: DataFrame, roots: DataFrame, allowed: DataFrame | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One-hop ego networks: edges with one end at a root and the other end allowed.

    ``links`` is the log with its repeated records, ``roots`` has (host, node_id), each once. With
    ``allowed`` None the neighbour is unrestricted. The log is read once: each record meets the
    roots under both of its ends, without a shuffle if the roots are small, and repeated records
    are dropped among those that remain. Rows are (host, root, link_id, source, target, link_key)
    and the columns of the log named in ``keep``, each edge once per root.
    """
    columns = ["link_id", "source", "target", "link_key", *keep]
    ends = F.explode(F.array(F.struct(F.col("source").alias("root"), F.col("target").alias("neighbour")),
                             F.struct(F.col("target").alias("root"), F.col("source").alias("neighbour"))))
    met = links.select("host", *columns, ends.alias("_end")).select("host", *columns, "_end.root", "_end.neighbour").join(
        broadcast_small(roots.select("host", F.col("node_id").alias("root"))), ["host", "root"])
    if allowed is not None:
        # an inner join, as Spark would move a semi join below the roots and shuffle the whole log; doubled rows are dropped next
        met = met.join(allowed.select("host", F.col("node_id").alias("neighbour")), ["host", "neighbour"])
    return met.dropDuplicates(["host", "root", "link_id"]).select("host", "root", *columns)


def suspicious_ego_networks(links: DataFrame, nodes: DataFrame, iocs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """For every indicator-matched node, its edges to other matched or process nodes."""
    m = cut_lineage(matched_nodes(nodes, iocs))
    return ego_edges(links, m, allowed_nodes(nodes, iocs, m), keep)


def network_nodes(ego: DataFrame, key: str = "root") -> DataFrame:
    """(host, key, node_id): distinct edge ends of each network."""
    ends = ego.select("host", key, F.explode(F.array("source", "target")).alias("node_id"))
    return ends.distinct()


def benign_seed_sizes(links: DataFrame, nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    """(host, seed, n_nodes) for every non-suspicious node: size of its unrestricted ego network.

    Neighbour pairs are made distinct first (a shuffle on the pair, which
    spreads hub nodes), then counted for both of their nodes with a map-side
    partial count, so a hub touching millions of edges never lands in one task
    as a whole group. Repeated log records change no pair, so they need not be
    dropped before. A link that lacks an end counts as one from a node to itself.
    """
    joined = links.select("host", F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    ends = F.explode(F.array(F.struct(F.col("a").alias("seed"), F.col("b").alias("nb")),
                             F.struct(F.col("b").alias("seed"), F.col("a").alias("nb"))))
    pairs = joined.select("host", ends.alias("_end")).select("host", "_end.seed", "_end.nb")
    sizes = pairs.groupBy("host", "seed").agg((F.count_if(F.col("seed") != F.col("nb")) + 1).alias("n_nodes"))
    m = matched_nodes(nodes, iocs).select("host", F.col("node_id").alias("seed"))
    seeds = distinct_nodes(nodes).select("host", F.col("node_id").alias("seed")).join(m, ["host", "seed"], "left_anti")
    return seeds.join(sizes, ["host", "seed"])


def benign_subgraphs(
    links: DataFrame,
    nodes: DataFrame,
    iocs: DataFrame,
    n_subgraphs: int | None = 250,
    min_nodes: int = 5,
    max_nodes: int = 40,
    seed: int = 123,
) -> DataFrame:
    """Per host up to ``n_subgraphs`` (None: all) one-hop ego networks of non-suspicious seeds of bounded size.

    Seeds are taken in a seeded hash order of (host, node id), which does
    not depend on partitioning. The per-host limit is a ``row_number``
    filter, which Spark evaluates with a partial limit before the shuffle.
    """
    sizes = benign_seed_sizes(links, nodes, iocs).filter(F.col("n_nodes").between(min_nodes, max_nodes))
    if n_subgraphs is not None:
        w = Window.partitionBy("host").orderBy(F.xxhash64(F.lit(seed), "host", "seed"), "seed")
        sizes = sizes.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= n_subgraphs)
    ego = ego_edges(links, sizes.select("host", F.col("seed").alias("node_id")), None)
    return ego.select("host", F.col("root").alias("seed"), "link_id", "source", "target", "link_key")


def subgraph_stats(suspicious: DataFrame, benign: DataFrame) -> DataFrame:
    """Per host and kind: number of subgraphs and mean (half-even), largest and smallest node counts."""
    s = network_nodes(suspicious, "root").groupBy("host", "root").agg(F.count(F.lit(1)).alias("nn")).withColumn(
        "kind", F.lit("suspicious"))
    b = network_nodes(benign.withColumnRenamed("seed", "root"), "root").groupBy("host", "root").agg(
        F.count(F.lit(1)).alias("nn")).withColumn("kind", F.lit("benign"))
    return s.unionByName(b).groupBy("host", "kind").agg(
        F.count(F.lit(1)).alias("n_graphs"),
        F.bround(F.avg("nn"), 0).cast("bigint").alias("mean_nodes"),
        F.max("nn").cast("bigint").alias("max_nodes"),
        F.min("nn").cast("bigint").alias("min_nodes"),
    )


def compose_graphs(ego: DataFrame) -> DataFrame:
    """Union of a host's ego networks taken by root order; the last network holding an edge wins.

    ``ego`` has the column ``relation``; the winning network supplies it and link_id.
    """
    w_key = ["host", "source", "target", "link_key"]
    last = ego.groupBy(*w_key).agg(F.max_by(F.struct("link_id", "relation"), "root").alias("last"))
    return last.select(*w_key, "last.link_id", norm("last.relation").alias("relation"))


def name_predict_set(suspicious: DataFrame, benign: DataFrame) -> DataFrame:
    """Name every subgraph <host>_<kind>_<n> and number all of them, suspicious first per host."""
    s = suspicious.select("host", "root").distinct().withColumn("kind", F.lit("suspicious"))
    b = benign.select("host", F.col("seed").alias("root")).distinct().withColumn("kind", F.lit("benign"))
    g = s.unionByName(b).withColumn("_benign", F.col("kind") == "benign")
    g = group_positions(g, ["host", "_benign"], ["root"], "number", overall="graph_id")
    return g.select(
        "graph_id",
        F.concat_ws("_", "host", "kind", F.col("number").cast("string")).alias("name"),
        "host", "kind", "root",
    )


def encode_subgraph_nodes(ego: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Renumber each network's nodes 0..n-1 and one-hot their type over the 7 node types.

    Returns (encoded, quarantine); quarantine holds nodes whose type is null or unknown.
    """
    nn = network_nodes(ego, "root")
    typed = nn.join(node_types(nodes), ["host", "node_id"], "left")
    idx = F.array_position(F.array(*[F.lit(t) for t in NODE_TYPES]), F.col("type"))
    typed = typed.withColumn("_ix", idx - 1)
    good = typed.filter(F.col("_ix") >= 0)
    bad = typed.filter(F.col("_ix").isNull() | (F.col("_ix") < 0)).select(
        "host", "root", "node_id", "type",
        F.when(F.col("type").isNull(), "null type").otherwise("unknown type").alias("reason"))
    enc = group_positions(good, ["host", "root"], ["node_id"], "nid").select(
        "host", "root", "node_id", "nid", "type",
        F.transform(F.sequence(F.lit(0), F.lit(len(NODE_TYPES) - 1)),
                    lambda k: F.when(k == F.col("_ix"), 1.0).otherwise(0.0)).alias("feature"),
    )
    return enc, bad


def reachable_region(links: DataFrame, nodes: DataFrame, iocs: DataFrame, hops: int | None = 1,
                     checkpoint_every: int = 2) -> DataFrame:
    """Breadth-first levels from every matched node over edges between allowed nodes, both directions.

    ``hops`` None expands until no new node appears. Every root advances in
    the same Spark job per level; visited sets are keyed by (host, root, node)
    so the frontier join shuffles on the node, and the lineage is cut to the
    checkpoint folder every ``checkpoint_every`` levels.
    """
    m = matched_nodes(nodes, iocs)
    allowed = allowed_nodes(nodes, iocs, m)
    e = _edge_view(links)
    a1 = allowed.select("host", F.col("node_id").alias("source"))
    a2 = allowed.select("host", F.col("node_id").alias("target"))
    inner = e.join(a1, ["host", "source"], "left_semi").join(a2, ["host", "target"], "left_semi")
    adj = inner.select("host", F.col("source").alias("node_id"), F.col("target").alias("nb")).unionByName(
        inner.select("host", F.col("target").alias("node_id"), F.col("source").alias("nb"))
    ).filter(F.col("node_id") != F.col("nb")).distinct()
    adj = cut_lineage(adj)
    level = m.select("host", F.col("node_id").alias("root"), "node_id", F.lit(0).alias("distance"))
    visited = level
    frontier = level
    k = 0
    while hops is None or k < hops:
        k += 1
        nxt = (
            frontier.join(adj, ["host", "node_id"])
            .select("host", "root", F.col("nb").alias("node_id"))
            .distinct()
            .join(visited, ["host", "root", "node_id"], "left_anti")
            .withColumn("distance", F.lit(k))
        )
        nxt = cut_lineage(nxt) if k % checkpoint_every == 0 else nxt.persist()
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt)
        if k % checkpoint_every == 0:
            visited = cut_lineage(visited)
        frontier = nxt
    return visited.select("host", "root", "node_id", F.col("distance").cast("int").alias("distance"))


# Reference SQL (DuckDB dialect) stating what the operators above return.
_MATCHED_SQL = """
  nodes AS (SELECT DISTINCT host, node_id FROM prov_nodes),
  iocs AS (SELECT DISTINCT ioc FROM ioc_entries),
  hits AS (SELECT n.host, n.node_id, i.ioc FROM nodes n JOIN iocs i ON contains(lower(n.node_id), i.ioc)),
  matched AS (SELECT DISTINCT host, node_id FROM hits),
  procs AS (SELECT DISTINCT host, node_id FROM prov_nodes WHERE lower(node_type) = 'process'),
  allowed AS (SELECT host, node_id FROM matched UNION SELECT host, node_id FROM procs),
  edges AS (SELECT DISTINCT link_id, host, source, target, link_key FROM prov_links)"""

LABEL_SUSPICIOUS_NODES_SQL = f"""
WITH {_MATCHED_SQL},
  agg AS (SELECT host, node_id, list_sort(list(DISTINCT ioc)) AS m FROM hits GROUP BY host, node_id)
SELECT n.host, n.node_id, agg.m IS NOT NULL AS suspicious,
       coalesce(agg.m, CAST([] AS VARCHAR[])) AS matched_iocs, n.node_id AS display
FROM nodes n LEFT JOIN agg USING (host, node_id)
"""

IOC_MATCH_COUNTS_SQL = f"""
WITH {_MATCHED_SQL},
  per AS (SELECT host, ioc, count(DISTINCT node_id) AS n_matched FROM hits GROUP BY host, ioc)
SELECT per.host, per.ioc, per.n_matched,
       CAST(row_number() OVER (PARTITION BY per.host ORDER BY per.n_matched, per.ioc) AS INTEGER) AS first_rank,
       (SELECT count(DISTINCT node_id) FROM hits h WHERE h.host = per.host) AS host_matched,
       (SELECT count(*) FROM procs p WHERE p.host = per.host) AS host_process
FROM per
"""

SUSPICIOUS_EGO_NETWORKS_SQL = f"""
WITH {_MATCHED_SQL}
SELECT e.host, m.node_id AS root, e.link_id, e.source, e.target, e.link_key
FROM edges e JOIN matched m ON e.host = m.host AND e.source = m.node_id
JOIN allowed a ON a.host = e.host AND a.node_id = e.target
UNION
SELECT e.host, m.node_id AS root, e.link_id, e.source, e.target, e.link_key
FROM edges e JOIN matched m ON e.host = m.host AND e.target = m.node_id
JOIN allowed a ON a.host = e.host AND a.node_id = e.source
"""

EXPLORE_GRAPH_SQL = """
WITH typed AS (SELECT host, node_id, min(lower(trim(node_type))) AS type FROM prov_nodes GROUP BY host, node_id),
  edges AS (SELECT DISTINCT link_id, host, lower(trim(relation)) AS type FROM prov_links),
  hosts AS (SELECT host FROM prov_links UNION SELECT host FROM prov_nodes)
SELECT host, 'node' AS kind, type, count(*) AS n FROM typed GROUP BY host, type
UNION ALL SELECT host, 'edge', type, count(*) FROM edges GROUP BY host, type
UNION ALL SELECT h.host, 'node', '*', (SELECT count(*) FROM typed t WHERE t.host = h.host) FROM hosts h
UNION ALL SELECT h.host, 'edge', '*', (SELECT count(*) FROM edges e WHERE e.host = h.host) FROM hosts h
"""

COMPOSE_GRAPHS_SQL = f"""
WITH ego AS ({SUSPICIOUS_EGO_NETWORKS_SQL}),
  rel AS (SELECT DISTINCT link_id, lower(trim(relation)) AS relation FROM prov_links),
  last AS (SELECT host, source, target, link_key, arg_max(link_id, root) AS link_id
           FROM ego GROUP BY host, source, target, link_key)
SELECT last.host, last.source, last.target, last.link_key, last.link_id, rel.relation
FROM last LEFT JOIN rel USING (link_id)
"""

ENCODE_SUBGRAPH_NODES_SQL = f"""
WITH ego AS ({SUSPICIOUS_EGO_NETWORKS_SQL}),
  nn AS (SELECT DISTINCT host, root, source AS node_id FROM ego UNION SELECT DISTINCT host, root, target FROM ego),
  typed AS (SELECT host, node_id, min(lower(trim(node_type))) AS type FROM prov_nodes GROUP BY host, node_id),
  j AS (SELECT nn.host, nn.root, nn.node_id, typed.type,
               list_position(['process','file','ip_address','web_object','connection','session','domain_name'],
                             typed.type) - 1 AS ix
        FROM nn LEFT JOIN typed USING (host, node_id))
SELECT host, root, node_id,
       CAST(row_number() OVER (PARTITION BY host, root ORDER BY node_id) - 1 AS INTEGER) AS nid, type,
       list_transform(range(7), lambda k: CASE WHEN k = ix THEN 1.0 ELSE 0.0 END) AS feature
FROM j WHERE ix >= 0
"""

REACHABLE_REGION_ONE_HOP_SQL = f"""
WITH {_MATCHED_SQL},
  inner_e AS (SELECT e.* FROM edges e JOIN allowed a ON a.host = e.host AND a.node_id = e.source
              JOIN allowed b ON b.host = e.host AND b.node_id = e.target),
  adj AS (SELECT host, source AS node_id, target AS nb FROM inner_e
          UNION SELECT host, target, source FROM inner_e)
SELECT host, node_id AS root, node_id, 0 AS distance FROM matched
UNION
SELECT m.host, m.node_id, adj.nb, 1 FROM matched m JOIN adj ON adj.host = m.host AND adj.node_id = m.node_id
WHERE adj.nb <> m.node_id
"""

SUSPICIOUS_SUBGRAPH_STATS_SQL = f"""
WITH ego AS ({SUSPICIOUS_EGO_NETWORKS_SQL}),
  nn AS (SELECT DISTINCT host, root, source AS node_id FROM ego UNION SELECT DISTINCT host, root, target FROM ego),
  sizes AS (SELECT host, root, count(*) AS nn FROM nn GROUP BY host, root)
SELECT host, 'suspicious' AS kind, count(*) AS n_graphs, CAST(round_even(avg(nn), 0) AS BIGINT) AS mean_nodes,
       max(nn) AS max_nodes, min(nn) AS min_nodes
FROM sizes GROUP BY host
"""


# ------------------------------------------------------- greedy IOC cover

def cover_descent(firsts: DataFrame) -> DataFrame:
    """(host, level, ioc, depth): the indicators the greedy cover descends into, per host.

    The cover takes indicators rarest first. The first node of the current
    indicator adds the indicators inside its ego network to the covered set;
    while some remain, the first remaining one is marked covered and the
    search descends into its nodes. Every descent covers one more indicator,
    so the path has at most one level per indicator. ``firsts`` holds, per
    host and indicator, the indicator's cover order and the indicators inside
    the ego network of its first node; the walk is a fold over that short
    list, evaluated per host inside the JVM.
    """
    per_host = firsts.groupBy("host").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ioc_rank", "ioc"))), lambda x: x["ioc"]).alias("order"),
        F.map_from_entries(F.collect_list(F.struct("ioc", "covers"))).alias("covers"))
    order, covers = F.col("order"), F.col("covers")
    empty = F.array().cast("array<string>")

    def step(state, _):
        cur = F.element_at(state["path"], -1)
        now = F.array_union(state["covered"], F.coalesce(F.element_at(covers, cur), empty))
        remain = F.filter(order, lambda o: ~F.array_contains(now, o))
        nxt = F.element_at(remain, 1)
        return (F.when(state["done"], state)
                .when(F.size(remain) == 0, F.struct(now.alias("covered"), state["path"].alias("path"),
                                                    F.lit(True).alias("done")))
                .otherwise(F.struct(F.array_union(now, F.array(nxt)).alias("covered"),
                                    F.concat(state["path"], F.array(nxt)).alias("path"),
                                    F.lit(False).alias("done"))))

    first = F.slice(order, 1, 1)
    init = F.struct(first.alias("covered"), first.alias("path"), F.lit(False).alias("done"))
    walk = per_host.select("host", F.aggregate(F.sequence(F.lit(1), F.size(order)), init, step)["path"].alias("path"))
    return walk.select("host", F.posexplode("path").alias("level", "ioc"), F.size("path").alias("depth")).select(
        "host", (F.col("level") + 1).cast("int").alias("level"), "ioc", F.col("depth").cast("int").alias("depth"))


def cover_members(hits: DataFrame, rank: DataFrame, covers: DataFrame) -> DataFrame:
    """(host, root, first_graph, last_graph): the emitted subgraphs of the greedy cover that hold each root.

    Once the descent has covered every indicator, each further node emits
    the subgraph built so far: at level ``l`` the node at position ``k`` of
    its indicator's sorted node list emits the first nodes of the levels
    above plus positions 0..k of level ``l``. Emits run deepest level first,
    so graph numbers are level offsets plus positions, and each node of a
    level belongs to one unbroken range of them. Positions come from a
    range-partitioned global order, so no indicator's node list is gathered
    into one task, and the result has about one row per matched node.
    """
    listed = hits.join(rank, ["host", "ioc"]).select("host", "ioc", "ioc_rank", "node_id").distinct()
    ranked = global_positions(listed, ["host", "ioc", "node_id"], "gpos")
    starts = ranked.groupBy("host", "ioc").agg(F.min("gpos").alias("g0"), F.count(F.lit(1)).alias("n_nodes"))
    ranked = cut_lineage(ranked.join(starts, ["host", "ioc"]).select(
        "host", "ioc", "ioc_rank", "node_id", (F.col("gpos") - F.col("g0")).alias("pos"), "n_nodes"))

    firsts = ranked.filter(F.col("pos") == 0).join(
        covers.withColumnRenamed("root", "node_id"), ["host", "node_id"], "left").select(
        "host", "ioc", "ioc_rank", "node_id", F.coalesce("covers", F.array().cast("array<string>")).alias("covers"))
    path = cut_lineage(cover_descent(firsts).join(starts.select("host", "ioc", "n_nodes"), ["host", "ioc"]))

    # emits per level: every node of the deepest level, all but the first elsewhere
    lead = F.when(F.col("level") == F.col("depth"), 0).otherwise(1)
    deeper = Window.partitionBy("host").orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = path.withColumn("lead", lead).withColumn(
        "offset", F.coalesce(F.sum(F.col("n_nodes") - F.col("lead")).over(deeper), F.lit(0)))

    # at its own level, the node at position p belongs to the emits of positions p and later
    start = F.greatest(F.col("pos"), F.col("lead"))
    own = ranked.join(levels.select("host", "ioc", "lead", "offset"), ["host", "ioc"]).filter(start < F.col("n_nodes")).select(
        "host", F.col("node_id").alias("root"), (F.col("offset") + start - F.col("lead")).alias("first_graph"),
        (F.col("offset") + F.col("n_nodes") - 1 - F.col("lead")).alias("last_graph"))

    # the first node of a level belongs to all emits of the deeper levels, which come before its own
    heads = ranked.filter(F.col("pos") == 0).join(levels.select("host", "ioc", "offset"), ["host", "ioc"]).filter("offset > 0").select(
        "host", F.col("node_id").alias("root"), F.lit(0).cast("bigint").alias("first_graph"),
        (F.col("offset") - 1).alias("last_graph"))
    return own.unionByName(heads).distinct()


def suspicious_subgraphs(links: DataFrame, nodes: DataFrame, iocs: DataFrame) -> DataFrame:
    """Subgraphs emitted by the greedy indicator cover: (host, root, first_graph, last_graph, link_id, source, target, link_key).

    Each row is an edge of the network of ``root`` and says that the host's subgraphs numbered
    ``first_graph`` to ``last_graph`` hold it. Later subgraphs repeat most of the earlier ones, so
    ranges keep the result in proportion to the networks.

    Spark computes the ego networks of every matched node and, per root, the
    indicators whose nodes lie inside its network; the cover's descent is a
    fold over one short list per host, and the ranges of emitted subgraphs are
    joined back to the ego edges. The ego table is materialised once: the covers
    and the final edge join both read it.
    """
    ego = cut_lineage(suspicious_ego_networks(links, nodes, iocs))
    hits = node_ioc_matches(nodes, iocs)
    covers = network_nodes(ego, "root").join(hits, ["host", "node_id"]).groupBy("host", "root").agg(
        F.collect_set("ioc").alias("covers"))
    rank = ioc_match_counts(nodes, iocs).select("host", "ioc", F.col("first_rank").alias("ioc_rank"))
    members = cover_members(hits, rank, covers)
    return members.join(ego, ["host", "root"]).select(
        "host", "root", "first_graph", "last_graph", "link_id", "source", "target", "link_key")
