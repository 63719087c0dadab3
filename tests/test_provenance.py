import re

from oracle import assert_same, duck
from pyspark.sql import functions as F

from tessera.operators import provenance as prov
from tessera.sources.tables import Tables


def test_links_meet_the_roots_before_the_allowed_neighbours(spark, sf01):
    t = Tables(spark, sf01)
    ego = prov.suspicious_ego_networks(t.prov_links, t.prov_nodes, t.ioc_entries)
    joins = re.findall(r"Join .*", ego._jdf.queryExecution().optimizedPlan().toString())  # the last to run comes first
    assert "neighbour" in joins[0] and "root" in joins[1]


def test_seed_sizes_of_unusual_links(spark):
    """Each two nodes count once, whichever way and however often they are linked; a missing end does not count."""
    ends = [("a", "b"), ("b", "a"), ("a", "b"), ("a", "a"), ("a", None), (None, "c"), ("c", None), (None, None), ("a", "d")]
    links = spark.createDataFrame([(k, "h", *e) for k, e in enumerate(ends)], "link_id long, host string, source string, target string")
    nodes = spark.createDataFrame([("h", n, "file") for n in "abcde"], "host string, node_id string, node_type string")
    iocs = spark.createDataFrame([("filename", "evil")], "category string, ioc string")
    sizes = prov.benign_seed_sizes(links, nodes, iocs)
    assert {r.seed: r.n_nodes for r in sizes.collect()} == {"a": 3, "b": 2, "c": 1, "d": 2}
    plan = sizes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("least(")  # a pair is shuffled once, not once for each of its nodes


def test_reachable_region_chain(spark):
    # Invented chain a - b - c - d of process nodes; only "a" matches the indicator.
    nodes = spark.createDataFrame(
        [(i, "h", n, "process", None) for i, n in enumerate(["proc/a_evil", "proc/b", "proc/c", "proc/d"])],
        "node_uid long, host string, node_id string, node_type string, first_seen timestamp")
    links = spark.createDataFrame(
        [(1, "h", "proc/a_evil", "proc/b", 0), (2, "h", "proc/c", "proc/b", 0), (3, "h", "proc/c", "proc/d", 0),
         (3, "h", "proc/c", "proc/d", 0)],
        "link_id long, host string, source string, target string, link_key int")
    iocs = spark.createDataFrame([("filename", "evil")], "category string, ioc string")
    got = {r.node_id: r.distance for r in prov.reachable_region(links, nodes, iocs, hops=None).collect()}
    assert got == {"proc/a_evil": 0, "proc/b": 1, "proc/c": 2, "proc/d": 3}
    got2 = {r.node_id for r in prov.reachable_region(links, nodes, iocs, hops=2).collect()}
    assert got2 == {"proc/a_evil", "proc/b", "proc/c"}


def test_suspicious_stats_and_benign_bounds(spark, sf01):
    t = Tables(spark, sf01)
    sus = prov.suspicious_ego_networks(t.prov_links, t.prov_nodes, t.ioc_entries)
    ben = prov.benign_subgraphs(t.prov_links, t.prov_nodes, t.ioc_entries)
    stats = prov.subgraph_stats(sus, ben)
    assert_same(stats.filter("kind = 'suspicious'"), duck(sf01), prov.SUSPICIOUS_SUBGRAPH_STATS_SQL)
    b = stats.filter("kind = 'benign'").collect()
    assert b and all(r.min_nodes >= 5 and r.max_nodes <= 40 and r.n_graphs <= 250 for r in b)
    again = prov.benign_subgraphs(t.prov_links, t.prov_nodes, t.ioc_entries)
    assert sorted(ben.collect()) == sorted(again.collect())


def sequential_cover(entries: list[tuple[str, int, str, list[str]]]) -> list[list[str]]:
    """The greedy indicator cover of one host, run step by step: the emitted root lists in order.

    ``entries`` are (ioc, ioc_rank, node_id, covers) rows.
    """
    order = [i for _, i in sorted({(r, i) for i, r, _, _ in entries})]
    nodes_of = {i: sorted({n for j, _, n, _ in entries if j == i}) for i in order}
    cover = {n: set(c) for _, _, n, c in entries}
    covered = {order[0]} if order else set()
    out = []
    stack = [(nodes_of[order[0]] if order else [], 0, [])]
    while stack:
        nodes, k, path = stack.pop()
        if k >= len(nodes):
            continue
        local = path + [nodes[k]]
        stack.append((nodes, k + 1, local))
        covered |= cover.get(nodes[k], set())
        remain = [i for i in order if i not in covered]
        if not remain:
            out.append(local)
        else:
            covered.add(remain[0])
            stack.append((nodes_of[remain[0]], 0, local))
    return out


def spark_cover(spark, entries_by_host):
    hits = spark.createDataFrame(
        [(h, n, i) for h, es in entries_by_host.items() for i, _, n, _ in es], "host string, node_id string, ioc string")
    rank = spark.createDataFrame(
        list({(h, i, r) for h, es in entries_by_host.items() for i, r, _, _ in es}), "host string, ioc string, ioc_rank int")
    covers = spark.createDataFrame(
        list({(h, n, tuple(c)) for h, es in entries_by_host.items() for _, _, n, c in es}),
        "host string, root string, covers array<string>")
    rows = prov.cover_members(hits, rank, covers).collect()
    out = {}
    for r in rows:
        for number in range(r.first_graph, r.last_graph + 1):
            out.setdefault(r.host, {}).setdefault(number, set()).add(r.root)
    return {h: [g[k] for k in sorted(g)] for h, g in out.items()}


def test_greedy_cover_matches_sequential_walk(spark):
    # Invented hosts. h1: A (1 node), B (2), C (2); a1 covers A and B, so C's nodes extend the path.
    # h2: every first node covers only itself, so the walk descends through all four indicators.
    # h3: one indicator whose first node covers everything. h4: a node listed under two indicators.
    hosts = {
        "h1": [("A", 1, "a1", ["A", "B"]), ("B", 2, "b1", ["B"]), ("B", 2, "b2", ["B", "C"]),
               ("C", 3, "c1", ["C"]), ("C", 3, "c2", ["C"])],
        "h2": [("P", 1, "p1", ["P"]), ("P", 1, "p2", []), ("Q", 2, "q1", ["Q"]), ("Q", 2, "q2", ["Q"]),
               ("Q", 2, "q3", ["Q", "P"]), ("R", 3, "r1", []), ("S", 4, "s1", ["S"]), ("S", 4, "s2", ["S"])],
        "h3": [("X", 1, "x1", ["X"]), ("X", 1, "x2", ["X"]), ("X", 1, "x3", ["X"])],
        "h4": [("M", 1, "m1", ["M"]), ("N", 2, "m1", ["M"]), ("N", 2, "n2", ["N"])],
    }
    got = spark_cover(spark, hosts)
    for h, es in hosts.items():
        want = [set(x) for x in sequential_cover(es)]
        assert got.get(h, []) == want, h
    assert [sorted(g) for g in got["h1"]] == [["a1", "c1"], ["a1", "c1", "c2"]]


def test_greedy_cover_matches_sequential_walk_on_tables(spark, sf01):
    t = Tables(spark, sf01)
    ego = prov.suspicious_ego_networks(t.prov_links, t.prov_nodes, t.ioc_entries)
    hits = prov.node_ioc_matches(t.prov_nodes, t.ioc_entries)
    covers = prov.network_nodes(ego, "root").join(hits, ["host", "node_id"]).groupBy("host", "root").agg(
        F.collect_set("ioc").alias("covers"))
    rank = prov.ioc_match_counts(t.prov_nodes, t.ioc_entries).select("host", "ioc", F.col("first_rank").alias("ioc_rank"))
    cov = {(r.host, r.root): list(r.covers) for r in covers.collect()}
    entries = {}
    for r in hits.join(rank, ["host", "ioc"]).collect():
        entries.setdefault(r.host, []).append((r.ioc, r.ioc_rank, r.node_id, cov.get((r.host, r.node_id), [])))
    got = {}
    for r in prov.cover_members(hits, rank, covers).collect():
        for number in range(r.first_graph, r.last_graph + 1):
            got.setdefault(r.host, {}).setdefault(number, set()).add(r.root)
    assert entries
    for h, es in entries.items():
        want = [set(x) for x in sequential_cover(es)]
        assert [got.get(h, {})[k] for k in sorted(got.get(h, {}))] == want, h


def test_suspicious_subgraphs_edges_come_from_ego_networks(spark, sf01):
    t = Tables(spark, sf01)
    sub = prov.suspicious_subgraphs(t.prov_links, t.prov_nodes, t.ioc_entries)
    ego = prov.suspicious_ego_networks(t.prov_links, t.prov_nodes, t.ioc_entries)
    assert sub.count() > 0
    assert sub.select("host", "link_id").subtract(ego.select("host", "link_id")).count() == 0


def test_predict_set_numbers_suspicious_networks_first(spark):
    suspicious = spark.createDataFrame([("b", "p"), ("a", "z"), ("a", "m"), ("a", "m")], "host string, root string")
    benign = spark.createDataFrame([("a", "c"), ("b", "q"), ("b", "d")], "host string, seed string")
    out = prov.name_predict_set(suspicious, benign)
    assert [tuple(r) for r in out.orderBy("graph_id").collect()] == [
        (0, "a_suspicious_0", "a", "suspicious", "m"), (1, "a_suspicious_1", "a", "suspicious", "z"), (2, "a_benign_0", "a", "benign", "c"),
        (3, "b_suspicious_0", "b", "suspicious", "p"), (4, "b_benign_0", "b", "benign", "d"), (5, "b_benign_1", "b", "benign", "q")]
