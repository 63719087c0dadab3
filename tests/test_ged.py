import itertools
import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import ged
from tessera.session import cut_lineage
from tessera.sources.tables import Tables


def test_no_task_forms_too_many_pairs(spark, monkeypatch):
    monkeypatch.setattr(ged, "TASK_PAIRS", 1000)
    catalog = spark.range(300).select(F.col("id").alias("gid"), F.when(F.col("id") < 200, "train").otherwise("test").alias("split"))
    tasks = ged.ged_pairs(catalog).withColumn("task", F.spark_partition_id()).groupBy("kind", "task").count().collect()
    assert sum(r["count"] for r in tasks) == 20100 + 20000 and max(r["count"] for r in tasks) < 4000


def test_both_ways_computes_distances_once(spark, sf001):
    t = Tables(spark, sf001)
    rows = ged.both_ways(ged.with_distances(ged.ged_pairs(t.graph_catalog), t.graph_edges))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_upper_bound_laws(spark, sf01):
    t = Tables(spark, sf01)
    pairs = ged.ged_pairs(t.graph_catalog)
    up = ged.ged_upper_bound(pairs, t.graph_edges)
    h = ged.ged_hausdorff(pairs, t.graph_edges)
    j = up.join(h, ["i", "j"]).collect()
    assert len(j) == pairs.count()
    for r in j:
        assert r.upper >= r.ged - 1e-9
        if r.i == r.j:
            assert r.upper == 0.0
        keys, vals = list(r.mapping.keys()), list(r.mapping.values())
        assert len(set(keys)) == len(keys) and len(set(vals)) == len(vals)


def test_edit_paths(spark, sf01):
    t = Tables(spark, sf01)
    pairs = ged.ged_pairs(t.graph_catalog)
    edges, nodes = {}, {}
    for r in t.graph_edges.collect():
        edges.setdefault(r.gid, {})[r.eid] = (r.src, r.dst)
        nodes.setdefault(r.gid, set()).update((r.src, r.dst))
    least = {(r.i, r.j): r.ged for r in ged.ged_hausdorff(pairs, t.graph_edges).collect()}
    upper = {(r.i, r.j): r.upper for r in ged.ged_upper_bound(pairs, t.graph_edges).collect()}
    rows = ged.ged_edit_paths(pairs, t.graph_edges).collect()
    assert len(rows) == len(least)
    for r in rows:
        a, b = edges.get(r.i, {}), edges.get(r.j, {})
        assert len(r.node_map) == len(set(r.node_map.values())) == min(len(nodes.get(r.i, ())), len(nodes.get(r.j, ())))
        assert len(set(r.edge_map.values())) == len(r.edge_map)
        assert all((r.node_map[a[e][0]], r.node_map[a[e][1]]) == b[f] for e, f in r.edge_map.items())
        assert r.deleted_edges == sorted(a.keys() - r.edge_map.keys()) and r.inserted_edges == sorted(b.keys() - set(r.edge_map.values()))
        assert r.deleted_nodes == sorted(nodes.get(r.i, set()) - r.node_map.keys())
        assert r.inserted_nodes == sorted(nodes.get(r.j, set()) - set(r.node_map.values()))
        assert least[r.i, r.j] <= r.cost == upper[r.i, r.j] and (r.i != r.j or r.cost == 0)


def _brute_ged(e1, e2):
    """Exact unit-cost GED of two tiny multigraphs by trying every partial node map."""
    from collections import Counter
    n1 = sorted({x for e in e1 for x in e}); n2 = sorted({x for e in e2 for x in e})
    c1, c2 = Counter(e1), Counter(e2)
    best = float("inf")
    for k in range(min(len(n1), len(n2)) + 1):
        for dom in itertools.combinations(n1, k):
            for img in itertools.permutations(n2, k):
                m = dict(zip(dom, img))
                cost = (len(n1) - k) + (len(n2) - k)
                mapped = Counter()
                for (a, b), c in c1.items():
                    if a in m and b in m:
                        mapped[(m[a], m[b])] += c
                    else:
                        cost += c
                inv = set(img)
                for (a, b), c in c2.items():
                    if not (a in inv and b in inv):
                        cost += c
                for key in set(mapped) | {k2 for k2 in c2 if k2[0] in inv and k2[1] in inv}:
                    cost += abs(mapped.get(key, 0) - c2.get(key, 0))
                best = min(best, cost)
    return best


def test_hausdorff_below_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows, graphs = [], []
    for g in range(12):
        n = rnd.randint(2, 4)
        es = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(rnd.randint(1, 5))]
        graphs.append(es)
        rows += [(g, k, a, b, "read") for k, (a, b) in enumerate(es)]
    edges = spark.createDataFrame(rows, "gid long, eid int, src int, dst int, relation string")
    pairs = spark.createDataFrame([(i, j, "train") for i in range(12) for j in range(i, 12)], "i long, j long, kind string")
    h = {(r.i, r.j): r.ged for r in ged.ged_hausdorff(pairs, edges).collect()}
    up = {(r.i, r.j): r.upper for r in ged.ged_upper_bound(pairs, edges).collect()}
    for (i, j), lb in h.items():
        exact = _brute_ged(graphs[i], graphs[j])
        assert lb <= exact + 1e-9 <= up[(i, j)] + 1e-9
        if i == j:
            assert lb == 0.0 and up[(i, j)] == 0.0


def test_hausdorff_symmetric_and_renumbering(spark, sf01):
    t = Tables(spark, sf01)
    e = t.graph_edges
    g = [r.gid for r in e.select("gid").distinct().orderBy("gid").limit(6).collect()]
    pairs = spark.createDataFrame([(a, b, "train") for a in g for b in g], "i long, j long, kind string")
    h = {(r.i, r.j): r.ged for r in ged.ged_hausdorff(pairs, e).collect()}
    assert all(h[(a, b)] == h[(b, a)] for a in g for b in g)
    renum = e.withColumn("src", F.col("src") * 7 + 3).withColumn("dst", F.col("dst") * 7 + 3)
    h2 = {(r.i, r.j): r.ged for r in ged.ged_hausdorff(pairs, renum).collect()}
    assert h == h2


def test_label_table_resumes(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    path = str(tmp_path / "labels")
    full = ged.ged_label_table(spark, t.graph_catalog, t.graph_edges, path, n_slices=4)
    rows = sorted(full.collect())
    # a second run finds every slice written and computes nothing new
    again = sorted(ged.ged_label_table(spark, t.graph_catalog, t.graph_edges, path, n_slices=4).collect())
    assert rows == again
    assert full.groupBy("i", "j").count().filter("count > 1").count() == 0


def test_label_costs_reduce_to_unit_bound(spark, sf01):
    t = Tables(spark, sf01)
    pairs = ged.ged_pairs(t.graph_catalog)
    unit = {(r.i, r.j): r.ged for r in ged.ged_hausdorff(pairs, t.graph_edges).collect()}
    rels = [r.relation for r in t.graph_edges.select("relation").distinct().collect()]
    free = ged.EditCosts(edge_sub={(a, b): 0.0 for a in rels for b in rels})
    blind = {(r.i, r.j): r.ged for r in ged.ged_label_costs(pairs, t.graph_edges, free).collect()}
    assert blind.keys() == unit.keys()
    assert all(abs(blind[k] - unit[k]) < 1e-9 for k in unit)
    aware = {(r.i, r.j): r.ged for r in ged.ged_label_costs(pairs, t.graph_edges).collect()}
    assert all(aware[k] >= unit[k] - 1e-9 for k in unit)
    assert all(aware[(g, g)] == 0.0 for (g, h) in unit if g == h)
    dear = ged.EditCosts(node_ins=2.0, node_del=2.0, default_edge=3.0, default_sub=4.0)
    scaled = {(r.i, r.j): r.ged for r in ged.ged_label_costs(pairs, t.graph_edges, dear).collect()}
    assert all(scaled[k] >= aware[k] - 1e-9 for k in unit)


def cheapest_edit(a, b, cost):
    """Exact edit cost of two tiny graphs (types by node, relation by node pair), over all node mappings."""
    (types_a, edges_a), (types_b, edges_b) = a, b
    best = float("inf")
    for image in itertools.permutations([*types_b, *[None] * len(types_a)], len(types_a)):
        to = dict(zip(types_a, image, strict=True))
        total = sum(cost("node", "delete", t) if to[n] is None else cost("node", "substitute", t, types_b[to[n]]) for n, t in types_a.items())
        total += sum(cost("node", "insert", t) for n, t in types_b.items() if n not in image)
        met = {(to[u], to[v]) for u, v in edges_a}
        for (u, v), relation in edges_a.items():
            other = edges_b.get((to[u], to[v]))
            apart = cost("edge", "delete", relation)
            total += apart if other is None else min(cost("edge", "substitute", relation, other), apart + cost("edge", "insert", other))
        total += sum(cost("edge", "insert", r) for e, r in edges_b.items() if e not in met)
        best = min(best, total)
    return best


def test_label_costs_stay_below_the_exact_cost(spark):
    rng = random.Random(5)
    types, relations = ["file", "process"], ["read", "write", "fork"]
    rows = [(item, op, x, "", rng.choice([0.5, 1.5, 2.0])) for item, labels in (("node", types), ("edge", relations))
            for op in ("insert", "delete") for x in labels[:-1]]
    rows += [("node", "substitute", "file", "process", 0.25), ("edge", "substitute", "read", "write", 0.75), ("edge", "substitute", "write", "read", 0.25)]
    told = {r[:4]: r[4] for r in rows}

    def cost(item, op, x, y=""):
        return 0.0 if op == "substitute" and x == y else told.get((item, op, x, y), 1.0)

    graphs = {}
    for gid in range(14):
        ends = list(itertools.product(range(rng.choice([2, 3])), repeat=2))
        edges = {e: rng.choice(relations) for e in rng.sample(ends, rng.randint(1, 4))}
        graphs[gid] = {n: rng.choice(types) for e in edges for n in e}, edges
    edges = spark.createDataFrame([(g, k, u, v, r) for g, (_, es) in graphs.items() for k, ((u, v), r) in enumerate(es.items())],
                                  "gid long, eid int, src int, dst int, relation string")
    nodes = spark.createDataFrame([(g, n, t.upper()) for g, (ns, _) in graphs.items() for n, t in ns.items()], "gid long, node int, node_type string")
    pairs = spark.createDataFrame(list(itertools.product(graphs, repeat=2)), "i long, j long")
    costs = ged.EditCosts.from_table(spark.createDataFrame(rows, "item string, operation string, label string, other_label string, cost double"))
    found = ged.ged_label_costs(pairs, edges, costs, nodes).collect()
    assert len(found) == len(graphs) ** 2
    for r in found:
        assert r.ged <= cheapest_edit(graphs[r.i], graphs[r.j], cost) + 1e-9
        assert r.ged == 0 if r.i == r.j else (r.n_i, r.n_j) == (len(graphs[r.i][0]), len(graphs[r.j][0]))
    assert sum(r.ged > 0 for r in found) > len(found) / 2


def test_label_costs_of_many_different_nodes(spark):
    """40 graphs of 150 nodes that all look different: 36 million pairs of nodes."""
    steps = spark.range(40 * 150).select((F.col("id") % 40).alias("gid"), F.expr("cast(id / 40 as int)").alias("node"))
    relations = F.explode(F.filter(F.array(*[F.when(F.col("node").bitwiseAND(1 << b) > 0, F.lit(f"r{b}")) for b in range(8)], F.lit("r")), lambda r: r.isNotNull()))
    edges = cut_lineage(steps.select("gid", F.col("node").alias("src"), F.col("node").alias("dst"), relations.alias("relation")))
    graphs = spark.range(40)
    pairs = graphs.select(F.col("id").alias("i")).join(graphs.select(F.col("id").alias("j")), how="cross")
    start = time.time()
    found = ged.ged_label_costs(pairs, edges).collect()
    assert time.time() - start < 20
    assert len(found) == 1600 and all((r.ged, r.n_i, r.n_j) == (0, 150, 150) for r in found)


def cheapest_by_trying_all(a, b):
    """Least matching cost of two lists of (self-loops, in, out), over all one-to-one maps."""
    a, b = sorted((a, b), key=len)
    costs = []
    for image in itertools.permutations(range(len(b)), len(a)):
        cost = sum(abs(x - y) for k, n in enumerate(image) for x, y in zip(a[k], b[n]))
        costs.append(cost + sum(1 + sum(b[n]) for n in range(len(b)) if n not in image))
    return min(costs)


def test_changed_and_added_graphs_get_new_labels(spark, tmp_path):
    def edges(sizes):
        return spark.createDataFrame([(g, k, 0, k + 1, "read") for g, n in sizes.items() for k in range(n)], "gid long, eid int, src int, dst int, relation string")

    def labels(sizes):
        catalog = spark.createDataFrame([(g, "train") for g in sizes], "gid long, split string")
        rows = ged.ged_label_table(spark, catalog, edges(sizes), path, n_slices=2).collect()
        fresh = ged.ged_label_table(spark, catalog, edges(sizes), str(tmp_path / f"fresh{len(os.listdir(tmp_path))}"), n_slices=2)
        assert sorted(rows) == sorted(fresh.collect()) and len(rows) == len(sizes) ** 2
        return spark.read.parquet(path).count()

    path = str(tmp_path / "labels")
    assert labels({1: 3, 2: 3, 3: 8}) == 9
    assert labels({1: 3, 2: 3, 3: 8}) == 9
    assert labels({1: 3, 2: 9, 3: 8}) == 9 + 5  # the changed graph's own pairs
    assert labels({1: 3, 2: 9, 3: 8, 4: 2}) == 14 + 7  # the added graph's
    assert labels({1: 3, 2: 9}) == 21


def test_blocks_and_auctions_of_many_graphs(spark, monkeypatch):
    # Invented graphs: a star, a ring, a star with a loop and a parallel edge, and one without edges.
    star = [(1, n, 0, n + 1) for n in range(5)]
    ring = [(2, n, n, (n + 1) % 4) for n in range(4)]
    mixed = [(3, n, 0, n) for n in range(3)] + [(3, 3, 0, 2)]
    edges = spark.createDataFrame([(*e, "r") for e in star + ring + mixed], "gid long, eid int, src int, dst int, relation string")
    pairs = spark.createDataFrame([(i, j) for i in range(1, 5) for j in range(1, 5)], "i long, j long")
    whole = sorted(ged.ged_hausdorff(pairs, edges).collect())
    monkeypatch.setattr(ged, "BLOCK_GRAPHS", 1)
    assert sorted(ged.ged_hausdorff(pairs, edges).collect()) == whole
    bound = {(r.i, r.j): r.ged for r in whole}
    assert bound[1, 4] == 6 + 5 and bound[4, 4] == bound[2, 2] == 0
    upper = {(r.i, r.j): r.upper for r in ged.ged_upper_bound(pairs, edges).collect()}
    assert set(upper) == set(bound) and all(upper[p] >= bound[p] for p in upper)
    assert upper[1, 4] == 11 and upper[1, 1] == 0 and upper[4, 4] == 0


def test_pairs_are_formed_once_if_their_graphs_are_known(spark):
    """Also with a graph in two splits, one without edges, one without a split and one without an id."""
    catalog = spark.createDataFrame([(1, "train"), (2, "train"), (2, "test"), (3, "test"), (4, "train"), (5, None), (6, "query"), (None, "test")],
                                    "gid long, split string")
    edges = spark.createDataFrame([(g, k, 0, k, "read") for g in (1, 2, 3, 5, 6) for k in range(g + 1)], "gid long, eid int, src int, dst int, relation string")
    formed = spark.sparkContext.accumulator(0)

    def note(i):
        formed.add(1)
        return i

    pairs = ged.ged_pairs(catalog).withColumn("i", F.udf(note, "long")("i"))
    found = ged.ged_hausdorff(pairs, edges, ged.paired_graphs(catalog)).collect()
    assert formed.value == len(found) == 6 + 3 * 3
    assert Counter(found) == Counter(ged.ged_hausdorff(ged.ged_pairs(catalog), edges).collect())
