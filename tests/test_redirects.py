"""Final resources against a step-by-step walk over made-up redirects."""

from __future__ import annotations

import random

from tessera.operators.redirects import REDIRECT, canonical_triples, final_resources


def walk(to, uri):
    seen = []
    while uri in to and uri not in seen:
        seen.append(uri)
        uri = to[uri]
    return min(seen[seen.index(uri):]) if uri in seen else uri


def test_redirects_equal_a_walk(spark):
    draw = random.Random(1)
    rows = [(f"r{draw.randrange(90)}", REDIRECT, f"r{draw.randrange(90)}") for _ in range(60)]
    rows += [(f"c{k:03}", f"http://x{REDIRECT}", f"c{k + 1:03}") for k in range(70)] + [("o1", REDIRECT, "o1"), ("o3", REDIRECT, "o2"), ("o2", REDIRECT, "o3")]
    rows += [(a, "label", b) for a, _, b in rows] + [("c000", "label", "C000 "), ("c070", "label", "C000 "), ("x", "wikiPageRedirects", "c000")]
    triples = spark.createDataFrame([*rows, rows[0]], "subject string, predicate string, object string")
    to = {}
    for a, p, b in rows:
        if p.endswith(REDIRECT):
            to[a] = min(b, to.get(a, b))
    assert {r.uri: r.final for r in final_resources(triples).collect()} == {a: walk(to, a) for a in to}
    once = canonical_triples(triples)
    want = sorted({(walk(to, a), p, walk(to, b)) for a, p, b in rows if not p.endswith(REDIRECT)})
    assert sorted(map(tuple, once.collect())) == want == sorted(map(tuple, canonical_triples(once).collect()))
