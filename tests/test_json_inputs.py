"""JSON readers: files written by the test are read back into the declared table layouts."""

import json

from tessera.sources import json_inputs as ji
from tessera.sources.json_lists import read_list_entries
from tessera.sources.tables import SCHEMAS


def layout(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def write(path, obj):
    path.write_text(json.dumps(obj))
    return str(path)


def test_node_link_graphs(spark, tmp_path):
    d = tmp_path / "graphs"
    d.mkdir()
    # made-up provenance graphs of two hosts; node ids of the second file are numbers
    write(d / "provenanceGraph_training_hostA.json", {
        "directed": True, "multigraph": True, "graph": {},
        "nodes": [{"id": "p/1", "type": "Process"}, {"id": "f/a.exe", "type": "file"}],
        "links": [{"source": "p/1", "target": "f/a.exe", "key": 0, "relation": "write"},
                  {"source": "p/1", "target": "f/a.exe", "key": 1, "type": "read"},
                  {"source": "p/1", "target": "p/1"}],
    })
    write(d / "provenanceGraph_testing_hostB.json", {
        "directed": True, "multigraph": True, "graph": {},
        "nodes": [{"id": 7, "type": "process"}, {"id": 8}], "links": [{"source": 7, "target": 8, "key": 0}],
    })
    links, nodes = ji.read_node_link_graphs(spark, str(d))
    assert layout(links.schema) == layout(SCHEMAS["prov_links"]) and layout(nodes.schema) == layout(SCHEMAS["prov_nodes"])
    got = sorted((r.host, r.source, r.target, r.link_key, r.relation, r.source_type, r.target_type)
                 for r in links.collect())
    assert got == [
        ("hostA", "p/1", "f/a.exe", 0, "write", "Process", "file"),
        ("hostA", "p/1", "f/a.exe", 1, "read", "Process", "file"),
        ("hostA", "p/1", "p/1", 0, None, "Process", "Process"),
        ("hostB", "7", "8", 0, None, "process", None),
    ]
    assert links.select("link_id").distinct().count() == 4
    assert sorted((r.host, r.node_id, r.node_type) for r in nodes.collect()) == [
        ("hostA", "f/a.exe", "file"), ("hostA", "p/1", "Process"), ("hostB", "7", "process"), ("hostB", "8", None)]


def test_one_document_read_by_many_tasks(spark, tmp_path):
    # made-up entries with every character that could be mistaken for an object border
    odd = ['}, {"id": "x"}, {', "\\", '\\"', '"], "links": [{', "line\nbreak", "é\u2028😀", "{" * 40, '{"' * 9, "", None, "x" * 3000]
    nodes = [{"id": f"n{k}", "type": odd[k % len(odd)], "more": {"a": [{}, {"b": [1]}], "c": odd[k % 7]}} for k in range(300)]
    nodes += [{"id": "n1", "type": "late"}, {"id": "n2", "type": None}]
    links = [{"source": f"n{k % 310}", "target": "n1", "key": k, "link_id": k, "detail": odd[k % len(odd)], "type": "read"} for k in range(500)]
    graph = {"directed": True, "graph": {"nodes": [{"id": "no"}]}, "tags": [1, 2], "nodes": nodes, "links": links, "end": {"links": [{}]}}
    folder = tmp_path / "graphs"
    folder.mkdir()
    (folder / "g_a.json").write_text(json.dumps(graph, ensure_ascii=False))
    (folder / "g_b.json").write_text(json.dumps(graph, indent=2))
    types = {n["id"]: n["type"] for n in nodes}
    want = sorted((e["link_id"], e["source"], e["key"], e["detail"] or "-", types.get(e["source"]) or "-", "late") for e in links)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("1000", "7001", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            found, told = ji.read_node_link_graphs(spark, str(folder))
            rows = found.collect()
            for host in ("a", "b"):
                assert sorted((r.link_id, r.source, r.link_key, r.detail or "-", r.source_type or "-", r.target_type) for r in rows if r.host == host) == want
            assert told.count() == 2 * len(nodes)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_ioc_json(spark, tmp_path):
    # made-up indicators, one with a trailing space kept as written
    p = write(tmp_path / "iocs.json", {"ipv4addr": ["10.0.0.9"], "fqdn": [], "filename": ["x.exe ", "Y.DLL"]})
    got = sorted(tuple(r) for r in ji.read_ioc_json(spark, p).collect())
    assert got == [("filename", "Y.DLL"), ("filename", "x.exe "), ("ipv4addr", "10.0.0.9")]


def test_question_json(spark, tmp_path):
    # made-up benchmark questions, ids as strings and numbers, one without English
    p = write(tmp_path / "bench.json", {"questions": [
        {"id": "1", "question": [{"language": "de", "string": "Wer?"}, {"language": "en", "string": " Who? "}]},
        {"id": 2, "question": [{"language": "fr", "string": "Qui ?"}]},
    ]})
    df = ji.read_question_json(spark, p)
    assert layout(df.schema) == layout(SCHEMAS["bench_questions"])
    assert sorted(tuple(r) for r in df.collect()) == [(1, 0, "de", "Wer?"), (1, 1, "en", " Who? "), (2, 0, "fr", "Qui ?")]


def test_result_json(spark, tmp_path):
    d = tmp_path / "results"
    d.mkdir()
    # made-up saved answers of two questions; the second is the empty answer of a refused request
    write(d / "answers_12.json", {"head": {"vars": ["uri"]}, "results": {"bindings": [
        {"uri": {"type": "uri", "value": "http://kg.example/r/A"}},
        {"uri": {"type": "typed-literal", "value": "1999", "datatype": "http://www.w3.org/2001/XMLSchema#gYear"}},
    ]}})
    write(d / "answers_13.json", {"head": {"vars": []}, "results": {"bindings": []}, "status": 414})
    df = ji.read_result_json(spark, str(d), "system")
    assert layout(df.schema) == layout(SCHEMAS["sparql_bindings"])
    assert sorted(tuple(r) for r in df.collect()) == [
        ("system", 12, 0, "uri", "uri", None, "http://kg.example/r/A", None, None),
        ("system", 12, 1, "uri", "typed-literal", "http://www.w3.org/2001/XMLSchema#gYear", "1999", None, None),
    ]


def test_entries_are_taken_from_the_text_once(spark, tmp_path):
    # a made-up graph; one of its nodes has no type, and one list is empty
    path = write(tmp_path / "g_a.json", {"nodes": [{"id": "n", "type": None}, {"id": "n", "type": "file"}], "links": []})
    entries = read_list_entries(spark, path)
    assert entries.inputFiles() == []  # later uses don't go back to the documents
    assert [(r.list, json.JSONDecoder().raw_decode(r.entry)[0]["type"]) for r in entries.orderBy("block", "number").collect()] == [
        ("nodes", None), ("nodes", "file")]
