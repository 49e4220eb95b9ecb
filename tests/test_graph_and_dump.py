"""Connected components against a brute-force union-find, and dump parsing."""

import random

import pytest

from stockroom.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_token = {}
    for n, t in edges:
        by_token.setdefault(t, []).append(n)
    for members in by_token.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 121))
    edges = [(rng.choice(nodes), f"t{rng.randrange(90)}") for _ in range(140)]
    edges += [(n, "hot") for n in nodes[:30]]  # one token shared by many nodes
    expected = _union_find(nodes, edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "n long"), spark.createDataFrame(edges, "n long, t string"), "n", "t"
    )
    assert {r.n: r.label for r in got.collect()} == expected


def test_long_chain_is_one_component(spark):
    from stockroom.operators.graph import link_components

    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    assert link_components(chain, "a", "b").selectExpr("count(*)", "max(component)").first() == (1001, 0)


def test_json_arrays_are_read_by_many_tasks(spark, tmp_path):
    from stockroom.sources.documents import read_json_file

    schema = "k long, note string"
    # Made-up documents; the last file but one is cut off, the last one lacks a comma.
    documents = [f'{{"k": {k}, "note": "a ], [{{ b"}}' for k in range(300_000)]
    texts = {
        "own_lines": "[\n" + ",\n".join(documents) + "\n]\n",
        "export": "[" + ",\r\n".join(documents[:50]) + "]",
        "one_line": "[" + ",".join(documents[:50]) + "]",
        "nested": '[\n{"k": 1, "more": [{"x": 1},\n{"x": 2}]},\n{"k": 2}\n]',
        "object": '{"k": 1,\n"note": "a"}',
        "cut": "[\n" + ",\n".join(documents[:50]) + ",\n{",
        "no_comma": "[\n" + "\n".join(documents[:50]) + "\n]",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, newline="")
    read = {name: read_json_file(spark, str(tmp_path / name), schema) for name in texts}
    assert {name: read[name].count() for name in list(texts)[:5]} == {"own_lines": 300_000, "export": 50, "one_line": 50, "nested": 2, "object": 1}
    assert read["own_lines"].rdd.getNumPartitions() > 1
    assert read["own_lines"].where("k = 299999").first().note == "a ], [{ b"
    for name in ("cut", "no_comma"):
        with pytest.raises(Exception, match="(?i)malformed"):
            read[name].collect()
