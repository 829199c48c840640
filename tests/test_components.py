"""Connected components against a plain union-find over the same edges."""

from __future__ import annotations

import random

from almoner.operators.components import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_chain_cycle_star_and_isolated(spark):
    nodes = [f"n{i:04d}" for i in range(400)]
    edges = [(nodes[i + 1], nodes[i]) for i in range(150)]  # a long chain, written backwards
    edges += [(nodes[200 + i], nodes[200 + (i + 1) % 30]) for i in range(30)]  # a cycle
    edges += [(nodes[300], nodes[300 + i]) for i in range(1, 40)]  # a star
    edges += [(nodes[5], nodes[5]), (nodes[7], nodes[6]), (nodes[6], nodes[7])]  # loop and repeats
    random.Random(1).shuffle(edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "a string, b string"),
    ).collect()
    want = union_find(nodes, edges)
    assert {r.id: (r.component_id, r.component_size) for r in got} == want
