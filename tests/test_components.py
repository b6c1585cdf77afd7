"""Connected components equal a union-find over the same edges."""

import random
import re

from snaplog.operators.components import connected_components


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    # A long chain, a few random links and isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 60)] + [
        (rnd.choice(nodes[60:150]), rnd.choice(nodes[60:150])) for _ in range(70)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.label for r in got.collect()} == want


def test_size_estimate_does_not_grow_with_the_rounds(spark, capsys):
    """Each round joins the labels of the last one; the product of all their sizes must not build up."""
    nodes = [f"n{(i * 7919) % 1000:03d}" for i in range(300)]
    found = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 spark.createDataFrame(list(zip(nodes, nodes[1:])), "src string, dst string"))
    found.explain("cost")
    units = re.findall(r"sizeInBytes=[0-9.]+ (\w+)", capsys.readouterr().out)
    assert units and set(units) <= {"B", "KiB"}
