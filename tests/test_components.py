"""Connected components against union-find."""

import random

from perrong.operators.components import connected_components


def union_find(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def components(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:20] + [(7, 7), (900, 900)]
    assert components(spark, edges) == union_find(edges)


def test_long_chain_in_shuffled_order(spark):
    nodes = list(range(1500))
    random.Random(3).shuffle(nodes)
    edges = list(zip(nodes, nodes[1:]))
    assert set(components(spark, edges).values()) == {0}


def test_nulls_and_empty(spark):
    assert components(spark, [(1, None), (None, None), (2, 3)]) == {2: 2, 3: 2}
    assert components(spark, []) == {}
