"""Global positions and connected components against brute force."""

import random

from pyspark.sql import functions as F

from kinfold.operators.graph import connected_components
from kinfold.operators.ordering import with_positions


def test_positions_are_gap_free_and_ordered_with_nulls_first(spark):
    rng = random.Random(3)
    keys = [rng.choice([None, *range(40)]) for _ in range(500)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long").repartition(5)
    rows = with_positions(df, [F.col("k").asc_nulls_first()], partitions=7).collect()
    got = [r["k"] for r in sorted(rows, key=lambda r: r["position"])]
    assert sorted(r["position"] for r in rows) == list(range(1, 501))
    assert got == sorted(keys, key=lambda k: (k is not None, k if k is not None else 0))


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long chain
    edges += [(5000, 5001 + i) for i in range(60)]  # a hub
    edges += [(7000, 7000)]  # an isolated node
    df = spark.createDataFrame(edges, "s long, d long")
    got = {r["node"]: r["component"] for r in connected_components(df, "s", "d").collect()}
    assert got == union_find(edges)


def test_components_over_struct_nodes(spark):
    edges = [((0, 5), (1, 1)), ((0, 3), (1, 1)), ((0, 9), (1, 2))]
    df = spark.createDataFrame([({"kind": a[0], "id": a[1]}, {"kind": b[0], "id": b[1]}) for a, b in edges],
                               "s struct<kind:int,id:long>, d struct<kind:int,id:long>")
    got = {(r["node"]["kind"], r["node"]["id"]): (r["component"]["kind"], r["component"]["id"])
           for r in connected_components(df, "s", "d").collect()}
    assert got[(0, 5)] == (0, 3) and got[(1, 1)] == (0, 3) and got[(0, 9)] == (0, 9)
