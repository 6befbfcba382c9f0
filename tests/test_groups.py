"""Connected groups against a union-find on small made-up graphs; the grouped split keeps groups whole."""

import random

from pyspark.sql import functions as F

from summcorpus.operators import splitting


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for node, link in edges:
        find(node)
        by_link.setdefault(link, []).append(node)
    for nodes in by_link.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_groups_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(n, f"self:{n}") for n in nodes]
    edges += [(rng.choice(nodes), f"k{rng.randrange(60)}") for _ in range(90)]
    # A chain that needs several rounds to settle.
    edges += [(f"n{i:03d}", f"chain{i}") for i in range(100, 110)] + [(f"n{i + 1:03d}", f"chain{i}") for i in range(100, 110)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r["node"]: r["group"] for r in splitting.connected_groups(df, "node", "link").collect()}
    assert got == union_find(edges)


def test_long_chain_in_random_order_settles_in_few_rounds(spark):
    # 1,000 ids, each sharing one link with the next, numbered without regard to their places in the chain.
    names = [f"c{i:04d}" for i in range(1000)]
    random.Random(3).shuffle(names)
    edges = [(n, f"l{i}") for i, n in enumerate(names)] + [(n, f"l{i}") for i, n in enumerate(names[1:])]
    df = spark.createDataFrame(edges, "node string, link string").coalesce(2).checkpoint()
    labels = df.select("node").distinct().withColumn("group", F.col("node"))
    for rounds in range(1, 20):
        labels = splitting.spread_labels(df, labels).checkpoint()
        if labels.where("moved").isEmpty():
            break
        labels = labels.drop("moved")
    assert rounds < 20 and [r[0] for r in labels.select("group").distinct().collect()] == ["c0000"]
