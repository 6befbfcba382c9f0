"""Reproducible orders and exact splits by key, without a single-partition sort.

The order of keys is the order of a seeded 64-bit hash (ties broken by the key
itself), so it is the same under any partitioning or row order. Exact ranks
come from bucketing the hash range: the high bits of the hash pick one of a
few thousand buckets, a tiny per-bucket count table gives each bucket its
offset, and a row_number inside each bucket completes the rank. Only the
bucket table, whose size is fixed by the bucket count, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summcorpus.workspace import shared_dir

#: Default seed of the shuffle and of the splits.
SEED = 42
#: Share of ids that go to train, and share of the rest that goes to val.
TRAIN_FRACTION = 0.8
VAL_FRACTION_OF_REST = 0.5
#: Number of hash buckets used to rank keys (a power of two).
RANK_BUCKETS = 4096


def exclude_keys(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of df whose key equals no key of other; null keys are kept."""
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("_other_key")).where(F.col("_other_key").isNotNull())
    return df.join(keys, df[key] == keys["_other_key"], "left_anti")


def shuffle_positions(keys: DataFrame, key: str, seed: int = SEED, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Distinct keys with position 1..n in a seeded random order, plus the total n.

    keys may hold repeats; they are reduced to distinct values first.
    """
    bits = max(1, (buckets - 1).bit_length())
    ids = keys.select(key).distinct()
    ids = ids.withColumn("_h", F.xxhash64(F.lit(str(seed)), F.col(key)))
    ids = ids.withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = ids.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias("n"),
    )
    ranked = ids.join(F.broadcast(offsets), "_b")
    inner = Window.partitionBy("_b").orderBy("_h", F.col(key).asc_nulls_first())
    ranked = ranked.withColumn("position", (F.col("_off") + F.row_number().over(inner)).cast("bigint"))
    return ranked.select(key, "position", F.col("n").cast("bigint"))


def split_sizes(n, train: float = TRAIN_FRACTION, val_of_rest: float = VAL_FRACTION_OF_REST):
    """Train and val sizes as Columns: round-half-even cuts of n."""
    n_train = F.bround(F.lit(train) * n, 0).cast("bigint")
    n_val = F.bround(F.lit(val_of_rest) * (n - n_train), 0).cast("bigint")
    return n_train, n_val


def exact_split(keys: DataFrame, key: str, seed: int = SEED, train: float = TRAIN_FRACTION,
                val_of_rest: float = VAL_FRACTION_OF_REST, names=("train", "val", "test")) -> DataFrame:
    """One row per distinct key with its split; sizes are exact round-half-even cuts."""
    ranked = shuffle_positions(keys, key, seed)
    n_train, n_val = split_sizes(F.col("n"), train, val_of_rest)
    split = (
        F.when(F.col("position") <= n_train, names[0])
        .when(F.col("position") <= n_train + n_val, names[1])
        .otherwise(names[2])
    )
    return ranked.select(key, split.alias("split"))


def assign_splits(df: DataFrame, key: str = "article_id", seed: int = SEED, train: float = TRAIN_FRACTION,
                  val_of_rest: float = VAL_FRACTION_OF_REST, names=("train", "val", "test")) -> DataFrame:
    """Every row of df with the split of its key; a repeated key never spans two splits.

    The label table has one row per key; joining it back is a shuffle join
    whose hot keys adaptive execution splits.
    """
    labels = exact_split(df, key, seed, train, val_of_rest, names).withColumnRenamed(key, "_split_key")
    joined = df.join(labels, df[key].eqNullSafe(labels["_split_key"]), "inner")
    return joined.drop("_split_key")


def spread_labels(edges: DataFrame, labels: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """One round of connected_groups: labels (node, group) with better groups and whether each moved.

    A node hears of the least label among all nodes it shares a link with. So
    does the node that its old label names, which joins whole groups at once
    rather than one node at a time. Then every node takes its label's own label.
    """
    by_link = edges.join(labels, node).groupBy(link).agg(F.min("group").alias("_least"))
    heard = edges.join(by_link, link).groupBy(node).agg(F.min("_least").alias("_least")).join(labels, node)
    offers = heard.select(node, "_least").union(heard.select("group", "_least")).groupBy(node).agg(F.min("_least").alias("_offer"))
    stepped = labels.join(offers, node).select(node, "group", F.least("group", "_offer").alias("_step"))
    parents = stepped.select(F.col(node).alias("_parent"), F.col("_step").alias("_above"))
    jumped = stepped.join(parents, stepped["_step"] == parents["_parent"])
    return jumped.select(node, F.least("_step", "_above").alias("group"), (F.least("_step", "_above") < F.col("group")).alias("moved"))


def connected_groups(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """Connected components of a node-link bipartite graph, labelled by their least node.

    edges holds (node, link) pairs; two nodes are connected when they share a
    link, transitively. The number of rounds grows with the logarithm of the
    longest chain. Labels are checkpointed to the shared folder each round so lineage
    stays short. Returns (node, group) for every node of edges.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(node, link).where(F.col(node).isNotNull()).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("group", F.col(node))
    while True:
        labels = spread_labels(edges, labels, node, link).checkpoint()
        if labels.where("moved").isEmpty():
            return labels.drop("moved")
        labels = labels.drop("moved")
