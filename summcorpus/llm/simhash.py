"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits, found exactly.

Fingerprints are searched in vantage-point trees. Over all 64 bits unrelated
fingerprints lie about 32 bits from any vantage point, where a bound of a few
bits rules out next to nothing. The trees therefore stand over fingerprints
that already agree in two of six blocks of bits, as any two within four bits
do for at least one pair of blocks. A tree too large for one task is dealt out
by distance from its vantage point: a fingerprint within the radius of a
shard's border also goes to the shard beyond it, so both ends of every link
meet somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summcorpus.operators.splitting import connected_groups
from summcorpus.workspace import run_dir

#: Words in a shingle and seed of its hash.
SHINGLE, SEED = 4, 42
#: Fingerprints of at most this many differing bits are linked.
RADIUS = 4
#: Blocks that the 64 bits are cut into; RADIUS differing bits leave at least BLOCKS - RADIUS of them alike.
BLOCKS = 6
#: Fingerprints of a tree that one task holds; larger trees are dealt out.
TREE = 8192
#: Distances from the vantage point that one shard covers.
RING = 8
#: Shingles hashed at a time, and fingerprints compared with all of a small tree's neighbours at once.
_HASHED, _SMALL = 65_536, 16


def simhash(text: bytes | None, size: int = SHINGLE, seed: int = SEED) -> int:
    """64 bits, each 1 if it is set in over half of the hashes of the text's shingles.

    Words stand between ASCII white space; A-Z count as small letters. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)))) if len(words) > size else iter([b" ".join(words)])
    total, ones = max(len(words) - size + 1, 1), np.zeros(64, np.int64)
    for at in range(0, total, _HASHED):
        some = min(_HASHED, total - at)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, some), repeat(seed)), "<u8", some)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(some, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint) of every document; the fingerprint is a long that holds the 64 bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([simhash(t.as_py()) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], [key, "fingerprint"])

    return docs.select(key, F.col(text).cast("binary")).mapInArrow(hashed, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def tree_links(points: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all fingerprints within radius of one another, directly or through others.

    A branch is split at the median distance from its vantage point where the
    triangle bound leaves clearly less to compare. Otherwise its fingerprints
    are gathered group by group: once reached, one is not compared again, so a
    dense group of n gives n links, not n squared.
    """
    branches = [points]
    while branches:
        rest = branches.pop()
        if len(rest) > _SMALL:
            away = np.bitwise_count(rest ^ rest[0])
            cut = np.median(away)
            inner, outer = rest[away <= cut], rest[away > cut - radius]
            if len(inner) ** 2 + len(outer) ** 2 < 0.8 * len(rest) ** 2:
                branches += [inner, outer]
                continue
        while len(rest) > 1:
            root, rest, reached = rest[0], rest[1:], [rest[0]]
            while reached and len(rest):
                near = np.bitwise_count(rest ^ reached.pop()) <= radius
                if near.any():
                    found, rest = rest[near], rest[~near]
                    reached.extend(found)
                    yield found, np.full(len(found), root)


def _shards(points: DataFrame, radius: int, blocks: int, size: int) -> DataFrame:
    """(shard, fingerprint): every two fingerprints within radius share a shard, and none holds much over 2 * size."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen) for chosen in combinations(zip(edges, edges[1:]), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    rows = points.select("fingerprint", F.explode(keys).alias("tree"))
    large = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("vantage")).where(F.col("n") > size)
    away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
    ring = F.floor(away / RING).cast("int")
    parts = F.coalesce(F.ceil(F.col("n") / size), F.lit(1)).cast("int")
    rows = rows.join(large, "tree", "left").select(
        "fingerprint", "tree", parts.alias("parts"), F.pmod(F.hash("fingerprint"), parts).alias("own"),
        F.explode(F.when(F.col("vantage").isNull(), F.array(F.lit(0))).when(away % RING >= RING - radius, F.array(ring, ring + 1)).otherwise(F.array(ring))).alias("ring"))
    # A ring that is still large is cut into parts, each of which meets every other.
    rows = rows.select("fingerprint", "tree", "ring", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return rows.select(F.xxhash64("tree", "ring", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "fingerprint")


def _search(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(shard: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
            ends, starts = [], []
            # Small trees: each fingerprint against those after it, all trees at once.
            for k in range(1, min(_SMALL, len(shard))):
                near = (shard[k:] == shard[:-k]) & (np.bitwise_count(points[k:] ^ points[:-k]) <= radius)
                ends.append(points[k:][near])
                starts.append(points[:-k][near])
            borders = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1, append=shard[-1] + 1))
            for a in np.flatnonzero(np.diff(borders) > _SMALL):
                for found, root in tree_links(points[borders[a] : borders[a + 1]], radius):
                    ends.append(found)
                    starts.append(root)
            node, link = (np.concatenate([*x, np.zeros(0, np.uint64)]).view(np.int64) for x in (ends, starts))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([node, link])), pa.array(np.concatenate([link, link]))], ["node", "link"])

        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            held = [np.concatenate([held[0], batch.column(0).to_numpy()]), np.concatenate([held[1], batch.column(1).to_numpy().view(np.uint64)])]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0  # the last tree may go on
            if whole:
                yield linked(held[0][:whole], held[1][:whole])
                held = [x[whole:] for x in held]
        if len(held[0]):
            yield linked(*held)

    return search


def fingerprint_links(points: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS, size: int = TREE) -> DataFrame:
    """(node, link) pairs: fingerprints within radius of one another, directly or through others, share links.

    points has distinct fingerprints. More blocks make smaller trees and more rows: 6 give 15 of each
    fingerprint and trees that agree in about 21 bits, 7 give 35 and 27 bits.
    """
    if blocks <= radius:
        raise ValueError("blocks must exceed radius")
    shards = _shards(points.select("fingerprint"), radius, blocks, size)
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search(radius), "node long, link long")


def simhash_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS,
                       blocks: int = BLOCKS, size: int = TREE) -> DataFrame:
    """Each document's fingerprint (16 hex digits) and component_id, the least key it is linked with.

    Links run through any number of documents. A null, empty or blank text has
    fingerprint zero and is linked like any other. Repeated rows stay; other
    columns are left out.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "simhash")
    fingerprints(docs, key, text).write.parquet(path)
    made = spark.read.parquet(path)
    first = made.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = connected_groups(fingerprint_links(first, radius, blocks, size))
    linked = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))
    least = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    owner = linked.join(least, "group").select(F.col("fingerprint").alias("_f"), "component_id")
    return made.join(owner, F.col("fingerprint") == F.col("_f")).select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
