"""Near-duplicate documents by a chosen-path join over their word shingles.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches a threshold. To find links without comparing all
documents, the sets are split recursively: at each step a group's documents go
on under values of shared minimum hashes drawn for that group, until the
groups are small enough to compare everybody. One such run finds a link with a known
probability, so enough runs are made to reach the wanted recall. Whatever has
been found similar is then compared exactly, group by group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summcorpus.llm.batches import small_batches
from summcorpus.llm.hashing import distinct_per_text, mix, set_hashes, shingles, text_buffers, words
from summcorpus.llm.prefilter import key_filter, may_hold
from summcorpus.operators.splitting import connected_groups
from summcorpus.workspace import run_dir

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.999
#: Minimum hashes of a document; documents in a group that is compared, not split; splits at least.
HASHES, SMALL, DEPTH = 64, 64, 4
#: Documents of a group that a task compares with as many others, by their sets and by their sketches.
BLOCK, SKETCH_BLOCK = 512, 1024
_SALTS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def splits_needed(texts: int) -> int:
    """Splits of a corpus before what is left of its groups is compared, whatever their size.

    Groups that shrink to a tenth each time are small by then. Others cost more
    comparisons, but no links; more splits would need more runs.
    """
    return max(DEPTH, math.ceil(math.log10(max(texts, 1) / SMALL)))


def runs_needed(threshold: float = THRESHOLD, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with probability recall.

    Each group draws one value, and a second with probability 1/threshold - 1,
    so that a pair at the threshold is expected to stay together in one subgroup.
    """
    met, second = 1.0, 1 / threshold - 1
    for _ in range(depth):
        one = 1 - threshold * met
        met = 1 - one * (1 - second + second * one)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(texts)
    return distinct_per_text(*shingles(*words(data, offsets), SHINGLE))


def _steps(paths: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Next paths of documents (rows of sketches) in groups (paths), and each one's row."""
    out = []
    for draw in range(2):
        chance = mix(paths + np.uint64(draw + 1))
        rows = np.arange(len(paths)) if draw == 0 else np.flatnonzero((chance >> np.uint64(11)).astype(float) / 2**53 < 1 / threshold - 1)
        which = (chance[rows] % np.uint64(HASHES)).astype(np.int64)
        out.append((mix(chance[rows] + sketches[rows, which].astype(np.uint64)), rows))
    return np.concatenate([p for p, _ in out]), np.concatenate([r for _, r in out])


def _sketch(docs: DataFrame, key: str) -> DataFrame:
    """Per document: key, content (hash of its shingle set, 0 if it has no word) and sketch (minimum hashes)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                values, offsets = _sets(rows.column("text"))
                some = np.flatnonzero(np.diff(offsets))
                least = np.zeros((rows.num_rows, HASHES), np.uint32)
                spread = mix(values + np.uint64(7))
                if len(some):
                    for i, salt in enumerate(_SALTS):
                        least[some, i] = np.minimum.reduceat(spread * salt, offsets[some]) >> np.uint64(32)
                sketches = pa.array([r.tobytes() for r in least], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(key), pa.array(set_hashes(values, offsets)), sketches], ["key", "content", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(sketch, f"key {kind}, content long, sketch binary")


def _split(nodes: DataFrame, threshold: float) -> DataFrame:
    """The subgroups of documents (content, path, sketch)."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, HASHES)
                paths, rows = _steps(np.asarray(batch.column("path")).astype(np.uint64), sketches, threshold)
                yield pa.RecordBatch.from_arrays([batch.column("content").take(pa.array(rows)), pa.array(paths.astype(np.int64))], ["content", "path"])

    return nodes.select("content", "path", "sketch").mapInArrow(split, "content long, path long")


def _in_blocks(groups: DataFrame, size: int) -> DataFrame:
    """Rows of groups (group, n, content), one for each task that compares a block with itself or another: task and side are added."""
    blocks = F.ceil(F.col("n") / size).cast("int")
    placed = groups.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("group", F.least("block", other), F.greatest("block", other)).alias("task"),
        F.when(F.col("block") == other, 0).when(F.col("block") < other, 1).otherwise(2).alias("side")))
    return placed.withColumn("p", F.explode(pairs)).select(*groups.columns, "p.*")


def _connect(path: np.ndarray, sketch: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a path (in one piece each) whose sketches look similar.

    Every row meets every other of its path, unless earlier pairs connect them already.
    """
    label, open_, found, lag = np.arange(len(path)), np.arange(len(path)), [], 0
    while True:
        lag += 1
        open_ = open_[open_ >= lag]
        open_ = open_[path[open_] == path[open_ - lag]]
        if not len(open_):
            break
        a = open_[label[open_] != label[open_ - lag]]
        a = a[(sketch[a] == sketch[a - lag]).mean(1) >= least]
        if len(a):
            found.append((a, a - lag))
            label[np.maximum(label[a], label[a - lag])] = np.minimum(label[a], label[a - lag])
            while (label[label] != label).any():
                label = label[label]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (open_, open_)


def _compare_sketches(groups: DataFrame, least: float) -> DataFrame:
    """Links (content, other) that connect all documents of a group (path) that look similar.

    A task holds one group at a time, so large ones come in blocks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, HASHES), np.uint32)

        def links(path: np.ndarray, content: np.ndarray, sketch: np.ndarray) -> pa.RecordBatch:
            a, b = _connect(path, sketch, least)
            return pa.RecordBatch.from_arrays([pa.array(content[a]), pa.array(content[b])], ["content", "other"])

        for batch in batches:
            if batch.num_rows:
                sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, HASHES)
                now = [np.concatenate(x) for x in zip(kept, (np.asarray(batch.column("path")), np.asarray(batch.column("content")), sketches))]
                whole = np.searchsorted(now[0], now[0][-1])  # the last group may go on
                yield links(*(x[:whole] for x in now))
                kept = tuple(x[whole:] for x in now)
        yield links(*kept)

    ordered = groups.repartition("path").sortWithinPartitions("path")
    return ordered.select("path", "content", "sketch").mapInArrow(compare, "content long, other long")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    often = np.bincount(column)[column] > 1
    owner, column = owner[often], np.unique(column[often], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    ends = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 4097, 4096))
    for a, b in zip(ends[:-1], ends[1:]):
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] % 4096] = 1
        total += has @ has.T
    return total


def _links_in_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links in groups of documents (task, side, content, copies, set), a row per document and task.

    Each row has how many documents of the task's other side are linked to it
    and one text linked to it, the least reachable one, which keeps connected ones connected.
    """

    def compare(rows: list[dict]) -> list[tuple]:
        sets = [np.frombuffer(r["set"], np.uint64) for r in rows]
        size = np.array([len(s) for s in sets])
        shared = _shared(sets)
        linked = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        np.fill_diagonal(linked, False)
        label, content = np.arange(len(rows)), [r["content"] for r in rows]
        while True:
            new = np.minimum(label, np.where(linked, label[None], len(rows)).min(1))
            new = new[new]
            if (new == label).all():
                break
            label = new
        side = np.array([r["side"] for r in rows])
        # A task of one block (side 0) counts all its pairs, a task of two (sides 1 and 2) those between them.
        counted = linked & ((side[:, None] != side) | (side == 0))
        n = counted @ np.array([r["copies"] for r in rows], np.int64)
        return [(content[i], int(n[i]), content[label[i]]) for i in range(len(rows))]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        out = lambda found: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["content", "links", "root"])
        for batch in batches:
            for row in batch.to_pylist():
                if row["task"] != task and rows:
                    yield out(compare(rows))
                    rows = []
                task = row["task"]
                rows.append(row)
        if rows:
            yield out(compare(rows))

    ordered = members.repartition("task").sortWithinPartitions("task", "side", "content")
    return ordered.select("task", "side", "content", "copies", "set").mapInArrow(links, "content long, links long, root long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per row of docs (key, text): key, class_id and n_links.

    Documents connected by links share a class_id, the least key among them;
    n_links is the number of other documents linked to this one, its copies
    included. Texts with the same shingles are handled as one text. A text
    shorter than a shingle is one shingle; null and wordless texts have no links and the class_id of
    their own key.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    sketched = kept(_sketch(docs, key), "sketches")
    texts = kept(sketched.where("content != 0").groupBy("content").agg(F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")), "texts")

    splits = splits_needed(texts.count())
    runs = F.explode(F.array(*[F.xxhash64(F.lit(run)) for run in range(runs_needed(threshold, recall, splits))]))
    nodes = _split(texts.select("content", runs.alias("path"), "sketch"), threshold)
    found = None
    for depth in range(1, splits + 1):
        nodes = kept(nodes, f"split-{depth}")
        sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        groups = kept(nodes.join(sizes, "path").join(texts.select("content", "sketch"), "content"), f"groups-{depth}")
        ready = groups.where(F.col("n") <= SMALL).select("path", "content", "sketch")
        if depth == splits:
            large = _in_blocks(groups.where(F.col("n") > SMALL).withColumnRenamed("path", "group"), SKETCH_BLOCK)
            ready = ready.unionByName(large.select(F.col("task").alias("path"), "content", "sketch"))
        # Sketches estimate the similarity to within some hundredths; what looks a little less similar is compared too.
        links = _compare_sketches(ready, threshold - 0.2)
        found = links if found is None else found.unionByName(links)
        nodes = _split(groups.where(F.col("n") > SMALL), threshold)
    found = kept(found.distinct(), "candidates")
    alike = connected_groups(found.unionByName(found.select(F.col("other").alias("content"), "other")), "content", "other")

    # Groups are compared in blocks, each with itself and with every other.
    sizes = alike.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    members = kept(_in_blocks(alike.join(sizes, "group"), BLOCK).select("content", "task", "side"), "members")
    wanted = spark.sparkContext.broadcast(key_filter(members, "content"))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                values, offsets = _sets(batch.column("text").slice(at, 500))
                content = set_hashes(values, offsets)
                first = np.unique(content, return_index=True)[1]
                rows = first[may_hold(wanted.value, content[first])]
                sets = [values[offsets[i] : offsets[i + 1]].tobytes() for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(content[rows]), pa.array(sets, pa.binary())], ["content", "set"])

    sets = docs.select("text").mapInArrow(needed, "content long, set binary").join(alike.select("content"), "content", "left_semi").dropDuplicates(["content"])
    linked = kept(_links_in_blocks(members.join(sets, "content").join(texts.select("content", "copies"), "content"), threshold), "links")
    classes = connected_groups(linked.select("content", "root").union(linked.select("root", "root")), "content", "root")
    counts = linked.groupBy("content").agg(F.sum("links").alias("links"))

    known = texts.select("content", "copies").join(classes, "content", "left").join(counts, "content", "left").select(
        "content", F.coalesce("group", "content").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # A class of a third of all documents is no hot key: its least key is found by partial minimums.
    placed = sketched.select("key", "content").join(known, "content", "left")
    least = placed.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("key").alias("_least"))
    return placed.join(least, "group", "left").select(
        F.col("key").alias(key), F.coalesce("_least", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The first row of each class of near_duplicates; texts without words all stay."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "numbered")
    # Written once, so that a row keeps its number however often it is read.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    kept = near_duplicates(rows, "_row", threshold, recall).where("class_id = _row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))
