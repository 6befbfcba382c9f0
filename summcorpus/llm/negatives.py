"""Hard negatives for embedding training: rows of other labels that score just below an anchor's positives.

A positive is one of an anchor's best-scoring rows of its own label. Its
negatives are the best-scoring rows of other labels whose score lies in a
window below the positive's. Anchors meet all rows in blocks: a task holds a
block of anchors, rows stream past it, and only what can still be among the
first few of an anchor or of a window leaves the task. These pair scores are
then sorted by (anchor, descending score, id) in the shuffle itself, and one
pass over the sorted rows opens a window at each positive and hands out the
negatives that follow, so no anchor's rows are ever held together.

Scores are integers: components are multiplied by SCALE and rounded down, so
they do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from summcorpus.workspace import run_dir

#: Components are floor(SCALE * x).
SCALE = 256
#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in hundredths of its positive's, both ends included.
LOWEST, HIGHEST = 30, 90
#: Anchors that a task holds, and rows that stream past them.
ANCHOR_BLOCK, ROW_BLOCK = 1024, 8192
_SLICE = 512
_NONE = np.iinfo(np.int64).min


class FirstFew:
    """The first k (score, id) of every group: higher scores first, then smaller ids.

    Ids must be offered in ascending order, so that an equal score offered later never displaces one.
    """

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, _NONE)
        self.group = self.score = self.id = np.zeros(0, np.int64)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = place == self.k - 1
        self.least[group[full]] = score[full]
        self.group, self.score, self.id = (x[place < self.k] for x in (group, score, ids))


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list column as a matrix; what a vector lacks is zero, what it has beyond width is left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of a with all rows of b."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _pass_by(k: int, windows: int):
    """Score each cell's rows against its anchors; returns (anchor_id, id, score) of those worth keeping.

    windows = 0 keeps the first k rows of the anchor's own label; otherwise each anchor brings
    up to that many positive scores, and the first k rows of other labels are kept for each.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, anchors, last = None, [], None, None

        def start() -> tuple:
            ids, labels, vectors, scores = (pa.concat_arrays(x) for x in zip(*held))
            opened = np.full((len(ids), max(windows, 1)), _NONE)
            for i, found in enumerate(scores.to_pylist() if windows else []):
                opened[i, : len(found or [])] = found or []
            return ids.to_numpy(), labels.to_numpy(), _matrix(vectors), opened, FirstFew(len(ids) * max(windows, 1), k)

        def kept() -> Iterator[pa.RecordBatch]:
            if anchors:
                few = anchors[4]
                found = np.unique(np.stack([few.group // max(windows, 1), few.id, few.score]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(anchors[0][found[0]]), pa.array(found[1]), pa.array(found[2])], ["anchor_id", "id", "score"])

        def score(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
            own_ids, own_labels, own, opened, few = anchors
            scores = _products(own, vectors)
            same = own_labels[:, None] == labels[None, :]
            for w in range(max(windows, 1)):
                group = np.arange(len(own_ids)) * max(windows, 1) + w
                if windows:
                    p = opened[:, w].astype(object)  # whole numbers of any size
                    low = np.array([-(-LOWEST * x // 100) if x != _NONE else 1 for x in p], np.int64)
                    high = np.array([HIGHEST * x // 100 if x != _NONE else 0 for x in p], np.int64)
                    fits = ~same & (scores >= low[:, None]) & (scores <= high[:, None])
                else:
                    fits = same & (own_ids[:, None] != ids[None, :])
                a, b = np.nonzero(fits & (scores > few.least[group][:, None]))
                few.offer(group[a], scores[a, b], ids[b])

        for batch in batches:
            cells, roles = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            borders = np.flatnonzero((np.diff(cells, prepend=cells[:1] - 1) != 0) | (np.diff(roles, prepend=roles[:1]) != 0)) if len(cells) else []
            for a, b in zip(borders, [*borders[1:], len(cells)]):
                if cells[a] != cell:
                    yield from kept()
                    cell, held, anchors, last = cells[a], [], None, None
                if roles[a] == 0:
                    held.append(tuple(batch.column(i).slice(a, b - a) for i in (2, 3, 4, 5)))
                    continue
                if not held:
                    continue
                anchors = anchors or start()
                for at in range(a, b, _SLICE):
                    ids, labels, vectors = (batch.column(i).slice(at, min(_SLICE, b - at)) for i in (2, 3, 4))
                    ids = ids.to_numpy()
                    new = np.diff(ids, prepend=ids[0] - 1 if last is None else last) != 0
                    last = ids[-1]
                    if new.any():
                        score(ids[new], labels.to_numpy()[new], _matrix(vectors, anchors[2].shape[1])[new])
        yield from kept()

    return best


def _meet(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, k: int, windows: int) -> DataFrame:
    """Every anchor against every row: one cell for each block of anchors and block of rows."""
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.select(F.lit(0).alias("role"), "id", "label", "vector", "scores", block(anchor_blocks).alias("a"), every(row_blocks).alias("r"))
    given = rows.select(F.lit(1).alias("role"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"), every(anchor_blocks).alias("a"), block(row_blocks).alias("r"))
    cells = asked.unionByName(given).select((F.col("a") * row_blocks + F.col("r")).cast("long").alias("cell"), "role", "id", "label", "vector", "scores")
    cells = cells.repartition("cell").sortWithinPartitions("cell", "role", "id", "label", "vector")
    return cells.mapInArrow(_pass_by(k, windows), "anchor_id long, id long, score long")


def _hand_out(k: int):
    """Open a window at every positive of the sorted pair scores and hand out the next k negatives in it."""

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            out = []
            for of, score, negative, other in zip(*(c.to_pylist() for c in batch.columns)):
                if of != anchor:
                    anchor, opened = of, []
                if not negative:
                    opened.append([other, score, 0])
                    continue
                for window in opened:
                    positive, above, given = window
                    if given < k and LOWEST * above <= 100 * score <= HIGHEST * above:
                        window[2] += 1
                        out.append((of, positive, given + 1, other, above, score))
            if out:
                names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, zip(*out))], names)

    return hand_out


def hard_negatives(df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, anchor_block: int = ANCHOR_BLOCK,
                   row_block: int = ROW_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor and positive.

    Rows with a null key or label, a null vector, or a null or non-finite
    component take no part. Of rows with the same key one is used, the least by
    label and vector. Vectors of unequal length are multiplied over the
    components that both have. Equal scores are ordered by key. An anchor
    without a positive, or a positive without a row in its window, gives no
    row. Other columns are ignored. Scores must fit into 64 bits.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, number)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    path = run_dir(df.sparkSession, "whole-vectors")
    df.where(F.coalesce(valid, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    n, asked = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    sizes = max(-(-asked // anchor_block), 1), max(-(-n // row_block), 1)
    once = Window.partitionBy("id").orderBy("label", "vector")
    anchors = rows.where("anchor").withColumn("i", F.row_number().over(once)).where("i = 1").withColumn("scores", F.lit(None).cast("array<long>"))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = _meet(anchors, rows, *sizes, positives, 0).withColumn("i", F.row_number().over(first)).where(F.col("i") <= positives).drop("i")
    chosen = run_dir(df.sparkSession, "positives")
    near.write.parquet(chosen)
    near = df.sparkSession.read.parquet(chosen)

    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("scores"))
    below = _meet(anchors.drop("scores").join(scores, "id"), rows, *sizes, negatives, positives)
    pairs = near.withColumn("negative", F.lit(False)).unionByName(below.withColumn("negative", F.lit(True)))
    # At equal scores a positive comes first, so that its window is open.
    pairs = pairs.select("anchor_id", "score", "negative", "id").repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return pairs.mapInArrow(_hand_out(negatives), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
