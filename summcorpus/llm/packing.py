"""Documents packed into as few fixed-length training sequences as possible.

What matters to a packing is only how many pieces there are of each length, a
table with no more rows than a sequence has tokens. The plan is made on that
table: first Martello and Toth's reduction fixes small sets of pieces that
dominate every other way to fill a sequence around one of them, then best fit
places the rest, longest first. Spark ranks the pieces of each length and looks their places up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summcorpus.llm.batches import small_batches
from summcorpus.llm.encoding import encoder
from summcorpus.workspace import run_dir

#: One step of a plan: pieces first, first + 1, ... of a length go to sequences from ``sequence``
#: on, ``each`` of them to one, from ``offset`` on.
STEP = ["length", "first", "count", "sequence", "each", "offset"]
#: Documents encoded at a time.
_SLICE = 500


def _dominant_partners(lengths: np.ndarray, counts: np.ndarray, w: int, capacity: int) -> list[int] | None:
    """Lengths that may be fixed beside a piece of length w: no other filling beats them.

    lengths ascend and counts has what is left of each, w's own piece taken out.
    None: nothing of up to two partners dominates.
    """
    room = capacity - w
    here = lengths[counts > 0]
    fits = here[here <= room]
    if not len(fits):
        return []
    largest = int(fits[-1])
    few = fits[:3]
    smallest = np.repeat(few, np.minimum(counts[np.searchsorted(lengths, few)], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [largest]  # it fills the sequence, or nothing else fits beside any partner
    if len(smallest) > 2 and smallest.sum() <= room:
        return None
    # At most two partners fit. The best pair is the largest partner with the largest that fits beside it,
    # if no pair has a larger lesser member.
    many = counts[np.searchsorted(lengths, fits)]
    upper = np.where(many > 1, fits, np.append(fits[1:], 2 * capacity))
    lesser = fits[fits + upper <= room]
    best_lesser = int(lesser[-1]) if len(lesser) else 0
    beside = fits[(fits <= room - largest) & ((fits != largest) | (many > 1))]
    second = int(beside[-1]) if len(beside) else 0
    if second >= best_lesser:
        return [largest, second] if second else [largest]
    return None


def plan_packing(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Steps (columns STEP) that place every piece; histogram has the number of pieces of each length.

    A step handles all pieces of a length that go the same way at once, so the
    plan's size depends on the capacity, not on the number of pieces: best fit
    more than halves a group of sequences' room each time it uses it, and each
    length splits one group at most.
    """
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[int(x)] for x in lengths], np.int64)
    used, steps, sequence = np.zeros_like(counts), [], 0
    spot = {int(x): i for i, x in enumerate(lengths)}

    def take(length: int, count: int, at: int, each: int, offset: int) -> None:
        i = spot[length]
        steps.append((length, int(used[i]), count, at, each, offset))
        used[i] += count
        counts[i] -= count

    for i in range(len(lengths) - 1, -1, -1):
        w = int(lengths[i])
        while counts[i]:
            counts[i] -= 1
            partners = _dominant_partners(lengths, counts, w, capacity)
            counts[i] += 1
            if partners is None:
                break
            together = [w, *partners]
            # The same set dominates while a full one is left.
            times = min(int(counts[spot[x]]) // together.count(x) for x in set(together))
            offset = 0
            for x in dict.fromkeys(together):
                take(x, times * together.count(x), sequence, together.count(x), offset)
                offset += x * together.count(x)
            sequence += times

    open_: dict[int, list[tuple[int, int]]] = {}  # by room left: groups (first sequence, how many)
    for i in range(len(lengths) - 1, -1, -1):
        w = int(lengths[i])
        while counts[i]:
            room = min((r for r in open_ if r >= w), default=None)
            left = int(counts[i])
            if room is None:
                room, group = capacity, (sequence, -(-left // (capacity // w)))
                sequence += group[1]
            else:
                group = open_[room].pop()
                if not open_[room]:
                    del open_[room]
            (first, n), each = group, room // w
            whole = min(n, left // each)
            if whole:
                take(w, whole * each, first, each, capacity - room)
                if room > w * each:
                    open_.setdefault(room - w * each, []).append((first, whole))
            if whole < n:
                rest = left - whole * each
                if rest:
                    take(w, rest, first + whole, rest, capacity - room)
                    if room > w * rest:
                        open_.setdefault(room - w * rest, []).append((first + whole, 1))
                if n - whole - bool(rest):
                    open_.setdefault(room, []).append((first + whole + bool(rest), n - whole - bool(rest)))
    return pd.DataFrame(steps, columns=STEP, dtype="int64")


def cut_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces (part, nth, doc_id, piece, start, length, ids_crc32) of every text's ids and end_id.

    Only documents of more than capacity ids are cut, into full pieces and a
    rest. nth numbers the pieces of a length within a part. Null text counts as empty.
    """

    names = ["part", "nth", "doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, end = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            # Only the ids of a slice are held at a time, however many texts a batch has.
            for at in range(0, batch.num_rows, _SLICE):
                some, rows = batch.slice(at, _SLICE), []
                for i, ids in enumerate(encoder(vocabulary).encode(some.column("text"))):
                    ids += end
                    for k, start in enumerate(range(0, len(ids) // 4, capacity)):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        n = len(piece) // 4
                        rows.append((i, seen[n], k, start, n, zlib.crc32(piece)))
                        seen[n] += 1
                i, nth, k, start, n, crc = np.array(rows, np.int64).reshape(-1, 6).T
                columns = [np.full(len(i), part, np.int32), nth, some.column("doc_id").take(pa.array(i)), k.astype(np.int32), start, n, crc]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "part int, nth long, doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Every piece of docs (doc_id, text) with its sequence_id and its offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Sequences are filled from offset 0 without gaps and hold capacity ids at
    most. Null texts count as empty (their end id alone), repeated documents
    are packed as often as they occur, an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "pieces")
    with small_batches(spark):
        cut_documents(docs, vocabulary, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    # One row per length: never more than capacity.
    histogram = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity).sort_values(["length", "first"])
    steps = {int(k): g[STEP[1:]].to_numpy() for k, g in plan.groupby("length")}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ranks = np.zeros((2, batch.num_rows), np.int64), batch.column("rank").to_numpy()
            for length, at in pd.Series(range(batch.num_rows)).groupby(batch.column("length").to_numpy()).indices.items():
                rank = ranks[at]
                first, _, sequence, each, offset = steps[int(length)][np.searchsorted(steps[int(length)][:, 0], rank, "right") - 1].T
                found[0, at] = sequence + (rank - first) // each
                found[1, at] = offset + (rank - first) % each * length
            kept = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    ranked = pieces.join(bases, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("_base") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
