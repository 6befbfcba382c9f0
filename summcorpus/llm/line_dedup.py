"""Lines that repeat an earlier line of the corpus, exactly or nearly, taken out of their documents.

An exact set-similarity join over the lines' words. Each line's words are
ordered from the rarest in the corpus to the commonest. Two lines whose word
sets have a Jaccard similarity of at least the threshold must share a word
among the first few of either, so only those are looked up; the words'
positions, the lines' lengths and a bitmap of their words rule most meetings
out before the sets themselves are compared. Lines of too few different words
for that, such as whole paragraphs in a script without spaces, are matched by their exact text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from summcorpus.llm.batches import small_batches
from summcorpus.llm.hashing import distinct_per_text, mix, set_hashes, text_buffers, words
from summcorpus.llm.prefilter import key_filter, may_hold
from summcorpus.workspace import run_dir

THRESHOLD = 0.8
#: Lines with fewer distinct words are matched only exactly. With fewer words in all and less than
#: this length they recur by chance, such as headings and one-word answers, and are left alone.
MIN_WORDS, MIN_LENGTH = 5, 40
#: Words are counted by the upper bits of their hashes; the table of counts has this many rows at most.
COUNT_BITS = 20
#: From these numbers of distinct words on, a line's bitmap has 128 and 256 bits instead of 64, which would all but fill up.
LONG, LONGER = 64, 160
_BITS = ["bits", "bits1", "bits2", "bits3"]
_SLICE = 500
#: Postings that a task looks through at a time, or all of one word if these are more.
_POSTINGS = 1 << 18


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each line starts (and the last ends), and of every line its text's number and its own."""
    data, offsets = text_buffers(texts)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    per_text = 1 + np.diff(np.searchsorted(breaks, offsets, "right"))
    owner = np.repeat(np.arange(len(texts)), per_text)
    line = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return data, np.append(starts, len(data)), owner, line


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line: its text's number, its own number, and its set of words (values and offsets)."""
    data, bounds, owner, line = _cut(texts)
    return owner, line, *distinct_per_text(*words(data, bounds))


def _length(line: bytes) -> int:
    """Characters of a line; those from U+0800 on, where scripts without spaces begin, say more and count three."""
    return sum(3 if c >= "\u0800" else 1 for c in line.decode("utf-8", "replace"))


def _overlap(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Words that sets of a and b words must share to reach the threshold."""
    return np.ceil(threshold / (1 + threshold) * (a + b) - 1e-9).astype(np.int64)


def _read_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Rows (doc_id, line, content) for lines, and rows (bucket, n) that count words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        names = ["doc_id", "line", "content", "bucket", "n"]
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                data, bounds, owner, line = _cut(rows.column("text"))
                hashes, ends = words(data, bounds)
                values, offsets = distinct_per_text(hashes, ends)
                counts += np.bincount((values >> np.uint64(48 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
                content, total, used = set_hashes(values, offsets), np.diff(ends), np.diff(offsets) >= min_words
                for i in np.flatnonzero(~used & (total > 0) & ((total >= min_words) | (np.diff(bounds) >= MIN_LENGTH))):
                    text = data[bounds[i] : bounds[i + 1]].tobytes().rstrip(b"\n")
                    if total[i] >= min_words or _length(text) >= MIN_LENGTH:
                        content[i], used[i] = int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True), True
                long = np.flatnonzero(used)
                none = pa.nulls(len(long), pa.int32()), pa.nulls(len(long), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(owner[long])), pa.array(line[long].astype(np.int32)), pa.array(content[long]), *none], names)
        some = np.flatnonzero(counts)
        none = [pa.nulls(len(some), t) for t in (pa.int64(), pa.int32(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*none, pa.array(some.astype(np.int32)), pa.array(counts[some])], names)

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, line int, content long, bucket int, n long")


def _postings(docs: DataFrame, common: np.ndarray, threshold: float, min_words: int, only: np.ndarray | None = None) -> DataFrame:
    """Each line's rarest words: word, content, doc_id, line, size (words of the line), place (of the word) and bitmaps.

    bits says of 64 classes of words whether the line has an odd number of them. For lines of LONG
    words each class is cut in two, and bits1 tells of the second half; for lines of LONGER words the
    halves are cut again, and bits2 and bits3 tell of a quarter of either. Elsewhere they are zero.

    Of equal lines that a task reads together only the first is posted. docs come in any order.
    With ``only``, a filter of words, other words are left out.
    """
    counts = docs.sparkSession.sparkContext.broadcast(common)
    asked = docs.sparkSession.sparkContext.broadcast(only)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                texts = batch.slice(at, _SLICE).sort_by("doc_id", null_placement="at_start")
                text, line, values, offsets = _lines(texts.column("text"))
                content, size = set_hashes(values, offsets), np.diff(offsets)
                rows = np.unique(content, return_index=True)[1]
                rows = rows[size[rows] >= min_words]
                if asked.value is not None:
                    hits = np.append(0, np.cumsum(may_hold(asked.value, values >> np.uint64(16) << np.uint64(32))))
                    rows = rows[hits[offsets[rows + 1]] > hits[offsets[rows]]]
                if not len(rows):
                    continue
                size = size[rows]
                at_word = np.repeat(offsets[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())
                value, owner = values[at_word], np.repeat(np.arange(len(rows)), size)
                first = np.cumsum(size) - size
                mixed = mix(value)
                bit, quarter = np.uint64(1) << (mixed & np.uint64(63)), mixed >> np.uint64(62)
                parts = [True, (quarter >= 2) & (size[owner] >= LONG), *((quarter == i) & (size[owner] >= LONGER) for i in (1, 3))]
                bits = [np.bitwise_xor.reduceat(np.where(part, bit, np.uint64(0)), first) for part in parts]
                rarity = counts.value[(value >> np.uint64(48 - COUNT_BITS)).astype(np.int64)]
                order = np.lexsort((value, rarity, owner))
                place = np.arange(len(value)) - np.repeat(first, size)
                prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
                # A word that no other line has leads to no partner.
                used = (place < np.repeat(prefix, size)) & (rarity[order] > 1)
                if asked.value is not None:
                    used &= may_hold(asked.value, value[order] >> np.uint64(16) << np.uint64(32))
                owner = owner[used]
                columns = {
                    "word": (value[order][used] >> np.uint64(16)).astype(np.uint32).view(np.int32), "content": content[rows][owner],
                    "doc_id": texts.column("doc_id").take(pa.array(text[rows][owner])), "line": line[rows][owner].astype(np.int32),
                    "size": size[owner].astype(np.int32), "place": place[used].astype(np.int32),
                } | {name: b[owner].astype(np.int64) for name, b in zip(_BITS, bits)}
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()], list(columns))

    return docs.select("doc_id", "text").mapInArrow(post, "word int, content long, doc_id long, line int, size int, place int, bits long, bits1 long, bits2 long, bits3 long")


def _apart(bits: list[np.ndarray], size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Words, at least, that lines a and b do not share, by their bitmaps."""
    differ, half, quarter, last = (x[a] ^ x[b] for x in bits)
    count = lambda *parts: sum(np.bitwise_count(x).astype(np.int64) for x in parts)
    least = np.minimum(size[a], size[b])
    finer = np.where(least >= LONGER, count(differ ^ half ^ quarter, quarter, half ^ last, last), count(differ ^ half, half))
    return np.where(least >= LONG, finer, count(differ))


def _candidates(postings: DataFrame, threshold: float, most: int) -> DataFrame:
    """Pairs (content, other) that no filter rules out, other before content in the corpus, and a document of each.

    Lines meet those of about their length, in the order in which they first
    occur. A line gets at most ``most`` partners for each of its words; a row
    with ``more`` set, and the word in place of the other line, tells that there were others.
    """
    # Lines of sizes two classes apart are too unlike; the margin is for rounding.
    step = max(-np.log(threshold), 0.01) * (1 + 1e-9)
    names = ["word", "doc_id", "line", "content", "size", "place", *_BITS, "probe"]

    def meet(postings: pa.Table) -> pa.RecordBatch:
        known = np.asarray(postings["doc_id"].is_valid())
        x = {n: np.asarray(postings[n].fill_null(0)) for n in names} | {"known": known}
        order = np.lexsort((x["line"], x["doc_id"], known, x["word"]))
        # Equal lines came from several tasks: the first of them stands for all.
        order = order[np.sort(np.unique((mix(x["word"].astype(np.uint64)) + x["content"].astype(np.uint64))[order], return_index=True)[1])]
        word, size, rows = x["word"][order], x["size"][order], len(order)
        kind = np.floor(np.log(size) / step).astype(np.int64)
        group = np.cumsum(np.append(False, word[1:] != word[:-1])) * (kind.max(initial=0) + 3) + kind + 1
        rank = np.argsort(group, kind="stable")
        group, x = group[rank] * rows, {n: v[order][rank] for n, v in x.items()}
        key, size, place, bits = group + rank, x["size"].astype(np.int64), x["place"].astype(np.int64), [x[n].astype(np.uint64) for n in _BITS]
        needed = _overlap(np.arange(2 * size.max(initial=0) + 1), 0, threshold)
        count, out = np.zeros(rows, np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
        for near in (0, -rows, rows):
            at, end = np.searchsorted(key, group + near), np.searchsorted(key, group + near + rank)
            open_ = np.flatnonzero((x["probe"] > 0) & (at < end) & (count <= most))
            # Everybody meets the first line with the word, then the second, and so on, until it has its partners.
            while len(open_):
                a, b = open_, at[open_]
                na, nb, pa_, pb = size[a], size[b], place[a], place[b]
                need = needed[na + nb]
                can = np.flatnonzero(np.minimum(pa_, pb) + np.minimum(na - pa_, nb - pb) >= need)
                a, b, allowed = a[can], b[can], (na + nb - 2 * need)[can]
                can = _apart(bits, size, a, b) <= allowed
                a, b = a[can], b[can]
                if len(a):
                    count[a] += 1
                    # A partner too many is not reported, only that there is one.
                    out.append((a, b, count[a] > most))
                at[open_] += 1
                open_ = open_[(at[open_] < end[open_]) & (count[open_] <= most)]
        a, b, more = (np.concatenate(c) for c in zip(*out))
        docs = [pa.array(x["doc_id"][i], mask=~x["known"][i]) for i in (a, b)]
        found = [pa.array(x["content"][a]), pa.array(np.where(more, x["word"][a], x["content"][b])), pa.array(more), *docs]
        return pa.RecordBatch.from_arrays(found, ["content", "other", "more", "doc_id", "other_id"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            kept, rows = [*kept, batch], rows + batch.num_rows
            last = batch.column("word")[-1]
            if rows >= _POSTINGS and kept[0].column("word")[0] != last:
                now = pa.Table.from_batches(kept)
                whole = int(np.searchsorted(np.asarray(now["word"]), last.as_py()))  # the last word's lines may go on
                yield meet(now.slice(0, whole))
                kept, rows = now.slice(whole).to_batches(), now.num_rows - whole
        if kept:
            yield meet(pa.Table.from_batches(kept))

    ordered = postings.repartition("word").sortWithinPartitions("word").select(names)
    return ordered.mapInArrow(pairs, "content long, other long, more boolean, doc_id long, other_id long")


def _word_sets(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """(content, words) of the lines in needed (content, doc_id), read from these documents only."""
    context = docs.sparkSession.sparkContext
    wanted, holders = context.broadcast(key_filter(needed, "content")), context.broadcast(key_filter(needed.select(F.xxhash64("doc_id").alias("key")), "key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(holders.value, np.asarray(batch.column("key")))))
            for at in range(0, batch.num_rows, _SLICE):
                _, _, values, offsets = _lines(batch.column("text").slice(at, _SLICE))
                content = set_hashes(values, offsets)
                first = np.unique(content, return_index=True)[1]
                rows = first[may_hold(wanted.value, content[first])]
                found = [values[offsets[i] : offsets[i + 1]].astype(np.int64) for i in rows]
                yield pa.RecordBatch.from_arrays([pa.array(content[rows]), pa.array(found, pa.list_(pa.int64()))], ["content", "words"])

    read = docs.select("text", F.xxhash64("doc_id").alias("key")).mapInArrow(sets, "content long, words array<long>")
    return read.join(needed, "content", "left_semi").dropDuplicates(["content"])


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines of docs (doc_id, text) that are similar to an earlier one: doc_id and lines (numbers from 0).

    Earlier means a lower doc_id, null first, or a lower line of the same
    document, whether or not that line is itself a repeat. Rows with the same
    doc_id count as one document.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "lines")

    def kept(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    read = kept(_read_lines(docs, min_words), "lines")
    lines = read.where("content is not null").select("doc_id", "line", "content")
    counts = read.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(1 << COUNT_BITS, np.int64)
    common[counts["bucket"].to_numpy()] = counts["n"].to_numpy()

    firsts = lines.groupBy("content").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    probes, repeats, most, round_ = _postings(docs, common, threshold, min_words).withColumn("probe", F.lit(1)), None, 8, 0
    while True:
        met = kept(_candidates(probes, threshold, most).dropDuplicates(["content", "other", "more"]), f"candidates-{round_}")
        pairs = met.where("not more").select("content", "other")
        both = met.where("not more").select(F.explode(F.array(F.struct("content", "doc_id"), F.struct(F.col("other").alias("content"), F.col("other_id").alias("doc_id")))).alias("line"))
        sets = kept(_word_sets(docs, both.select("line.*").distinct()), f"sets-{round_}")
        other = sets.select(F.col("content").alias("other"), F.col("words").alias("other_words"))
        shared = F.size(F.array_intersect("words", "other_words"))
        alike = shared >= threshold * (F.size("words") + F.size("other_words") - shared) - 1e-9
        found = kept(pairs.join(sets, "content").join(other, "other").where(alike).select("content").distinct(), f"alike-{round_}")
        repeats = found if repeats is None else repeats.union(found)
        # Who had more partners for a word than were tried, and none of them alike, tries that word again with many more.
        open_ = kept(met.where("more").select("content", F.col("other").cast("int").alias("word")).join(found, "content", "left_anti"), f"open-{round_}")
        if open_.isEmpty():
            break
        words_ = key_filter(open_.select(F.shiftleft(F.col("word").cast("long"), 32).alias("word")), "word")
        again = _postings(docs, common, threshold, min_words, words_)
        probes = again.join(open_.withColumn("probe", F.lit(1)), ["word", "content"], "left").fillna(0, ["probe"])
        most, round_ = most * 64, round_ + 1

    gone = firsts.join(repeats.withColumn("repeat", F.lit(True)), "content", "left").where("n > 1 or repeat")
    first = F.struct("doc_id", "line").eqNullSafe(F.col("first"))
    later = lines.join(gone, "content").where(F.coalesce("repeat", F.lit(False)) | ~first)
    return later.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """docs without the lines that repeated_lines finds, and with n_removed; one row per row.

    All other lines, columns and null or empty texts stay as they are; a column
    named n_removed is replaced.
    """
    docs = docs.drop("n_removed")
    path = run_dir(docs.sparkSession, "repeated-lines")
    repeated_lines(docs, threshold, min_words).write.parquet(path)
    found = docs.sparkSession.read.parquet(path).select(F.col("doc_id").alias("_doc"), F.col("lines").alias("_lines"))
    # Documents that keep all their lines need no shuffle.
    concerned = docs.sparkSession.sparkContext.broadcast(key_filter(found.select(F.xxhash64("_doc").alias("key")), "key"))

    @F.pandas_udf(BooleanType())
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(concerned.value, keys.to_numpy(np.int64)), index=keys.index)

    marked = docs.withColumn("_changes", may_change(F.xxhash64("doc_id")))
    changing = marked.where("_changes").drop("_changes")
    joined = changing.join(found, changing["doc_id"].eqNullSafe(found["_doc"]), "left").drop("_doc")
    joined = joined.unionByName(marked.where("not _changes").drop("_changes").withColumn("_lines", F.lit(None).cast("array<int>")))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    columns = [F.when(F.col("_lines").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.when(F.col("text").isNull(), 0).otherwise(F.coalesce(F.size("_lines"), F.lit(0))).cast("long").alias("n_removed"))
