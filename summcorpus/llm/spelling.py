"""Spelling variants: rare words grouped under the frequent word that differs by one letter.

Words are compared with a bit-sliced position index. For every position and
letter, one bitset over the vocabulary marks the words with that letter there.
A word is looked up letter by letter: four bitsets follow the words that agree
so far, and those with one letter replaced, added or missing, whose positions
are shifted by one from then on. Each step handles 64 words at once, and all
words of a batch are looked up together.

Only words that can be near share an index. One changed letter leaves either
the first or the last half of a word as it was, so words are dealt out by both
halves, and every pair is counted in just one of the places where it meets.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summcorpus.workspace import run_dir, shared_dir

#: A word is a run of basic Latin and Latin-1 letters.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters and occurrences that a word needs to take part.
LENGTH, COUNT = 7, 2
#: A word's form must occur this many times as often as the word.
RATIO = 10
#: Words in one index, and letters of one at most, unless a single group has more.
INDEX, _LETTERS = 1024, 1 << 22


def word_counts(docs: DataFrame, text: str = "text", length: int = LENGTH, count: int = COUNT) -> DataFrame:
    """(word, n) of all words of whole texts with at least this many letters and occurrences; only A-Z are lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                found.update(w for w in WORD.findall((value.as_py() or b"").lower().decode("utf-8", "replace")) if len(w) >= length)
                if len(found) > 200_000:
                    yield flush()
                    found.clear()
        yield flush()

    # Bytes are lower-cased without touching any letter beyond A-Z.
    parts = docs.select(F.col(text).cast("binary")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def one_letter_apart(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of words that differ by exactly one added, missing or replaced letter."""
    n, sizes = len(words), np.array([len(w) for w in words])
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    alphabet, letters = np.unique(points, return_inverse=True)
    places = np.full((n, int(sizes.max()) + 1), len(alphabet), np.uint16 if len(alphabet) < 65_535 else np.uint32)
    places[np.arange(places.shape[1]) < sizes[:, None]] = letters
    width = -(-n // 64)

    def bitsets(marks: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(marks), width * 64), bool)
        padded[:, :n] = marks
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    every = np.arange(len(alphabet))[:, None]
    nothing = np.zeros((len(alphabet) + 1, width), np.uint64)
    # A word's end has no letter: the last row stays empty.
    index = lambda at: np.vstack([bitsets(places[:, at] == every), nothing[:1]]) if at < places.shape[1] else nothing
    of_size = lambda size: bitsets((sizes == size)[None, :])
    before, here = nothing, index(0)
    agree = np.broadcast_to(bitsets(np.ones((1, n), bool)), (n, width))
    replaced = added = missing = np.zeros((n, width), np.uint64)
    near = np.zeros((n, width), np.uint64)
    for at in range(places.shape[1]):
        ended = sizes == at
        if ended.any():
            near[ended] = (replaced[ended] & of_size(at)) | ((added[ended] | agree[ended]) & of_size(at + 1)) | (missing[ended] & of_size(at - 1))
        after, letter = index(at + 1), places[:, at]
        same = here[letter]
        longer = bitsets((sizes > at)[None, :])
        replaced = (replaced & same) | (agree & ~same & longer)
        added = (added | agree) & after[letter]
        missing = (missing & before[letter]) | agree
        agree = agree & same
        before, here = here, after
    row, word = np.nonzero(near)
    hit, bit = np.nonzero(np.unpackbits(near[row, word][:, None].view(np.uint8), axis=1, bitorder="little"))
    return row[hit], word[hit] * 64 + bit


def _groups(words: DataFrame, length: int, size: int) -> DataFrame:
    """Words dealt out by their first and their last half; words one letter apart share at least one cell.

    A word takes part as the shorter and as the longer one of a pair (slot is
    the shorter one's length). A group of over size / 2 words is cut into parts,
    and each two parts meet in a cell of their own.
    """
    letters = F.length("word")
    rows = words.select("word", "n", F.explode(F.array_compact(F.array(letters, F.when(letters > length, letters - 1)))).alias("slot"))
    half = F.floor(F.col("slot") / 2).cast("int")
    rows = rows.select("word", "n", "slot", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.xxhash64("slot", F.lit(0), F.substr("word", F.lit(1), half)).alias("half")),
        F.struct(F.lit(1).alias("side"), F.xxhash64("slot", F.lit(1), F.right("word", F.col("slot") - half)).alias("half")))).alias("_"))
    rows = rows.select("word", "n", "slot", "_.*")
    sizes = rows.groupBy("half").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") * 2 / size).cast("int")
    rows = rows.join(sizes, "half").withColumn("parts", parts).withColumn("part", F.pmod(F.hash("word"), F.col("parts")))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    cell = F.xxhash64("half", F.least("part", "other"), F.greatest("part", "other"))
    # In a cell of two parts only pairs across them count.
    return rows.select(cell.alias("cell"), "word", "n", "slot", "side", F.when(F.col("part") != F.col("other"), F.col("part")).otherwise(-1).alias("part"))


def _near_words(size: int):
    def found(held: list[list]) -> pa.RecordBatch:
        cell, words, n, slot, side, part = held
        a, b = one_letter_apart(words)
        cell, n, slot, side, part, sizes = (np.array(x) for x in (cell, n, slot, side, part, [len(w) for w in words]))
        counts = (cell[a] == cell[b]) & (np.minimum(sizes[a], sizes[b]) == slot[a]) & ((part[a] < 0) | (part[a] != part[b]))
        a, b = a[counts], b[counts]
        # By their last halves only words whose first halves differ: the others are counted there.
        first = np.array([side[i] == 0 or words[i][: slot[i] // 2] != words[j][: slot[i] // 2] for i, j in zip(a, b)], bool)
        a, b = a[first], b[first]
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        best, near = np.unique(a, return_index=True, return_counts=True)[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([words[i] for i in a[best]], pa.string()), pa.array(near.astype(np.int64)), pa.array(n[b[best]].astype(np.int64)), pa.array([words[i] for i in b[best]], pa.string())],
            ["word", "n_near", "form_n", "form"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, longest, whole = [[] for _ in range(6)], 0, 0  # up to whole, groups are complete
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held[0] and row[0] != held[0][-1]:
                    whole = len(held[0])
                longest = max(longest, len(row[1]))
                if whole and (len(held[0]) >= size or (len(held[0]) + 1) * longest > _LETTERS):
                    yield found([x[:whole] for x in held])
                    held, whole = [x[whole:] for x in held], 0
                    longest = max([len(row[1]), *map(len, held[1])])
                for column, value in zip(held, row):
                    column.append(value)
        if held[0]:
            yield found(held)

    return search


def spelling_variants(words: DataFrame, length: int = LENGTH, ratio: int = RATIO, size: int = INDEX) -> DataFrame:
    """Columns word, form, root, n, n_near, form_n for the distinct words of a table (word, n).

    n_near counts the words one letter apart; form is the most frequent of
    them (of equals the first in code-point order) if it occurs at least ratio
    times as often as the word, else null. root is where the forms lead, the
    word itself without one. All words must have at least ``length`` letters.
    """
    spark, path = words.sparkSession, run_dir(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    near = _groups(words, length, size).repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _near_words(size), "word string, n_near long, form_n long, form string")
    own = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    grouped = own.unionByName(near, allowMissingColumns=True).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("_best"))
    accepted = -F.col("_best.less") >= ratio * F.col("n")
    grouped.select("word", F.when(accepted, F.col("_best.form")).alias("form"), "n", "n_near",
                   F.when(accepted, -F.col("_best.less")).alias("form_n")).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = follow(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(steps: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of steps ends. Each round doubles the steps taken."""
    shared_dir(steps.sparkSession)
    while True:
        on = steps.select(F.col("word").alias("_at"), F.col("root").alias("_on"))
        steps = steps.join(on, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_on", "root").alias("root"), F.col("_on").isNotNull().alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
