"""Order MinHash fingerprints: likeness of texts that also feels moved parts.

A text's k-mers are numbered by occurrence, so a repeat is an element of its
own, and hashed. The hashes are dealt over slots; each slot keeps its two
least elements in the order they stand in the text and hashes that pair. Two
texts agree in a slot when they share both elements in the same order, which
edits, and moves that a set of k-mers would not notice, make less likely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from summcorpus.llm.hashing import mix

#: Code points in a k-mer, and slots in a fingerprint.
KMER, SLOTS = 8, 64
_EMPTY = "0000"


def fingerprint(text: str | None, kmer: int = KMER, slots: int = SLOTS) -> str:
    """Four hex digits for each slot; 0000 marks one that no k-mer fell into.

    A text shorter than a k-mer is one k-mer; null counts as empty and has empty slots only.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return _EMPTY * slots
    kmer = min(kmer, len(codes))
    n = len(codes) - kmer + 1
    codes = mix(codes + np.uint64(1))
    hashes = np.zeros(n, np.uint64)
    for j in range(kmer):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[j : j + n]
    # A hash's upper bits and the place in the text share one integer: sorting it sorts both.
    bits = np.uint64(n.bit_length())
    place, upper = (np.uint64(1) << bits) - np.uint64(1), ~np.uint64(0) << bits
    ordered = np.sort((mix(hashes) & upper) | np.arange(n, dtype=np.uint64))
    value = ordered >> bits
    new = np.ones(n, bool)
    new[1:] = value[1:] != value[:-1]
    starts = np.flatnonzero(new)
    occurrence = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    at = ordered & place
    numbered = mix(hashes[at.astype(np.int64)] + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    ordered = np.sort((numbered & upper) | at)
    width = np.uint64(64 - (slots - 1).bit_length())
    slot = (ordered >> width).astype(np.int64)
    least = np.searchsorted(slot, np.arange(slots))
    filled = (least < n) & (slot[np.minimum(least, n - 1)] == np.arange(slots))
    second = np.minimum(least + 1, n - 1)
    paired = filled & (least + 1 < n) & (slot[second] == np.arange(slots))
    a = ordered[np.minimum(least, n - 1)]
    b = np.where(paired, ordered[second], a)
    swap = (a & place) > (b & place)
    # Only the 40 upper bits name an element: they are the same in texts of any length up to 2**24.
    name = lambda x: x >> np.uint64(24)
    a, b = np.where(swap, name(b), name(a)), np.where(swap, name(a), name(b))
    signature = mix(a * np.uint64(0xC2B2AE3D27D4EB4F) + b) % np.uint64(65535) + np.uint64(1)
    return np.where(filled, signature, 0).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of slots with equal signatures among those that either text fills; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(v), ">u2") for v in (a, b))
    either = (x > 0) | (y > 0)
    return float(((x == y) & either).sum() / either.sum())


#: Fingerprints a task remembers: copies, and texts in several columns, are worked on once.
_REMEMBERED = 50_000
_SLICE = 200


def compare_fingerprints(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """df with fingerprints in place of its texts, and how alike they are.

    text becomes the column fingerprint. Each column named in others, as
    {column: name}, becomes name_fingerprint and near_name, its likeness to
    text's. A null text counts as empty. All other columns are carried along; those with
    the names of new ones are replaced. All columns are compared in one pass,
    a few hundred rows at a time.
    """
    added = [("fingerprint", "string")] + [(f"{name}_fingerprint", "string") for name in others.values()] + [(f"near_{name}", "double") for name in others.values()]
    texts = [text, *others]
    carried = [f for f in df.schema.fields if f.name not in {*texts, *(name for name, _ in added)}]
    schema = StructType(carried + [StructField(name, StringType() if kind == "string" else DoubleType()) for name, kind in added])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, str] = {}

        def of(value: str | None) -> str:
            digest = hashlib.blake2b((value or "").encode("utf-8", "surrogatepass"), digest_size=16).digest()
            if digest not in known:
                if len(known) >= _REMEMBERED:
                    known.clear()
                known[digest] = fingerprint(value)
            return known[digest]

        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                own, *rest = ([of(v.as_py()) for v in rows.column(len(carried) + i)] for i in range(len(texts)))
                near = [[likeness(a, b) for a, b in zip(own, other)] for other in rest]
                made = [pa.array(v, pa.string()) for v in (own, *rest)] + [pa.array(v, pa.float64()) for v in near]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(carried)], *made], schema.names)

    return df.select(*(F.col(f"`{f.name}`") for f in carried), *(F.col(f"`{t}`").alias(f"_text{i}") for i, t in enumerate(texts))).mapInArrow(compare, schema)
