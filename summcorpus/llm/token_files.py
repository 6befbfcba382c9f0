"""Token ids of documents in ORC files that readers can open anywhere.

Files follow ascending document ids. ORC keeps the ids run-length encoded in
stripes, each with row indexes and a Bloom filter on ``doc_id``: tasks read
stripes side by side, and a look-up of single documents skips the others.
``<path>/documents`` has a row per document, ``<path>/parts`` one per written part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from summcorpus.llm.encoding import encoder

#: Texts that are encoded at a time, so that a task holds few ids.
_SLICE = 500


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Rows (part, doc_id, before, n_tokens, ids) in the order of docs' own partitions.

    ids are the text's token ids and then end_id; a null text counts as empty.
    before is the number of ids that the part holds in front of the document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(at, _SLICE)
                encoded = [ids + end for ids in encoder(vocabulary).encode(rows.column("text"))]
                counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
                ends = np.concatenate([[0], np.cumsum(counts)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(encoded), part, np.int32)), rows.column("doc_id"), pa.array(total + ends[:-1]), pa.array(counts), ids],
                    ["part", "doc_id", "before", "n_tokens", "ids"],
                )
                total += int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(encode, "part int, doc_id long, before long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, partitions: int | None = None) -> None:
    """Encode every whole text of docs (doc_id, text) and write the files in ascending doc_id.

    Null texts count as empty, null ids come first, and documents that share an
    id stay apart, in the order of the input. A row's place in its input part
    is the second sort key, so one id with very many rows still spreads over files.
    """
    spark = docs.sparkSession
    placed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_at"))
    keys = (F.col("doc_id").asc_nulls_first(), F.col("_at"))
    placed = placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)
    files = encode_documents(placed.sortWithinPartitions(*keys), vocabulary, end_id)
    (
        files.write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true").option("orc.row.index.stride", "1000").option("orc.compress", "ZSTD")
        .orc(f"{path}/documents")
    )
    parts = spark.read.orc(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.orc(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); start counts the ids of all documents before.

    A filter on doc_id reaches the files' indexes and Bloom filters.
    """
    documents = spark.read.orc(f"{path}/documents")
    parts = spark.read.orc(f"{path}/parts").select("part", F.col("start").alias("_base"))
    return documents.join(parts, "part").select("doc_id", (F.col("_base") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """tokens with ids_crc32, the CRC-32 of the ids as little-endian 32-bit integers, in place of ids."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = np.asarray(ids.offsets)
            raw = memoryview(np.ascontiguousarray(np.asarray(ids.values), "<i4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
