"""A keyed table in hash buckets, into which batches are merged one version at a time.

Layout: ``data/version=<n>/bucket=<b>`` holds the buckets that version n
rewrote, and ``commits/version=<n>`` one small file that says, for every
bucket, which version holds it now. A batch rewrites only the buckets its keys
fall into. The commit file appears last and at once, so readers see a batch
wholly or not at all, and reading costs the same however many batches came
before. Folders that no commit needs any more are left for the owner to delete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a new table; a table keeps the number it was made with.
BUCKETS = 16


def versions(spark: SparkSession, table_dir: str, finished: bool = False) -> list[int]:
    """Version numbers written under table_dir as version=<n> folders, or only those whose write has finished."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    found = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version=") and n.split("=", 1)[1].isdigit())
    while finished and found and not fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir}/version={found[-1]}/_SUCCESS")):
        found.pop()
    return found


def _held(spark: SparkSession, root: str) -> tuple[int, dict[int, int], int]:
    """Latest version (-1 without one), the version that holds each bucket, and the number of buckets."""
    done = versions(spark, f"{root}/commits", finished=True)
    if not done:
        return -1, {}, 0
    rows = spark.read.parquet(f"{root}/commits/version={done[-1]}").collect()
    return done[-1], {r.bucket: r.version for r in rows if r.version >= 0}, rows[0].buckets


def _read(spark: SparkSession, root: str, held: dict[int, int]) -> DataFrame | None:
    paths = [f"{root}/data/version={v}/bucket={b}" for b, v in sorted(held.items())]
    return spark.read.parquet(*paths) if paths else None


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The table as of the last batch merged into it."""
    rows = _read(spark, root, _held(spark, root)[1])
    if rows is None:
        raise ValueError(f"no batch was merged into {root} yet")
    return rows


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, key: Sequence[str],
                combine: Callable[[DataFrame], DataFrame], version: int, buckets: int = BUCKETS) -> bool:
    """Merge a batch into the table as a new version; False, and no change, if that version or a later one is there.

    combine gets the rows of the touched buckets together with the batch's, in
    the batch's columns, and returns what the buckets hold from now on. All
    rows of a key are in one bucket.
    """
    last, held, made_with = _held(spark, root)
    if version <= last:
        return False
    buckets = made_with or buckets
    place = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    batch = batch.persist()
    try:
        touched = [r[0] for r in batch.select(place).distinct().collect()]
        stored = _read(spark, root, {b: held[b] for b in touched if b in held})
        rows = combine(batch if stored is None else stored.select(batch.columns).unionByName(batch))
        # Splits large buckets over several tasks and joins small ones.
        written = f"{root}/data/version={version}"
        if touched or held:
            rows.withColumn("bucket", place).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(written)
        else:  # a table without rows still has columns
            rows.write.mode("overwrite").parquet(f"{written}/bucket=0")
            touched = [0]
    finally:
        batch.unpersist()
    held |= dict.fromkeys(touched, version)
    now = F.array(*(F.lit(held.get(b, -1)).cast("long") for b in range(buckets)))
    commit = spark.range(1).select(F.posexplode(now).alias("bucket", "version"), F.lit(buckets).alias("buckets"))
    commit.coalesce(1).write.mode("overwrite").parquet(f"{root}/commits/version={version}")
    return True
