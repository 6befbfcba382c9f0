"""Batch jobs over the article feed: ingest with quarantine, and upsert into the corpus."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.operators import deliveries as feed
from summcorpus.sources.deliveries import parse_lines
from summcorpus.sources.merging import versions


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _new_only(rows: DataFrame, seen: DataFrame | None) -> DataFrame:
    if seen is None:
        return rows
    keys = seen.select(F.col("source_file").alias("_sf"), F.col("line_no").alias("_ln"))
    cond = (F.col("source_file") == F.col("_sf")) & (F.col("line_no") == F.col("_ln"))
    return rows.join(keys, cond, "left_anti")


def run_ingest(spark: SparkSession, deliveries: DataFrame, corpus_dir: str, quarantine_dir: str) -> DataFrame:
    """Append valid records to the corpus table and invalid lines to the quarantine table.

    Lines whose (source_file, line_no) a table already holds are skipped, so
    running again over files already ingested adds no rows. Returns the
    corpus table's delivered rows.
    """
    # Each line is parsed once; both appends read the persisted result.
    parsed = parse_lines(feed.distinct_lines(deliveries)).persist(StorageLevel.MEMORY_AND_DISK)
    good = _new_only(feed.records_of(parsed), read_if_present(spark, corpus_dir))
    bad = _new_only(feed.invalid_of(parsed), read_if_present(spark, quarantine_dir))
    bad.write.mode("append").parquet(quarantine_dir)
    good.write.mode("append").parquet(corpus_dir)
    parsed.unpersist()
    return spark.read.parquet(corpus_dir)


def run_upsert(spark: SparkSession, corpus: DataFrame, records: DataFrame, out_dir: str,
               version: int | None = None) -> DataFrame:
    """Write corpus merged with the latest delivered version of each article as a new version.

    The new version (by default one above the highest under out_dir) holds
    each delivered article once, its replaced rows left out; earlier versions
    are left as they were.
    """
    if version is None:
        version = max(versions(spark, out_dir), default=0) + 1
    path = f"{out_dir}/version={version}"
    # Records feed both the replaced ids and the winners; keep them instead of parsing twice.
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    feed.upsert(corpus, records).write.mode("overwrite").parquet(path)
    records.unpersist()
    return spark.read.parquet(path)
