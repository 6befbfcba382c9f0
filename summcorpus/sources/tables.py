"""Parquet tables of a corpus folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a corpus folder; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan splits into fewer tasks than there are cores.

    A table written as a few large row groups scans as a few tasks, which
    leaves per-row text work on a few cores. Round-robin repartitioning (not
    by key, so a hot key cannot skew it) fixes that; large tables, whose scans
    already split into many tasks, are left alone and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """read_table followed by spread."""
    return spread(read_table(spark, root, name))


def distribute(df: DataFrame, key: str = "article_id", partitions: int | None = None) -> DataFrame:
    """Hash-distribute rows by key, so later work grouped or joined on that key needs no shuffle.

    partitions defaults to the cluster's default parallelism. All rows of a
    key land in one task, so for per-row work on data with hot keys prefer
    spread, which balances rows whatever the keys.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, key)
