"""Smaller batches for jobs that hand whole texts to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Jobs started within it hand Python about so many bytes at a time, unless the session sets its own limit.

    Batches are counted in rows otherwise, and ten thousand whole texts take
    much memory on both sides, for each task at once.
    """
    if spark.conf.get(_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SETTING, size)
    try:
        yield
    finally:
        spark.conf.unset(_SETTING)
