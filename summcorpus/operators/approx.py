"""Approximate aggregates for fast corpus overviews: sketches merged across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
#: Accuracy of percentile_approx: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
#: Items tracked by the frequent-items sketch; its error is below 3.5 N / this.
TOP_ITEMS_TRACKED = 10000


def approx_distinct(df: DataFrame, by: Sequence[str], key: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null keys per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(key, rsd).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, one row per quantile with a value that occurs in the group."""
    agg = df.groupBy(*by).agg(F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("_q").alias("value"))
    return agg.select(*by, F.inline(pairs)).select(*by, "quantile", F.col("value").cast("bigint"))


def approx_top_items(df: DataFrame, item: Column | str, k: int, tracked: int = TOP_ITEMS_TRACKED) -> DataFrame:
    """The k most frequent items with upper-bound estimates from a mergeable frequent-items sketch."""
    items = df.select(F.col(item).alias("_item") if isinstance(item, str) else item.alias("_item"))
    top = items.agg(F.expr(f"approx_top_k(_item, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item"), F.col("count").cast("bigint").alias("estimate"))
