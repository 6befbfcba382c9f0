"""Corpus statistics: counts, group sizes, token-length summaries and report lines."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summcorpus.workspace import shared_dir


def corpus_counts(df: DataFrame, key: str = "article_id", by: str = "split") -> DataFrame:
    """Per group: entries with a non-null key (repeats count) and distinct keys."""
    return df.groupBy(by).agg(
        F.count(key).alias("entries"), F.count_distinct(key).alias("distinct_ids")
    )


def group_size_stats(df: DataFrame, key: str = "article_id", by: str = "split") -> DataFrame:
    """Per group: mean, sample deviation, min and max of rows per non-null key.

    Sizes come from a map-side combined count, so one key holding a large
    share of the rows costs no more than any other.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(by, key).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.groupBy(by).agg(
        F.avg("_size").alias("avg"),
        F.stddev_samp("_size").alias("stddev"),
        F.min("_size").cast("bigint").alias("min"),
        F.max("_size").cast("bigint").alias("max"),
    )


def summary_stats(value: Column) -> list[Column]:
    """avg, exact median (middle pair averaged), sample deviation, min and max of a value."""
    return [
        F.avg(value).alias("avg"),
        F.median(value).cast("double").alias("median"),
        F.stddev_samp(value).alias("stddev"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]


def long_counts(df: DataFrame, by: Sequence[str], counts: dict[tuple[str, ...], Column], labels: Sequence[str]) -> DataFrame:
    """Unpivot several count columns into rows labelled by a tuple of names."""
    entries = F.array(
        *[
            F.struct(*[F.lit(v).alias(lbl) for lbl, v in zip(labels, names)], col.cast("bigint").alias("value"))
            for names, col in counts.items()
        ]
    )
    return df.select(*by, F.inline(entries))


def length_stats(df: DataFrame, by: Sequence[str], counts: dict[tuple[str, ...], Column], labels: Sequence[str]) -> DataFrame:
    """Per group and count: avg, exact median, sample deviation, min and max.

    The exact median keeps one entry per distinct count value per group,
    which token counts bound by the longest text.
    """
    long = long_counts(df, by, counts, labels)
    stats = long.groupBy(*by, *labels).agg(*summary_stats(F.col("value")))
    return stats.withColumn("min", F.col("min").cast("bigint")).withColumn("max", F.col("max").cast("bigint"))


def power_of_two_histogram(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Rows per tokenizer and bucket floor(log2(count)), with bounds and share of the tokenizer's rows."""
    entries = F.array(*[F.struct(F.lit(name).alias("tokenizer"), col.cast("bigint").alias("value")) for name, col in counts.items()])
    # Counts below 1 have no bucket, but are among the tokenizer's rows.
    bucket = F.when(F.col("value") >= 1, (F.length(F.bin(F.col("value"))) - 1).cast("int"))
    hist = df.select(F.inline(entries)).groupBy("tokenizer", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    hist = hist.withColumn("_all", F.sum("rows").over(Window.partitionBy("tokenizer")))
    return hist.where(F.col("bucket").isNotNull()).select(
        "tokenizer",
        "bucket",
        F.expr("shiftleft(cast(1 as bigint), bucket)").alias("lower"),
        F.expr("shiftleft(cast(1 as bigint), bucket + 1) - 1").alias("upper"),
        "rows",
        (F.col("rows") / F.col("_all")).alias("share"),
    )


@F.pandas_udf(T.StringType())
def format_number(values: pd.Series) -> pd.Series:
    """Shortest decimal that reads back to the same double; '.0' for whole numbers, 'nan' for null."""
    return values.map(lambda v: "nan" if v is None or pd.isna(v) else repr(float(v)))


REPORT_TOKENIZERS = ["LED", "Pegasus-X", "Pegasus"]
REPORT_FIELDS = ["Summary", "Text"]
REPORT_STATS = [("Avg", "avg"), ("Median", "median"), ("Standard deviation", "stddev"), ("Min", "min"), ("Max", "max")]


def _integer_text(col: Column) -> Column:
    return F.coalesce(col.cast("bigint").cast("string"), F.lit("nan"))


def report_lines(counts: DataFrame, lengths: DataFrame, sizes: DataFrame | None = None, by: str = "split",
                 groups: DataFrame | None = None) -> DataFrame:
    """Render per-group statistics as ordered 'label:value' lines.

    counts has (by, entries, distinct_ids); lengths has (by, tokenizer, field,
    avg, median, stddev, min, max); sizes, when given, has (by, avg, stddev,
    min, max) of sections per article. groups, when given, lists every group
    to report: a group without rows reports zero counts and 'nan'
    statistics. Only aggregate rows are formatted.
    """
    if groups is not None:
        groups = groups.select(by).distinct()
        counts = groups.join(counts, by, "left").fillna(0, ["entries", "distinct_ids"])
        if sizes is not None:
            sizes = groups.join(sizes, by, "left")
        grid = F.array(*[F.struct(F.lit(t).alias("tokenizer"), F.lit(f).alias("field"))
                         for t in REPORT_TOKENIZERS for f in REPORT_FIELDS])
        lengths = groups.select(by, F.inline(grid)).join(lengths, [by, "tokenizer", "field"], "left")
    head = counts.select(
        by,
        F.inline(F.array(
            F.struct(F.lit(1).alias("position"), F.concat(F.lit("Total entries:"), F.col("entries").cast("string")).alias("line")),
            F.struct(F.lit(2).alias("position"), F.concat(F.lit("Distinct article_ids:"), F.col("distinct_ids").cast("string")).alias("line")),
        )),
    )
    parts = [head]
    base = 2
    if sizes is not None:
        size_labels = [
            ("Avg number of sections per article:", format_number(F.col("avg"))),
            ("Standard deviation of sections per article:", format_number(F.col("stddev"))),
            ("Min number of sections per article:", _integer_text(F.col("min"))),
            ("Max number of sections per article:", _integer_text(F.col("max"))),
        ]
        parts.append(sizes.select(
            by,
            F.inline(F.array(*[
                F.struct(F.lit(base + i + 1).alias("position"), F.concat(F.lit(label), value).alias("line"))
                for i, (label, value) in enumerate(size_labels)
            ])),
        ))
        base += len(size_labels)
    tok_index = F.array_position(F.array(*[F.lit(t) for t in REPORT_TOKENIZERS]), F.col("tokenizer")) - 1
    field_index = F.array_position(F.array(*[F.lit(f) for f in REPORT_FIELDS]), F.col("field")) - 1
    per_stat = len(REPORT_STATS)
    block = tok_index * (len(REPORT_FIELDS) * per_stat) + field_index * per_stat
    lines = []
    for i, (label, col) in enumerate(REPORT_STATS):
        value = _integer_text(F.col(col)) if col in ("min", "max") else format_number(F.col(col))
        lines.append(F.struct(
            (F.lit(base + 1 + i) + block).cast("int").alias("position"),
            F.concat(F.col("tokenizer"), F.lit(": "), F.lit(label), F.lit(" "), F.col("field"), F.lit(" Tokens:"), value).alias("line"),
        ))
    parts.append(lengths.select(by, F.inline(F.array(*lines))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(by, F.col("position").cast("int"), "line")


def exact_median(df: DataFrame, by: Sequence[str], value: str, buckets: int = 65_536) -> DataFrame:
    """Exact median (middle pair averaged) of a value per group, with bounded memory per task.

    Distributed selection, run for each middle rank separately: a round
    histograms the rank's remaining range into equal-width buckets (recording
    each bucket's true least and greatest value) and keeps the one bucket
    holding the rank, until that holds a single distinct value. The least and
    greatest value of a range fall into different buckets, so every round
    narrows it. The (group, value) input is checkpointed first, so rounds do
    not recompute it. Null values are ignored; groups without values are
    absent from the result.
    """
    shared_dir(df.sparkSession)
    by = list(by)
    base = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()).checkpoint()
    totals = base.groupBy(*by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ranks = F.array_distinct(F.array(F.floor((F.col("_cnt") - 1) / 2), F.floor(F.col("_cnt") / 2))).cast("array<bigint>")
    state = totals.select(*by, F.explode(ranks).alias("_k"), "_lo", "_hi", F.lit(0).cast("bigint").alias("_below")).checkpoint()
    open_rank = F.col("_hi") > F.col("_lo")
    while not state.where(open_rank).isEmpty():
        active, settled = state.where(open_rank), state.where(~open_rank)
        groups = [F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
        active = active.select(*(F.col(c).alias(f"_by{i}") for i, c in enumerate(by)), "_k", "_lo", "_hi", "_below")
        cand = base.join(active, [*groups, F.col("_v") >= F.col("_lo"), F.col("_v") <= F.col("_hi")])
        # Infinite values give no number here; the greatest value always has the last bucket.
        part = F.nanvl((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")), F.lit(0.0))
        bucket = F.when(F.col("_v") == F.col("_hi"), buckets - 1).otherwise(F.least(F.floor(part * buckets), F.lit(buckets - 2)).cast("int"))
        hist = cand.groupBy(*by, "_k", "_below", bucket.alias("_b")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_bl"), F.max("_v").alias("_bh")
        )
        earlier = Window.partitionBy(*by, "_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_start", F.col("_below") + F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        narrowed = hist.where((F.col("_start") <= F.col("_k")) & (F.col("_k") < F.col("_start") + F.col("_n"))).select(
            *by, "_k", F.col("_bl").alias("_lo"), F.col("_bh").alias("_hi"), F.col("_start").alias("_below")
        )
        state = settled.unionByName(narrowed).checkpoint()
    return state.groupBy(*by).agg(F.avg("_lo").alias("median"))
