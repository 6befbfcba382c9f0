"""Jobs that bring the corpus up to date with the delivery feed: releases, token counts and training files.

A release publishes the merged corpus as train, validation and test files.
An article keeps the split it was first published in: models trained on an
earlier release would otherwise be tested on articles they have seen. Only
ids new to a release are dealt out, by an exact cut of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.functions.tokens import Counter, led_rule, px_rule
from summcorpus.operators import deliveries as feed
from summcorpus.operators import selection, splitting
from summcorpus.plans import stages
from summcorpus.plans.ingest import read_if_present, versions
from summcorpus.sources.deliveries import parse_lines, valid_records, with_other_fields
from summcorpus.sources.jsonl import origin_to_split

#: Published splits; of several that an article was released in, the first one counts.
SPLITS = ["train", "validation", "test"]

#: Fields that the feed's provider sends beside the article's own, with their types.
PROVIDER_FIELDS = {"doi": "string", "version": "bigint"}


def released_splits(corpus: DataFrame) -> DataFrame:
    """(article_id, split) of every article that stands in a release file."""
    split = origin_to_split("origin")
    place = F.array_position(F.array(*map(F.lit, SPLITS)), split)
    first = corpus.where(split.isNotNull()).groupBy("article_id").agg(F.min(place).alias("_place"))
    return first.select("article_id", F.element_at(F.array(*map(F.lit, SPLITS)), F.col("_place").cast("int")).alias("split"))


def assign_new_ids(ids: DataFrame, known: DataFrame, seed: int = splitting.SEED) -> DataFrame:
    """(article_id, split) of the ids that known lacks, cut exactly into train, validation and test."""
    return splitting.exact_split(splitting.exclude_keys(ids, known, "article_id"), "article_id", seed, names=SPLITS)


def run_next_release(spark: SparkSession, corpus: DataFrame, records: DataFrame, root: str, seed: int = splitting.SEED) -> DataFrame:
    """Merge delivered records into the corpus and publish it as the next release under root.

    root/assignments keeps the split of every published id, also when a later
    corpus no longer tells which file it came from. It is written before the
    release files, so a release that is run again after a stop finds its own
    choice. root/releases/version=<n> holds one JSON Lines output for each
    split. Returns the rows as written: the corpus without origin, with
    released_split (null for an id in none of the corpus's release files) and split.
    """
    release = max(versions(spark, f"{root}/releases"), default=0) + 1
    released, stored = released_splits(corpus), read_if_present(spark, f"{root}/assignments")
    first_seen = released if stored is None else splitting.exclude_keys(released, stored, "article_id")
    known = first_seen if stored is None else stored.unionByName(first_seen)
    ids = corpus.select("article_id").union(records.select("article_id"))
    first_seen.unionByName(assign_new_ids(ids, known, seed)).write.mode("append").parquet(f"{root}/assignments")
    splits = spark.read.parquet(f"{root}/assignments").join(released.withColumnRenamed("split", "released_split"), "article_id", "left")
    rows = feed.upsert(corpus, records, splits).drop("origin")
    return stages.run_release(spark, rows, f"{root}/releases/version={release}")


def counts_still_valid(log: DataFrame, records: DataFrame) -> DataFrame:
    """Log rows that are not older than the latest delivered text of their article."""
    arrived = records.groupBy(F.col("article_id").alias("_id")).agg(F.max_by("received_at", feed.winner_order()).alias("_arrived"))
    joined = log.join(arrived, F.col("article_id") == F.col("_id"), "left")
    return joined.where(F.col("_arrived").isNull() | (F.col("annotated_at") >= F.col("_arrived"))).drop("_id", "_arrived")


def run_refresh(spark: SparkSession, corpus: DataFrame, records: DataFrame, log: DataFrame, out_dir: str, log_dir: str,
                led: Counter = led_rule, px: Counter = px_rule) -> DataFrame:
    """Annotate the corpus with its deliveries merged in; count only what no valid log row covers.

    Writes the annotated corpus as JSON Lines and logs what it counted. A
    further run that reads this log counts nothing until newer texts arrive.
    """
    merged = feed.upsert(corpus, records).drop("origin")
    return stages.write_annotation(spark, stages.resume_annotate(merged, counts_still_valid(log, records), led, px), out_dir, log_dir)


def delivered_articles(deliveries: DataFrame, declared: dict[str, str] | None = None) -> DataFrame:
    """The latest delivered record of each article with every field of its line.

    Fields that are not the article's own become columns: those declared with
    their types, all others as VARIANT. A field with the name of a delivery
    column (source_file, line_no, sent_at, received_at) is left out.
    """
    parsed = valid_records(parse_lines(feed.distinct_lines(deliveries), whole="_line"))
    winners = feed.latest_records(parsed, "_line")
    return with_other_fields(winners, "_line", PROVIDER_FIELDS if declared is None else declared).drop(*feed.DELIVERY_META)


def run_prepare_deliveries(spark: SparkSession, deliveries: DataFrame, out_dir: str, declared: dict[str, str] | None = None,
                           budget: int = selection.TOKEN_BUDGET, k: int = selection.TOP_K, seed: int = splitting.SEED) -> DataFrame:
    """Stages 1 to 4 over delivered articles; the provider's own fields reach the split files unchanged."""
    return stages.run_prepare_records(spark, delivered_articles(deliveries, declared), out_dir, budget, k, seed)
