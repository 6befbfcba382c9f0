"""Batch handling of the article feed: validate, quarantine, ingest, upsert, audit.

A delivered line is identified by (source_file, line_no); a file fetched
twice repeats identical rows, so each identity is kept once. Among valid
records of one article the winner is the latest sent_at, then the latest
received_at, then the greatest source_file, then the greatest line_no. The
winner is found with a map-side combined max_by, so an article delivered
very often costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.schemas import ARTICLE_COLUMNS
from summcorpus.sources.deliveries import parse_lines, valid_records

DELIVERY_META = ["source_file", "line_no", "sent_at", "received_at"]
LATE_AFTER_HOURS = 24


def distinct_lines(deliveries: DataFrame) -> DataFrame:
    """One row per (source_file, line_no)."""
    return deliveries.dropDuplicates(["source_file", "line_no"])


def scan_lines(deliveries: DataFrame) -> DataFrame:
    """Non-blank lines as article records; lines that are not well typed keep the raw text."""
    parsed = parse_lines(deliveries).where(~F.col("blank"))
    return parsed.select(
        "source_file", "line_no", *ARTICLE_COLUMNS,
        F.when(~F.col("well_typed"), F.col("line")).alias("corrupt_record"),
    )


def records_of(parsed: DataFrame) -> DataFrame:
    """Valid records of parsed lines, with trimmed ids and delivery metadata."""
    return valid_records(parsed).select(*ARTICLE_COLUMNS, *DELIVERY_META)


def invalid_of(parsed: DataFrame) -> DataFrame:
    """Invalid non-blank parsed lines with the first rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")


def ingest_records(deliveries: DataFrame) -> DataFrame:
    """Valid records, one per delivered line, with trimmed ids and delivery metadata."""
    return records_of(parse_lines(distinct_lines(deliveries)))


def malformed_lines(deliveries: DataFrame) -> DataFrame:
    """Invalid non-blank lines, once each, with the first rule they break."""
    return invalid_of(parse_lines(distinct_lines(deliveries)))


def winner_order() -> Column:
    return F.struct("sent_at", "received_at", "source_file", "line_no")


def latest_records(records: DataFrame, *others: str) -> DataFrame:
    """The winning record of every delivered article id, with its article fields, delivery and any other columns named."""
    best = F.max_by(F.struct(*ARTICLE_COLUMNS[1:], *DELIVERY_META, *others), winner_order())
    return records.groupBy("article_id").agg(best.alias("_w")).select("article_id", "_w.*")


def upsert(corpus: DataFrame, records: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Corpus rows of ids never delivered, unchanged, plus each delivered id's winner once.

    The winner's source_file becomes its origin. facts, one row per article_id,
    adds its columns to the rows of those ids and leaves out all others. It is
    joined before old and new rows are put together, while both still lie by
    id, so that article bodies are not shuffled again.
    """
    winners = latest_records(records)
    kept = corpus.join(winners.select(F.col("article_id").alias("_did")), F.col("article_id") == F.col("_did"), "left_anti")
    replaced = winners.select("article_id", F.col("source_file").alias("origin"), *ARTICLE_COLUMNS[1:])
    kept = kept.select("article_id", "origin", *ARTICLE_COLUMNS[1:])
    if facts is not None:
        kept, replaced = kept.join(facts, "article_id"), replaced.join(facts, "article_id")
    return kept.unionByName(replaced)


def keep_latest(rows: DataFrame) -> DataFrame:
    """Merge corpus rows, some of them delivered, so that a delivered article keeps its winner only.

    Rows that never came by the feed have no line_no. They stay, repeated or
    not, until their article is delivered.
    """
    values = [c for c in rows.columns if c != "article_id"]
    delivered = rows.where(F.col("line_no").isNotNull())
    winners = delivered.groupBy("article_id").agg(F.max_by(F.struct(*values), winner_order()).alias("_w")).select("article_id", "_w.*")
    ids = delivered.select(F.col("article_id").alias("_did"))
    return rows.where(F.col("line_no").isNull()).join(ids, F.col("article_id") == F.col("_did"), "left_anti").unionByName(winners)


def latest_delivery(records: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per delivered id: the winner's file, line and sent_at, deliveries and distinct raw versions."""
    source = records if lines is None else lines
    agg = source.groupBy("article_id").agg(
        F.max_by(F.struct("source_file", "line_no", "sent_at"), winner_order()).alias("_w"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct(F.sha2(F.col("line"), 256)).alias("n_versions"),
    )
    return agg.select("article_id", "_w.source_file", "_w.line_no", "_w.sent_at", "n_deliveries", "n_versions")


def late(received: Column, sent: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """Received more than `hours` after it was sent."""
    return received > sent + F.make_interval(hours=F.lit(hours))


def file_stats(deliveries: DataFrame) -> DataFrame:
    """Per delivered file: lines, valid, invalid, blank, distinct articles, late lines, arrival range."""
    parsed = parse_lines(distinct_lines(deliveries))
    valid = ~F.col("blank") & F.col("reason").isNull()
    from summcorpus.functions.text import strip_ws

    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(F.col("reason").isNotNull()).alias("n_invalid"),
        F.count_if(F.col("blank")).alias("n_blank"),
        F.count_distinct(F.when(valid, strip_ws(F.col("article_id")))).alias("n_articles"),
        F.count_if(late(F.col("received_at"), F.col("sent_at"))).alias("n_late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
