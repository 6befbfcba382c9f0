"""The article feed as a stream: ingest, upsert, counts, dedup and annotation.

Lines may arrive any time, also long after others, and files may come twice.
No job keeps keys in streaming state, which would grow for good. Each
micro-batch is held against a stored key table instead, of which it reads only
the days it has lines of. Rows that are only added go to a ``batch=<id>``
folder; counts, first arrivals and the corpus itself are merged into a bucketed
table as one version per batch. A batch that is run again after a stop
rewrites its own folder, or finds its version there and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from summcorpus.functions.sections import has_known_section
from summcorpus.functions.text import clean_headings, join_sentences
from summcorpus.functions.tokens import led_rule, px_rule
from summcorpus.operators import deliveries as feed
from summcorpus.operators.selection import TOKEN_BUDGET, budget_predicate
from summcorpus.plans.ingest import read_if_present
from summcorpus.schemas import ARTICLE_COLUMNS, DELIVERY_SCHEMA
from summcorpus.sources.deliveries import parse_lines, valid_records
from summcorpus.sources.merging import BUCKETS, merge_batch, read_merged

#: What a foreachBatch step does with the batch's lines that were not there before.
Step = Callable[[DataFrame, int], None]


def delivery_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read delivered lines (Parquet files under folder) as a stream with the delivery schema."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _utc_day(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def first_seen(lines: DataFrame, seen_dir: str, batch_id: int) -> DataFrame:
    """The batch's lines whose (source_file, line_no) no earlier batch had, each once.

    Copies of a line are alike in received_at too, so only keys of the same
    days are read, however late the lines are. Keys of this very batch, left
    by a run that was stopped, do not count.
    """
    spark, key = lines.sparkSession, ["source_file", "line_no", "day"]
    lines = lines.dropDuplicates(key[:2]).withColumn("day", _utc_day("received_at"))
    days = [r.day for r in lines.select("day").distinct().collect()]
    seen = read_if_present(spark, seen_dir)
    if seen is not None:
        earlier = seen.where(F.col("day").isin(days) & (F.col("batch") != batch_id))
        lines = lines.join(earlier.select(key), key, "left_anti")
    lines = lines.persist()
    lines.select(*key, F.lit(batch_id).alias("batch")).write.mode("append").partitionBy("day").parquet(seen_dir)
    return lines.drop("day")


def _start(stream: DataFrame, out_dir: str, step: Step, available_now: bool, once: bool = True) -> StreamingQuery:
    """Start a query that hands each batch's new lines, or all of them unless once, to step."""

    def run(batch: DataFrame, batch_id: int) -> None:
        lines = first_seen(batch, f"{out_dir}/seen", batch_id) if once else batch
        step(lines, batch_id)
        lines.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoint").foreachBatch(run)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _add_up(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine counts by adding them up per key."""
    return lambda rows: rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in keys))


def _start_counts(stream: DataFrame, out_dir: str, count: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                  available_now: bool, buckets: int) -> StreamingQuery:
    """Add each batch's counts to the stored ones."""
    def step(lines: DataFrame, batch_id: int) -> None:
        merge_batch(lines.sparkSession, f"{out_dir}/counts", count(lines), keys, _add_up(keys), batch_id, buckets)

    return _start(stream, out_dir, step, available_now)


# ---- ingest ------------------------------------------------------------------------------------

def start_ingest(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append valid records to out_dir/corpus and invalid lines to out_dir/quarantine, per batch."""
    def step(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines).persist()
        _write_batch(feed.records_of(parsed), f"{out_dir}/corpus", batch_id)
        _write_batch(feed.invalid_of(parsed), f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    return _start(stream, out_dir, step, available_now)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "corpus") -> DataFrame:
    """The rows a stream ingest appended so far, without the batch column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch")


# ---- upsert ------------------------------------------------------------------------------------

def _start_merge(stream: DataFrame, corpus: DataFrame, out_dir: str, narrow: Callable[[DataFrame], DataFrame],
                 available_now: bool, buckets: int) -> StreamingQuery:
    """Merge the feed into a stored table of the corpus, in the columns that narrow gives.

    The starting corpus is version 0. A line that comes again changes nothing, so no keys are kept.
    """
    spark = stream.sparkSession
    start = corpus.select("article_id", "origin", *ARTICLE_COLUMNS[1:], *(F.lit(None).cast(DELIVERY_SCHEMA[c].dataType).alias(c) for c in feed.DELIVERY_META))
    merge_batch(spark, f"{out_dir}/corpus", narrow(start), ["article_id"], lambda rows: rows, 0, buckets)

    def step(lines: DataFrame, batch_id: int) -> None:
        records = valid_records(parse_lines(lines)).withColumn("origin", F.col("source_file"))
        merge_batch(spark, f"{out_dir}/corpus", narrow(records), ["article_id"], feed.keep_latest, batch_id + 1, buckets)

    return _start(stream, out_dir, step, available_now, once=False)


def start_upsert(stream: DataFrame, out_dir: str, corpus: DataFrame, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Merge each batch into the corpus table under out_dir/corpus; a delivered article keeps its latest version."""
    columns = ["article_id", "origin", *ARTICLE_COLUMNS[1:], *feed.DELIVERY_META]
    return _start_merge(stream, corpus, out_dir, lambda rows: rows.select(columns), available_now, buckets)


def upserted_corpus(spark: SparkSession, out_dir: str) -> DataFrame:
    """The corpus as of the last batch."""
    return read_merged(spark, f"{out_dir}/corpus").drop(*feed.DELIVERY_META)


def start_composition(stream: DataFrame, out_dir: str, corpus: DataFrame, budget: int = TOKEN_BUDGET,
                      available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Follow which file supplies each article, and whether it would be selected; bodies are counted on arrival and not kept."""
    def narrow(rows: DataFrame) -> DataFrame:
        body = join_sentences("article_text")
        counted = rows.withColumns({"led_tokens": led_rule(body), "px_tokens": px_rule(body)})
        return counted.select("article_id", "origin", *feed.DELIVERY_META,
                              budget_predicate({"led_tokens": budget, "px_tokens": budget}).alias("within"),
                              has_known_section(clean_headings("section_names")).alias("heading"))

    return _start_merge(stream, corpus, out_dir, narrow, available_now, buckets)


def corpus_composition(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per supplying file: current rows, articles, rows within budget, and those also with a recognised heading."""
    return read_merged(spark, f"{out_dir}/corpus").groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_articles"),
        F.count_if("within").alias("n_within_budget"), F.count_if(F.col("within") & F.col("heading")).alias("n_with_heading"))


# ---- counts ------------------------------------------------------------------------------------

def start_hourly_counts(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Lines per one-hour window of arrival: valid, invalid and blank."""
    def count(lines: DataFrame) -> DataFrame:
        return parse_lines(lines).groupBy(F.window("received_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("invalid"),
            F.count_if("blank").alias("blank"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "valid", "invalid", "blank")

    return _start_counts(stream, out_dir, count, ["window_start", "window_end"], available_now, 1)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_merged(spark, f"{out_dir}/counts")


def start_daily_sent_counts(stream: DataFrame, out_dir: str, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """Valid records per UTC day of sent_at and article, however late they arrive."""
    def count(lines: DataFrame) -> DataFrame:
        return valid_records(parse_lines(lines)).groupBy(_utc_day("sent_at").alias("day"), "article_id").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(feed.late(F.col("received_at"), F.col("sent_at"))).alias("late"))

    return _start_counts(stream, out_dir, count, ["day", "article_id"], available_now, buckets)


def daily_sent_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_merged(spark, f"{out_dir}/counts").groupBy("day").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("articles"), F.sum("late").alias("late"))


def start_text_dedup(stream: DataFrame, out_dir: str, available_now: bool = True, buckets: int = BUCKETS) -> StreamingQuery:
    """First arrival and number of copies of every distinct valid line text."""
    place = ["source_file", "line_no", "article_id", "received_at"]

    def combine(rows: DataFrame) -> DataFrame:
        first = F.min_by(F.struct(*place), F.struct("received_at", "source_file", "line_no"))
        return rows.groupBy("text_key").agg(first.alias("_f"), F.sum("copies").alias("copies")).select("text_key", "_f.*", "copies")

    def step(lines: DataFrame, batch_id: int) -> None:
        valid = valid_records(parse_lines(lines)).select(F.sha2("line", 256).alias("text_key"), *place, F.lit(1).cast("long").alias("copies"))
        merge_batch(lines.sparkSession, f"{out_dir}/texts", valid, ["text_key"], combine, batch_id, buckets)

    return _start(stream, out_dir, step, available_now)


def deduplicated_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_merged(spark, f"{out_dir}/texts").drop("text_key")


def _annotated(records: DataFrame, *columns: str) -> DataFrame:
    body = join_sentences("article_text")
    return records.select(*columns, clean_headings("section_names").alias("section_names"), led_rule(body).alias("led_tokens"), px_rule(body).alias("px_tokens"))


def start_daily_funnel(stream: DataFrame, out_dir: str, budget: int = TOKEN_BUDGET, available_now: bool = True) -> StreamingQuery:
    """Per UTC day of arrival: records, those within budget, those also with a recognised heading."""
    within = budget_predicate({"led_tokens": budget, "px_tokens": budget})

    def count(lines: DataFrame) -> DataFrame:
        annotated = _annotated(valid_records(parse_lines(lines)), "received_at")
        return annotated.groupBy(_utc_day("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(within).alias("within_budget"),
            F.count_if(within & has_known_section("section_names")).alias("with_heading"))

    return _start_counts(stream, out_dir, count, ["day"], available_now, 1)


def daily_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_merged(spark, f"{out_dir}/counts")


def start_annotate(stream: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every valid delivered record, headings cleaned and body tokens counted, to out_dir/annotated."""
    def step(lines: DataFrame, batch_id: int) -> None:
        _write_batch(_annotated(valid_records(parse_lines(lines)), "source_file", "line_no", "article_id"), f"{out_dir}/annotated", batch_id)

    return _start(stream, out_dir, step, available_now)


def annotated_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/annotated").drop("batch")
