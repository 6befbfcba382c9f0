"""Named queries over a folder of corpus tables.

Every function takes a SparkSession and the folder holding the tables
(``articles``, ``section_rows``, ``annotation_log``, ``deliveries`` as
Parquet) and returns a DataFrame. Queries that are jobs also write their
outputs, under a fresh folder in the session's shared folder, and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.functions.sections import TYPE_DICTIONARIES
from summcorpus.functions.text import clean_abstract, clean_headings, flatten_tagged, is_blank, join_sentences
from summcorpus.operators import deliveries as feed
from summcorpus.operators import quality, sections, selection, splitting, stats
from summcorpus.plans import stages
from summcorpus.schemas import ANNOTATED_SCHEMA
from summcorpus.sources.deliveries import parse_lines, valid_records
from summcorpus.sources.jsonl import read_jsonl, write_jsonl
from summcorpus.sources.tables import distribute, read_spread, read_table


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_spread(spark, root, "articles")


def _section_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_spread(spark, root, "section_rows")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "annotation_log")


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_spread(spark, root, "deliveries")


def _annotated(spark: SparkSession, root: str) -> DataFrame:
    return stages.annotate(stages.train_records(_articles(spark, root)))


def _annotated_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Annotated training records counted once and kept as Parquet for the later stages."""
    _annotated(spark, root).write.mode("overwrite").parquet(f"{out}/annotated")
    return spark.read.parquet(f"{out}/annotated")


# ---- column-level rules ------------------------------------------------------------------------

def clean_headings_query(spark: SparkSession, root: str) -> DataFrame:
    """Every record's headings with the sixteen marks turned into spaces."""
    return _articles(spark, root).select("article_id", clean_headings("section_names").alias("section_names"))


def section_type_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each heading with its position and keyword section type."""
    return sections.heading_rows(_articles(spark, root))


def clean_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Every record's abstract without sentence tags and placeholders."""
    return _articles(spark, root).select("article_id", clean_abstract("abstract_text").alias("abstract_text"))


def join_sentences_query(spark: SparkSession, root: str) -> DataFrame:
    """Body and abstract of every record as plain strings."""
    return _articles(spark, root).select(
        "article_id", join_sentences("article_text").alias("body"), join_sentences("abstract_text").alias("abstract")
    )


def flatten_text(spark: SparkSession, root: str) -> DataFrame:
    """Section text and summary of every section row as strings without sentence tags."""
    return _section_rows(spark, root).select(
        "article_id", "split", "section_id",
        flatten_tagged("section_text").alias("section_text"), flatten_tagged("summary").alias("summary"),
    )


def drop_structure(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without structural and helper columns."""
    return selection.drop_columns(_articles(spark, root), "labels", "section_names", "sections", "LEDtokens", "PXtokens")


def explode_sections(spark: SparkSession, root: str) -> DataFrame:
    """One row per section of every record with heading, type and sentences."""
    return sections.explode_sections(_articles(spark, root))


# ---- stage 1 and 2 -----------------------------------------------------------------------------

def annotate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 job: annotate the training records and write them as JSON Lines."""
    out = stages.work_folder(spark, "annotated")
    return stages.run_annotate(spark, _articles(spark, root), out)


def resume_annotate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1 restart: reuse logged counts, count the rest, log them, write the corpus."""
    out = stages.work_folder(spark, "resumed")
    return stages.run_resume_annotate(spark, _articles(spark, root), _log(spark, root), f"{out}/annotated", f"{out}/log")


def token_budget_filter(spark: SparkSession, root: str) -> DataFrame:
    """Annotated articles within the inclusive token budget."""
    # Written first: a filter on the counts would otherwise count every body once more.
    counts = stages.work_folder(spark, "counts")
    _annotated(spark, root).select("article_id", "led_tokens", "px_tokens").write.parquet(counts)
    kept = selection.within_budget(spark.read.parquet(counts), {"led_tokens": selection.TOKEN_BUDGET, "px_tokens": selection.TOKEN_BUDGET})
    return kept


def section_keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Annotated articles with a heading the keyword dictionary recognises."""
    return selection.with_known_section(_annotated(spark, root)).select("article_id", "section_names")


def top_k_longest(spark: SparkSession, root: str) -> DataFrame:
    """The 5,000 longest annotated articles, ranked."""
    return selection.ranked_top_k(_annotated(spark, root), selection.TOP_K)


def filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows within budget and rows also with a recognised heading, in one pass."""
    return selection.selection_funnel(_annotated(spark, root))


def filter_log(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2 job: write the selected samples with the three-line log beside them; returns the log."""
    out = stages.work_folder(spark, "selected")
    annotated = _annotated_table(spark, root, out)
    stages.run_select(spark, annotated, f"{out}/samples", f"{out}/filter_log")
    return stages.filter_log(annotated)


def budget_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by each candidate budget, with and without the heading requirement."""
    return selection.budget_sweep(_annotated(spark, root))


def budget_for_target_count(spark: SparkSession, root: str) -> DataFrame:
    """Least budget that still yields 5,000 articles with a recognised heading."""
    return selection.budget_for_target(_annotated(spark, root), selection.TOP_K)


def select_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stage 2 job: write the selected samples and the filter log."""
    out = stages.work_folder(spark, "selected")
    return stages.run_select(spark, _annotated_table(spark, root, out), f"{out}/samples", f"{out}/filter_log")


def length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Annotated articles per power-of-two token range, per counter."""
    return stats.power_of_two_histogram(_annotated(spark, root), {"led": F.col("led_tokens"), "px": F.col("px_tokens")})


# ---- stage 3 and 4 -----------------------------------------------------------------------------

def exclude_keys(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows whose id the annotation log does not hold."""
    return splitting.exclude_keys(_articles(spark, root), _log(spark, root), "article_id").select("article_id", "origin")


def shuffle_order(spark: SparkSession, root: str) -> DataFrame:
    """Distinct article ids in a seeded random order, positions 1..n."""
    return splitting.shuffle_positions(_articles(spark, root), "article_id").select("article_id", "position")


def exact_split(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct article id with an exact 80/10/10 split."""
    return splitting.exact_split(_articles(spark, root), "article_id")


def split_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stage 3 job: the selected samples split by article, written per split."""
    out = stages.work_folder(spark, "split")
    selected = stages.select_samples(_annotated_table(spark, root, out))
    return stages.run_split(spark, selected, f"{out}/splits")


def flatten_splits(spark: SparkSession, root: str) -> DataFrame:
    """Stage 4 job: flat train, validation and test outputs of the split samples."""
    out = stages.work_folder(spark, "flat")
    split_rows = stages.split_corpus(stages.select_samples(_annotated_table(spark, root, out)))
    return stages.run_flatten(spark, split_rows, f"{out}/flat")


def prepare_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stages 1 to 4 as one job."""
    return stages.run_prepare(spark, _articles(spark, root), stages.work_folder(spark, "prepared"))


def prepare_section_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Section-level training files of the selected, split articles."""
    out = stages.work_folder(spark, "sections")
    split_rows = stages.split_corpus(stages.select_samples(_annotated_table(spark, root, out)))
    return stages.run_section_corpus(spark, split_rows, f"{out}/sections")


def selection_by_section_type(spark: SparkSession, root: str) -> DataFrame:
    """What stage 2 would select with keywords of one section type only, beside the default dictionary."""
    return stages.run_selections(_annotated(spark, root), stages.work_folder(spark, "selection-logs"), TYPE_DICTIONARIES)


# ---- release files and stage 5 -----------------------------------------------------------------

def read_release_splits(spark: SparkSession, root: str) -> DataFrame:
    """The released corpus as one table with a split column."""
    return stages.release_splits(_articles(spark, root))


def write_release_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON Lines output per split in one pass, read them back and compare."""
    return stages.run_release(spark, stages.release_splits(_articles(spark, root)), stages.work_folder(spark, "release"))


def key_repartition(spark: SparkSession, root: str, partitions: int = 500) -> DataFrame:
    """The corpus distributed by article, with the partition that holds each row."""
    spread_out = distribute(read_table(spark, root, "articles").select("article_id", "origin"), "article_id", partitions)
    return spread_out.withColumn("partition", F.spark_partition_id())


def jsonl_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the annotated corpus as JSON Lines and read it back with the declared schema."""
    out = stages.work_folder(spark, "roundtrip")
    write_jsonl(_annotated(spark, root), out)
    return read_jsonl(spark, out, ANNOTATED_SCHEMA)


def profile_splits(spark: SparkSession, root: str) -> DataFrame:
    """Stage 5 job: statistics of summary and text per released split and counter, with reports."""
    rows = stages.release_splits(_articles(spark, root))
    return stages.run_profile(spark, rows, "abstract_text", "article_text", stages.work_folder(spark, "profile"))[0]


def profile_section_splits(spark: SparkSession, root: str) -> DataFrame:
    """Stage 5 job, section mode: statistics over section rows of the trained types, with reports."""
    out = stages.work_folder(spark, "profile-sections")
    return stages.run_profile(spark, _section_rows(spark, root), "summary", "section_text", out, by_section=True)[0]


def profile_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stage 5 report lines per released split, also written as one text report per split."""
    rows = stages.release_splits(_articles(spark, root))
    return stages.run_profile(spark, rows, "abstract_text", "article_text", stages.work_folder(spark, "reports"))[1]


def profile_section_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stage 5 section-mode report lines per split (with sections per article), also written as text."""
    out = stages.work_folder(spark, "section-reports")
    return stages.run_profile(spark, _section_rows(spark, root), "summary", "section_text", out, by_section=True)[1]


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per split of section rows: entries and distinct article ids."""
    return stats.corpus_counts(_section_rows(spark, root))


def sections_per_article(spark: SparkSession, root: str) -> DataFrame:
    """Per split: mean, deviation, min and max of section rows per article."""
    return stats.group_size_stats(_section_rows(spark, root))


def section_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Section rows of the trained types; literature only outside the test split."""
    return stages.keep_section_types(_section_rows(spark, root)).select(
        "article_id", "split", "section_id", "section_name", "section_text", "summary"
    )


def dancer_ready_articles(spark: SparkSession, root: str) -> DataFrame:
    """Per split: section rows and articles kept and dropped by the section-type filter."""
    per_article = _section_rows(spark, root).groupBy("split", "article_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(stages.trained_type()).alias("_kept")
    )
    named = F.col("article_id").isNotNull()
    return per_article.groupBy("split").agg(
        F.sum("_kept").cast("bigint").alias("rows_kept"),
        F.sum(F.col("_rows") - F.col("_kept")).cast("bigint").alias("rows_dropped"),
        F.count_if(named & (F.col("_kept") > 0)).alias("articles_kept"),
        F.count_if(named & (F.col("_kept") == 0)).alias("articles_lost"),
    )


def split_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per split: section rows by type, their share and distinct articles."""
    return sections.type_mix(_section_rows(spark, root))


def section_type_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per article of the section table: its types and whether the four core types are present."""
    return sections.type_coverage(_section_rows(spark, root))


# ---- audits ------------------------------------------------------------------------------------

def abstract_sentence_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per record: abstract sentences, untagged ones, ones emptied by cleaning, nulls."""
    return quality.abstract_sentence_stats(_articles(spark, root))


def empty_abstracts(spark: SparkSession, root: str) -> DataFrame:
    """Records whose abstract gives no usable summary."""
    return quality.empty_abstracts(_articles(spark, root))


def validate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every record with the structural problems found."""
    return quality.validate_articles(_articles(spark, root))


def section_alignment_check(spark: SparkSession, root: str) -> DataFrame:
    """Records whose heading and section lists do not line up."""
    return quality.section_alignment(_articles(spark, root))


def placeholder_density(spark: SparkSession, root: str) -> DataFrame:
    """Math and citation placeholders per body and abstract."""
    return quality.placeholder_density(_articles(spark, root))


def duplicate_article_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids in several corpus rows and whether the copies are identical."""
    return quality.duplicate_ids(_articles(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose copies disagree, with the differing columns."""
    return quality.conflicting_duplicates(_articles(spark, root))


def origin_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Ids present in more than one release file."""
    return quality.origin_overlap(_articles(spark, root))


def split_overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose release split and section-table split disagree or repeat."""
    return quality.split_overlap(_articles(spark, root), _section_rows(spark, root))


def heading_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headings and articles per keyword section type."""
    return sections.heading_type_counts(_articles(spark, root))


def unmatched_headings(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent normalized headings no keyword recognises."""
    return sections.unmatched_headings(_articles(spark, root), 50)


def keyword_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per dictionary keyword: articles and headings containing it."""
    return sections.keyword_hits(_articles(spark, root))


def compression_ratio_stats(spark: SparkSession, root: str) -> DataFrame:
    """Abstract-to-body token ratios per release file."""
    return quality.compression_ratios(_articles(spark, root))


def annotation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Training ids still to count before a restart, and why."""
    return quality.annotation_gaps(_articles(spark, root), _log(spark, root))


def annotation_drift(spark: SparkSession, root: str) -> DataFrame:
    """Count ranges of ids counted by several runs."""
    return quality.annotation_drift(_log(spark, root))


# ---- the feed ----------------------------------------------------------------------------------

def scan_article_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines parsed with the article schema; bad lines keep their text."""
    return feed.scan_lines(_deliveries(spark, root))


def malformed_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid delivered lines once each, with the first rule broken."""
    return feed.malformed_lines(_deliveries(spark, root))


def ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ingest job: quarantine bad lines, append valid records to the corpus table, skip known lines."""
    from summcorpus.plans.ingest import run_ingest

    out = stages.work_folder(spark, "ingest")
    return run_ingest(spark, _deliveries(spark, root), f"{out}/corpus", f"{out}/quarantine")


def upsert_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Upsert job: merge the latest delivered version of each article into a new corpus version."""
    from summcorpus.plans.ingest import run_upsert

    out = stages.work_folder(spark, "upsert")
    return run_upsert(spark, _articles(spark, root), feed.ingest_records(_deliveries(spark, root)), out)


def _records(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Valid delivered records, parsed once and kept for the steps of one job."""
    feed.ingest_records(_deliveries(spark, root)).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def next_release(spark: SparkSession, root: str) -> DataFrame:
    """Release job: merge the deliveries and publish splits in which released articles stay where they were."""
    from summcorpus.plans.releases import run_next_release

    out = stages.work_folder(spark, "next-release")
    return run_next_release(spark, _articles(spark, root), _records(spark, root, out), out)


def refresh_annotated_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Annotate the merged corpus again, counting only texts newer than their logged counts."""
    from summcorpus.plans.releases import run_refresh

    out = stages.work_folder(spark, "refreshed")
    return run_refresh(spark, _articles(spark, root), _records(spark, root, out), _log(spark, root), f"{out}/annotated", f"{out}/log")


def prepare_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stages 1 to 4 over the delivered articles, with the provider's own fields."""
    from summcorpus.plans.releases import PROVIDER_FIELDS, run_prepare_deliveries

    flat = run_prepare_deliveries(spark, _deliveries(spark, root), stages.work_folder(spark, "prepared-deliveries"))
    return flat.select("article_id", "article_text", "abstract_text", *PROVIDER_FIELDS, "split")


def delivery_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: line counts by validity, articles, late lines, arrival range."""
    return feed.file_stats(_deliveries(spark, root))


def latest_delivery_per_article(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered article: the winning delivery and counts of deliveries and versions."""
    lines = valid_records(parse_lines(feed.distinct_lines(_deliveries(spark, root))))
    return feed.latest_delivery(lines)


# ---- approximate overviews ---------------------------------------------------------------------

def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ids per release file and per section-table split."""
    from summcorpus.operators.approx import approx_distinct

    arts = _articles(spark, root).select(F.lit("articles").alias("source"), F.col("origin").alias("grp"), "article_id")
    secs = _section_rows(spark, root).select(F.lit("section_rows").alias("source"), F.col("split").alias("grp"), "article_id")
    return approx_distinct(arts.unionByName(secs), ["source", "grp"], "article_id")


def approx_heading_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 20 most frequent normalized headings."""
    from summcorpus.operators.approx import approx_top_items

    headings = sections.normalized_headings(_articles(spark, root))
    return approx_top_items(headings, "heading", 20).withColumnRenamed("item", "heading")


# ---- leakage-safe split ------------------------------------------------------------------------

def leakage_safe_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact 80/10/10 split of article groups that share an id, a body or a cleaned abstract."""
    arts = _articles(spark, root)
    body = join_sentences("article_text")
    abstract = join_sentences(clean_abstract("abstract_text"))
    links = arts.select(
        "article_id",
        F.array_compact(F.array(
            F.concat(F.lit("id:"), F.col("article_id")),
            F.when(F.length(body) > 0, F.concat(F.lit("body:"), F.sha2(body, 256))),
            F.when(~is_blank(abstract), F.concat(F.lit("abstract:"), F.sha2(abstract, 256))),
        )).alias("_links"),
    ).select("article_id", F.explode("_links").alias("link"))
    groups = splitting.connected_groups(links, "article_id", "link")
    labels = splitting.exact_split(groups.select("group"), "group")
    return groups.join(labels, "group").select("article_id", F.col("group").alias("group_id"), "split")


# ---- learned helpers ---------------------------------------------------------------------------

def section_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Section types learned from labelled train rows, predicted for validation and test rows."""
    from summcorpus.operators.models import predict_section_types

    return predict_section_types(_section_rows(spark, root))


def token_count_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Logged token counts where known, learned estimates for the other articles."""
    from summcorpus.operators.models import COUNT_FEATURES, calibrate_counts, count_features

    arts = _articles(spark, root)
    logged = stages.logged_counts(_log(spark, root)).select(
        F.col("_log_id").alias("article_id"), F.col("_led").alias("led_tokens"), F.col("_px").alias("px_tokens")
    )
    # Features are computed per row, so only two numbers per row reach the per-id grouping.
    featured = count_features(arts.select("article_id", "origin", join_sentences("article_text").alias("body")))
    per_id = featured.groupBy("article_id").agg(F.max_by(F.struct(*COUNT_FEATURES), F.col("origin")).alias("_f"))
    per_id = per_id.select("article_id", "_f.*")
    estimates = calibrate_counts(per_id, logged.join(per_id.select("article_id"), "article_id", "left_semi"))
    ids = arts.select("article_id").distinct()
    joined = ids.join(logged, "article_id", "left").join(
        estimates.select("article_id", F.col("led_tokens").alias("_el"), F.col("px_tokens").alias("_ep")), "article_id", "left"
    )
    known = F.col("led_tokens").isNotNull()
    return joined.select(
        "article_id",
        F.when(known, F.col("led_tokens").cast("double")).otherwise(F.col("_el")).alias("led_tokens"),
        F.when(known, F.col("px_tokens").cast("double")).otherwise(F.col("_ep")).alias("px_tokens"),
        F.when(known, "log").otherwise("model").alias("source"),
    )


# ---- the feed as a stream ----------------------------------------------------------------------

def _run_stream(spark: SparkSession, root: str, label: str, start, *args) -> str:
    """Run a feed stream over the deliveries table until it is drained; returns its output folder."""
    from summcorpus.streaming.feed import delivery_stream

    out = stages.work_folder(spark, label)
    # Braces make the path a pattern: a stream then takes a table that is one file as well as a folder of files.
    start(delivery_stream(spark, f"{root.rstrip('/')}/{{deliveries.parquet}}"), out, *args).awaitTermination()
    return out


def stream_ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream ingest: valid rows appended to the corpus table, bad lines to quarantine."""
    from summcorpus.streaming import feed as stream

    return stream.read_ingested(spark, _run_stream(spark, root, "stream-ingest", stream.start_ingest))


def stream_upsert_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Stream upsert: every batch merged into the corpus table, which keeps each delivered article's latest version."""
    from summcorpus.streaming import feed as stream

    return stream.upserted_corpus(spark, _run_stream(spark, root, "stream-upsert", stream.start_upsert, _articles(spark, root)))


def stream_corpus_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per supplying file: articles of the current corpus and how many would be selected, kept while deliveries arrive."""
    from summcorpus.streaming import feed as stream

    return stream.corpus_composition(spark, _run_stream(spark, root, "stream-composition", stream.start_composition, _articles(spark, root)))


def stream_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines per hour of arrival, by validity."""
    from summcorpus.streaming import feed as stream

    return stream.hourly_counts(spark, _run_stream(spark, root, "stream-hourly", stream.start_hourly_counts))


def stream_daily_sent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid delivered records per day of emission."""
    from summcorpus.streaming import feed as stream

    return stream.daily_sent_counts(spark, _run_stream(spark, root, "stream-daily", stream.start_daily_sent_counts))


def stream_dedup_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of every distinct valid delivered line, with its number of copies."""
    from summcorpus.streaming import feed as stream

    return stream.deduplicated_lines(spark, _run_stream(spark, root, "stream-dedup", stream.start_text_dedup))


def stream_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: delivered records, within budget, and with a recognised heading."""
    from summcorpus.streaming import feed as stream

    return stream.daily_funnel(spark, _run_stream(spark, root, "stream-funnel", stream.start_daily_funnel))


def stream_annotate(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records annotated as they arrive."""
    from summcorpus.streaming import feed as stream

    return stream.annotated_records(spark, _run_stream(spark, root, "stream-annotate", stream.start_annotate))


def align_summary_sections(spark: SparkSession, root: str) -> DataFrame:
    """Section rows whose summary is the abstract sentences that best match each section."""
    from summcorpus.operators.alignment import align_sections

    return align_sections(_articles(spark, root))
