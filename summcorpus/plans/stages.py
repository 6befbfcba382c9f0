"""The five stages of corpus preparation as composable DataFrame jobs.

1. annotate: clean headings, count body tokens under two counters.
2. select:   token budget, recognised heading, the k longest, clean abstracts.
3. split:    exact train/val/test by article id.
4. flatten:  drop structure, join sentences into plain strings.
5. profile:  token-length and section statistics per split.

Each stage is a pure DataFrame function; the ``run_*`` jobs add the reads and
writes (JSON Lines, overwriting) around them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.functions.sections import TRAINED_TYPES, TRAINED_TYPES_TEST
from summcorpus.functions.text import clean_abstract, clean_headings, flatten_tagged, join_sentences
from summcorpus.functions.tokens import Counter, SpecCounter, count_with_all, led_rule, p_rule, px_rule
from summcorpus.operators import selection, splitting, stats
from summcorpus.operators.alignment import align_sections
from summcorpus.schemas import ARTICLE_COLUMNS
from summcorpus.sources.jsonl import origin_to_split, read_jsonl, read_splits, write_jsonl, write_splits
from summcorpus.workspace import run_dir

TRAIN_ORIGIN = "orig_train.txt"
COUNT_COLUMNS = ["led_tokens", "px_tokens"]
STRUCTURE_COLUMNS = ["labels", "section_names", "sections"]


def body(df_col: str = "article_text"):
    """Body text: non-null sentences joined by single spaces ('' for a null list)."""
    return join_sentences(df_col)


def train_records(articles: DataFrame, origin: str = TRAIN_ORIGIN) -> DataFrame:
    """Raw records of the training release file, without the origin column."""
    return articles.where(F.col("origin") == origin).drop("origin")


def annotate(records: DataFrame, led: Counter = led_rule, px: Counter = px_rule) -> DataFrame:
    """Stage 1: clean headings and add led_tokens and px_tokens of the body; all other columns are carried along.

    When both counters are subword vocabularies, one Arrow UDF counts both,
    so each body crosses to Python once.
    """
    text = body()
    records = selection.drop_columns(records, *COUNT_COLUMNS)
    columns = [clean_headings("section_names").alias(c) if c == "section_names" else F.col(f"`{c}`") for c in records.columns]
    if isinstance(led, SpecCounter) and isinstance(px, SpecCounter):
        counted = records.select(*columns, count_with_all([led.specs[0], px.specs[0]], text).alias("_counts"))
        return counted.select("*", F.col("_counts.c0").alias("led_tokens"), F.col("_counts.c1").alias("px_tokens")).drop("_counts")
    return records.select(*columns, led(text).cast("int").alias("led_tokens"), px(text).cast("int").alias("px_tokens"))


def annotate_for_counting(records: DataFrame, partitions: int | None, led: Counter, px: Counter) -> DataFrame:
    """annotate, first spreading rows over `partitions` tasks when given.

    Subword counting in Python workers is the costliest step of the job; rows
    are balanced round-robin, so an article repeated many times cannot load
    one task with all its copies.
    """
    if partitions:
        records = records.repartition(partitions)
    return annotate(records, led, px)


def logged_counts(log: DataFrame) -> DataFrame:
    """Latest complete log row per article: both counts non-null, latest time, then greatest run."""
    complete = log.where(F.col("led_tokens").isNotNull() & F.col("px_tokens").isNotNull())
    best = F.max_by(
        F.struct(F.col("led_tokens").cast("int").alias("led"), F.col("px_tokens").cast("int").alias("px")),
        F.struct("annotated_at", "run_id"),
    )
    return complete.groupBy("article_id").agg(best.alias("_logged")).select(
        F.col("article_id").alias("_log_id"), F.col("_logged.led").alias("_led"), F.col("_logged.px").alias("_px")
    )


def resume_annotate(records: DataFrame, log: DataFrame, led: Counter = led_rule, px: Counter = px_rule) -> DataFrame:
    """Stage 1 after a stop: reuse logged counts, count only the rest; adds reused."""
    logged = logged_counts(log)
    joined = records.join(logged, records["article_id"] == logged["_log_id"], "left")
    known = F.col("_log_id").isNotNull()

    def unless_logged(count: str, counter: Counter) -> Counter:
        return lambda text: F.when(known, F.col(count)).otherwise(counter(F.when(known, "").otherwise(text)))

    annotated = annotate(joined, unless_logged("_led", led), unless_logged("_px", px))
    return annotated.withColumn("reused", known).drop("_log_id", "_led", "_px")


def select_top(annotated: DataFrame, budget: int = selection.TOKEN_BUDGET, k: int = selection.TOP_K,
               keywords: dict[str, str] | None = None) -> DataFrame:
    """Rows within budget with a recognised heading, the k longest, counts kept."""
    kept = selection.with_known_section(
        selection.within_budget(annotated, {"led_tokens": budget, "px_tokens": budget}), "section_names", keywords
    )
    return selection.top_k_rows(kept, selection.longest_first(), ["led_tokens", "px_tokens", "article_id"], k,
                                leading_desc="led_tokens")


def select_samples(annotated: DataFrame, budget: int = selection.TOKEN_BUDGET, k: int = selection.TOP_K,
                   keywords: dict[str, str] | None = None) -> DataFrame:
    """Stage 2: within budget, recognised heading, the k longest, cleaned abstracts; counts dropped."""
    top = select_top(annotated, budget, k, keywords)
    return top.drop(*COUNT_COLUMNS).withColumn("abstract_text", clean_abstract("abstract_text"))


def filter_log(annotated: DataFrame, budget: int = selection.TOKEN_BUDGET, keywords: dict[str, str] | None = None) -> DataFrame:
    """Stage 2 log: rows read, within budget, and also with a recognised heading."""
    return selection.funnel_log(selection.selection_funnel(annotated, budget, keywords), selection.funnel_labels(budget))


def split_corpus(selected: DataFrame, seed: int = splitting.SEED, train: float = splitting.TRAIN_FRACTION,
                 val_of_rest: float = splitting.VAL_FRACTION_OF_REST) -> DataFrame:
    """Stage 3: every selected row with the exact split of its article id."""
    return splitting.assign_splits(selected.drop("split"), "article_id", seed, train, val_of_rest)


def published_split():
    """The split's name in the published files: 'val' becomes 'validation'."""
    return F.when(F.col("split") == "val", F.lit("validation")).otherwise(F.col("split"))


def flatten_splits(split_rows: DataFrame) -> DataFrame:
    """Stage 4: drop structure, join body and abstract, publish 'val' as 'validation'."""
    df = selection.drop_columns(split_rows, *STRUCTURE_COLUMNS)
    return df.withColumns({
        "article_text": join_sentences("article_text"),
        "abstract_text": join_sentences("abstract_text"),
        "split": published_split(),
    })


def section_corpus(split_rows: DataFrame) -> DataFrame:
    """Section-level training rows of split articles: each section's type, text and own part of the abstract."""
    rows = align_sections(split_rows, carried=["split"])
    return rows.select(
        "article_id", published_split().alias("split"), "position", F.col("section_type").alias("section_id"),
        F.col("heading").alias("section_name"), join_sentences("section_text").alias("section_text"), join_sentences("summary").alias("summary"),
    )


#: Rule counters of stage 5 by report name.
PROFILE_COUNTERS: dict[str, Counter] = {"LED": led_rule, "Pegasus-X": px_rule, "Pegasus": p_rule}


def profile_counts(rows: DataFrame, summary_col: str, text_col: str, by: Sequence[str],
                   counters: dict[str, Counter] | None = None) -> DataFrame:
    """Per group, counter and field: avg, exact median, sample deviation, min, max.

    List columns are joined and stripped of sentence tags first; string
    columns are used as they are.
    """
    counters = counters or PROFILE_COUNTERS
    types = dict(rows.dtypes)
    flat = {
        "Summary": flatten_tagged(summary_col) if types[summary_col].startswith("array") else F.coalesce(F.col(summary_col), F.lit("")),
        "Text": flatten_tagged(text_col) if types[text_col].startswith("array") else F.coalesce(F.col(text_col), F.lit("")),
    }
    names = list(counters)
    if all(isinstance(c, SpecCounter) for c in counters.values()):
        # One Arrow pass counts both fields under every vocabulary.
        specs = [counters[n].specs[0] for n in names]
        fields = list(flat)
        rows = rows.select(*by, count_with_all(specs, *[flat[f] for f in fields]).alias("_counts"))
        cols = {(n, f): F.col(f"_counts.t{k}_c{j}") for j, n in enumerate(names) for k, f in enumerate(fields)}
    else:
        # A projection of its own: each text is joined once, whatever the number of counters.
        rows = rows.select(*by, *(text.alias(f"_{f}") for f, text in flat.items()))
        cols = {(n, f): counters[n](F.col(f"_{f}")) for n in names for f in flat}
    return stats.length_stats(rows, by, cols, ["tokenizer", "field"])


def trained_type(split_col: str = "split", type_col: str = "section_id",
                 default: Sequence[str] = TRAINED_TYPES, by_split: dict[str, Sequence[str]] | None = None):
    """True for section rows whose type is trained on; the test split leaves out literature."""
    by_split = {"test": TRAINED_TYPES_TEST} if by_split is None else by_split
    rule = None
    for name, allowed in by_split.items():
        cond = F.col(type_col).isin(list(allowed))
        rule = F.when(F.col(split_col) == name, cond) if rule is None else rule.when(F.col(split_col) == name, cond)
    rule = F.col(type_col).isin(list(default)) if rule is None else rule.otherwise(F.col(type_col).isin(list(default)))
    return F.coalesce(rule, F.lit(False))


def keep_section_types(rows: DataFrame, split_col: str = "split", type_col: str = "section_id",
                       default: Sequence[str] = TRAINED_TYPES, by_split: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Keep section rows whose type is trained on; the test split drops literature rows."""
    return rows.where(trained_type(split_col, type_col, default, by_split))


def release_splits(articles: DataFrame) -> DataFrame:
    """Released records with the split of their release file in place of origin."""
    return articles.select(*ARTICLE_COLUMNS, origin_to_split("origin").alias("split"))


def profile_report(rows: DataFrame, summary_col: str, text_col: str, by_section: bool = False,
                   counters: dict[str, Counter] | None = None) -> DataFrame:
    """Stage 5 report lines per split; section mode filters types and adds sections per article."""
    if by_section:
        rows = keep_section_types(rows)
    counts = stats.corpus_counts(rows, "article_id", "split")
    lengths = profile_counts(rows, summary_col, text_col, ["split"], counters)
    sizes = stats.group_size_stats(rows, "article_id", "split") if "section_id" in rows.columns else None
    return stats.report_lines(counts, lengths, sizes)


def run_profile(spark: SparkSession, rows: DataFrame, summary_col: str, text_col: str, out_dir: str,
                by_section: bool = False, counters: dict[str, Counter] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage 5 job: statistics per split, and one text report per split rendered from them.

    The statistics are computed once and written (out_dir/stats); the report
    lines are rendered from the written statistics (out_dir/lines) and
    written as text reports (out_dir/reports/split=<name>). Section mode
    applies the section-type filter first and adds sections-per-article
    lines. Returns (statistics, report lines), both read back.
    """
    splits = rows.select("split").distinct()
    if by_section:
        rows = keep_section_types(rows)
    profile_counts(rows, summary_col, text_col, ["split"], counters).write.mode("overwrite").parquet(f"{out_dir}/stats")
    lengths = spark.read.parquet(f"{out_dir}/stats")
    counts = stats.corpus_counts(rows, "article_id", "split")
    sizes = stats.group_size_stats(rows, "article_id", "split") if "section_id" in rows.columns else None
    stats.report_lines(counts, lengths, sizes, groups=splits).write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    write_reports(lines, f"{out_dir}/reports")
    return lengths, lines


def write_reports(lines: DataFrame, out_dir: str) -> None:
    """One text report per split under out_dir/split=<name>, lines in position order."""
    (lines.repartition("split").sortWithinPartitions("split", "position")
     .select("split", "line").write.mode("overwrite").partitionBy("split").text(out_dir))


# ---- jobs: reads and writes around the stages -------------------------------------------------

def run_annotate(spark: SparkSession, articles: DataFrame, out_dir: str, led: Counter = led_rule,
                 px: Counter = px_rule, partitions: int | None = None) -> DataFrame:
    """Annotate the training records and write them as JSON Lines; returns the written rows."""
    annotated = annotate_for_counting(train_records(articles), partitions, led, px)
    write_jsonl(annotated, out_dir)
    return read_jsonl(spark, out_dir, annotated.schema)


def write_annotation(spark: SparkSession, annotated: DataFrame, out_dir: str, log_dir: str) -> DataFrame:
    """Write an annotated corpus with a reused column, and log the ids counted in this run.

    New log rows are appended under log_dir with a fresh run id and time, so a
    further run that reads them recomputes no logged id.
    """
    write_jsonl(annotated, out_dir)
    written = read_jsonl(spark, out_dir, annotated.schema)
    run_id = f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%d}-{uuid.uuid4().hex[:8]}"
    new_log = written.where(~F.col("reused")).select(
        "article_id", F.col("led_tokens").cast("bigint"), F.col("px_tokens").cast("bigint"),
        F.current_timestamp().alias("annotated_at"), F.lit(run_id).alias("run_id"),
    ).dropDuplicates(["article_id"])
    new_log.write.mode("append").parquet(log_dir)
    return written


def run_resume_annotate(spark: SparkSession, articles: DataFrame, log: DataFrame, out_dir: str, log_dir: str,
                        led: Counter = led_rule, px: Counter = px_rule) -> DataFrame:
    """Resume stage 1: write the annotated corpus and log the ids counted in this run."""
    return write_annotation(spark, resume_annotate(train_records(articles), log, led, px), out_dir, log_dir)


def run_select(spark: SparkSession, annotated: DataFrame, out_dir: str, log_dir: str,
               budget: int = selection.TOKEN_BUDGET, k: int = selection.TOP_K,
               keywords: dict[str, str] | None = None) -> DataFrame:
    """Stage 2 job: write the selected samples and the three-line filter log."""
    samples = select_samples(annotated, budget, k, keywords)
    write_jsonl(samples, out_dir)
    write_filter_log(annotated, log_dir, budget, keywords)
    return read_jsonl(spark, out_dir, samples.schema)


def write_filter_log(annotated: DataFrame, log_dir: str, budget: int = selection.TOKEN_BUDGET,
                     keywords: dict[str, str] | None = None) -> None:
    """Write the three lines of the filter log as one text file."""
    lines = filter_log(annotated, budget, keywords).orderBy("position").select("line")
    lines.coalesce(1).write.mode("overwrite").text(log_dir)


def run_split(spark: SparkSession, selected: DataFrame, out_dir: str, seed: int = splitting.SEED) -> DataFrame:
    """Stage 3 job: write train, val and test as separate JSON Lines outputs in one pass."""
    split_rows = split_corpus(selected, seed)
    write_splits(split_rows, out_dir)
    return read_splits(spark, out_dir, split_rows.schema)


def run_flatten(spark: SparkSession, split_rows: DataFrame, out_dir: str) -> DataFrame:
    """Stage 4 job: write one flat JSON Lines output per split: train, validation, test."""
    flat = flatten_splits(split_rows)
    write_splits(flat, out_dir)
    return read_splits(spark, out_dir, flat.schema)


def run_section_corpus(spark: SparkSession, split_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write the section-level training files: one JSON Lines output per split."""
    rows = section_corpus(split_rows)
    write_splits(rows, out_dir)
    return read_splits(spark, out_dir, rows.schema).select(rows.columns)


def run_selections(annotated: DataFrame, log_dir: str, dictionaries: dict[str, dict[str, str]], default: str = "default",
                   budget: int = selection.TOKEN_BUDGET, k: int = selection.TOP_K) -> DataFrame:
    """Compare what stage 2 selects under several keyword dictionaries; one filter log each under log_dir/dictionary=<name>."""
    counts, kept = selection.select_by_dictionary(annotated, dictionaries, budget, k)
    labels = selection.funnel_labels(budget)
    lines = F.array(*(F.struct(F.lit(i).alias("position"), F.concat(F.lit(label), F.col(c).cast("string")).alias("line"))
                      for i, (label, c) in enumerate(zip(labels, ["n_rows", "n_within_budget", "matching"]))))
    logs = counts.select("dictionary", F.inline(lines)).repartition("dictionary").sortWithinPartitions("dictionary", "position")
    logs.select("dictionary", "line").write.mode("overwrite").partitionBy("dictionary").text(log_dir)
    return selection.compare_selections(counts, kept, default)


def _content(rows: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes; null and empty lists differ as JSON."""
    row = F.xxhash64(F.to_json(F.struct(*rows.columns))).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row)).first())


def run_release(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one JSON Lines output per split in one pass, read them back and compare with the input.

    Raises ValueError when what was read back differs from rows in any way but order.
    """
    write_splits(rows, out_dir)
    written = read_splits(spark, out_dir, rows.schema).select(rows.columns)
    if _content(written) != _content(rows):
        raise ValueError(f"the rows read back from {out_dir} differ from those written")
    return written


def run_prepare(spark: SparkSession, articles: DataFrame, out_dir: str, budget: int = selection.TOKEN_BUDGET,
                k: int = selection.TOP_K, seed: int = splitting.SEED, train: float = splitting.TRAIN_FRACTION,
                val_of_rest: float = splitting.VAL_FRACTION_OF_REST, led: Counter = led_rule,
                px: Counter = px_rule, partitions: int | None = None,
                keywords: dict[str, str] | None = None) -> DataFrame:
    """Stages 1 to 4 as one job: raw articles to flat train, validation and test outputs."""
    return run_prepare_records(spark, train_records(articles), out_dir, budget, k, seed, train, val_of_rest, led, px, partitions, keywords)


def run_prepare_records(spark: SparkSession, records: DataFrame, out_dir: str, budget: int = selection.TOKEN_BUDGET,
                        k: int = selection.TOP_K, seed: int = splitting.SEED, train: float = splitting.TRAIN_FRACTION,
                        val_of_rest: float = splitting.VAL_FRACTION_OF_REST, led: Counter = led_rule,
                        px: Counter = px_rule, partitions: int | None = None,
                        keywords: dict[str, str] | None = None) -> DataFrame:
    """run_prepare for records of any origin; columns that no stage names reach the outputs unchanged.

    Token counts are computed once and materialized in the annotated output,
    which every later step reads; the filter log and the flat splits are
    written beside it.
    """
    # Counted once and kept as Parquet, so later steps read only the columns they need.
    annotated_dir = f"{out_dir}/annotated"
    annotate_for_counting(records, partitions, led, px).write.mode("overwrite").parquet(annotated_dir)
    annotated = spark.read.parquet(annotated_dir)
    write_filter_log(annotated, f"{out_dir}/filter_log", budget, keywords)
    selected = select_samples(annotated, budget, k, keywords)
    return run_flatten(spark, split_corpus(selected, seed, train, val_of_rest), f"{out_dir}/flat")


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    return run_dir(spark, label)
