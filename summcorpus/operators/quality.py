"""Audits of corpus records: structure, duplicates, abstracts, placeholders, leaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.functions.text import (
    XCITE, XMATH, clean_sentence, count_matches, count_where, is_blank, join_sentences, word_count,
)
from summcorpus.functions.tokens import led_rule
from summcorpus.operators.stats import exact_median
from summcorpus.sources.jsonl import origin_to_split

RECORD_COLUMNS = ["origin", "article_text", "abstract_text", "labels", "section_names", "sections"]


def _has_non_empty(arr) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNotNull() & (x != "")), F.lit(False))


def _holds_null(arr) -> Column:
    return F.coalesce(F.exists(arr, lambda x: x.isNull()), F.lit(False))


def problems(articles: DataFrame) -> Column:
    """Sorted codes of the structural rules a record breaks."""
    names, sections = F.col("section_names"), F.col("sections")
    section_null = F.coalesce(
        F.exists(sections, lambda s: s.isNull() | F.coalesce(F.exists(s, lambda x: x.isNull()), F.lit(False))),
        F.lit(False),
    )
    checks = [
        ("blank_heading", F.coalesce(F.exists(names, lambda h: h.isNotNull() & is_blank(h)), F.lit(False))),
        ("count_mismatch", names.isNotNull() & sections.isNotNull() & (F.array_size(names) != F.array_size(sections))),
        ("empty_body", ~_has_non_empty(F.col("article_text"))),
        ("no_abstract", ~_has_non_empty(F.col("abstract_text"))),
        ("no_headings", names.isNull()),
        ("no_sections", sections.isNull()),
        ("null_element", _holds_null(F.col("article_text")) | _holds_null(F.col("abstract_text"))
         | _holds_null(names) | section_null),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def validate_articles(articles: DataFrame) -> DataFrame:
    """Every record with its sorted problem codes and whether it has none."""
    return articles.select("article_id", "origin", problems(articles).alias("problems")).withColumn(
        "valid", F.array_size("problems") == 0
    )


def section_alignment(articles: DataFrame) -> DataFrame:
    """Records whose heading and section lists are missing or of different lengths."""
    names, sections = F.col("section_names"), F.col("sections")
    bad = names.isNull() | sections.isNull() | (F.array_size(names) != F.array_size(sections))
    total = F.aggregate(sections, F.lit(0), lambda acc, s: acc + F.coalesce(F.array_size(s), F.lit(0)))
    return articles.where(bad).select(
        "article_id",
        F.when(names.isNotNull(), F.array_size(names)).cast("int").alias("n_names"),
        F.when(sections.isNotNull(), F.array_size(sections)).cast("int").alias("n_sections"),
        F.when(sections.isNotNull(), total).cast("int").alias("body_sentences"),
        F.when(F.col("article_text").isNotNull(), F.array_size("article_text")).cast("int").alias("article_sentences"),
    )


def abstract_sentence_stats(articles: DataFrame) -> DataFrame:
    """Per record: abstract sentences, untagged ones, ones emptied by cleaning, null elements."""
    abstract = F.col("abstract_text")
    return articles.select(
        "article_id",
        count_where(abstract, lambda s: s.isNotNull()).alias("sentences"),
        count_where(abstract, lambda s: s.isNotNull() & ~s.contains("<S>") & ~s.contains("</S>")).alias("untagged"),
        count_where(abstract, lambda s: s.isNotNull() & is_blank(clean_sentence(s))).alias("empty_after_cleaning"),
        count_where(abstract, lambda s: s.isNull()).alias("null_elements"),
    )


def empty_abstracts(articles: DataFrame) -> DataFrame:
    """Records whose abstract gives no usable summary, with the reason."""
    abstract = F.col("abstract_text")
    usable = F.exists(abstract, lambda s: s.isNotNull() & ~is_blank(clean_sentence(s)))
    reason = (
        F.when(abstract.isNull(), "null")
        .when(F.array_size(abstract) == 0, "empty_list")
        .when(~F.coalesce(usable, F.lit(False)), "all_blank")
    )
    return articles.select("article_id", "origin", reason.alias("reason")).where(F.col("reason").isNotNull())


def placeholder_density(articles: DataFrame) -> DataFrame:
    """Math and citation placeholders in each body and abstract, and body words."""
    body, abstract = join_sentences("article_text"), join_sentences("abstract_text")
    return articles.select(
        "article_id",
        count_matches(body, XMATH).alias("body_xmath"),
        count_matches(body, XCITE).alias("body_xcite"),
        count_matches(abstract, XMATH).alias("abstract_xmath"),
        count_matches(abstract, XCITE).alias("abstract_xcite"),
        word_count(body).alias("body_words"),
    )


def duplicate_ids(articles: DataFrame) -> DataFrame:
    """Ids with two or more rows: rows, distinct rows over all columns, origins, identical.

    Rows are counted per id first (map-side combined); only ids that repeat
    go on to the exact distinct-row count.
    """
    counts = articles.groupBy("article_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    repeated = articles.join(counts.select(F.col("article_id").alias("_rid")), F.col("article_id") == F.col("_rid"), "left_semi")
    whole_row = F.struct(*[F.col(c) for c in RECORD_COLUMNS])
    stats = repeated.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.array_sort(F.collect_set("origin")).alias("origins"),
    )
    return stats.select("article_id", "rows", "distinct_rows", "origins", (F.col("distinct_rows") == 1).alias("identical"))


def conflicting_duplicates(articles: DataFrame) -> DataFrame:
    """Ids whose rows disagree, with the sorted names of the columns that differ.

    Only ids that repeat (found by a narrow count) reach the comparison. A
    column differs when its least and greatest values differ, or when it is
    null in some rows and not in others: one map-side combined aggregate.
    """
    counts = articles.groupBy("article_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2)
    repeated = articles.join(counts.select(F.col("article_id").alias("_rid")), F.col("article_id") == F.col("_rid"), "left_semi")
    aggs = []
    for c in RECORD_COLUMNS:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_nn_{c}")]
    per_id = repeated.groupBy("article_id").agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    differs = [
        F.when(
            ~F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}"))
            | ((F.col(f"_nn_{c}") > 0) & (F.col(f"_nn_{c}") < F.col("_rows"))),
            F.lit(c),
        )
        for c in sorted(RECORD_COLUMNS)
    ]
    out = per_id.select("article_id", F.array_compact(F.array(*differs)).alias("differing"))
    return out.where(F.array_size("differing") > 0)


def origin_overlap(articles: DataFrame) -> DataFrame:
    """Ids present in two or more release files, with the files and row count."""
    agg = articles.groupBy("article_id").agg(
        F.array_sort(F.collect_set("origin")).alias("origins"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.array_size("origins") >= 2)


def split_overlap(articles: DataFrame, section_rows: DataFrame) -> DataFrame:
    """Ids whose release split and section-table split disagree, or that sit in several of either."""
    release = articles.groupBy("article_id").agg(F.array_sort(F.collect_set(origin_to_split("origin"))).alias("release_splits"))
    sections = section_rows.groupBy("article_id").agg(F.array_sort(F.collect_set("split")).alias("section_splits"))
    both = release.join(sections, "article_id", "full_outer").select(
        "article_id",
        F.coalesce("release_splits", F.array().cast("array<string>")).alias("release_splits"),
        F.coalesce("section_splits", F.array().cast("array<string>")).alias("section_splits"),
    )
    r, s = F.array_size("release_splits"), F.array_size("section_splits")
    listed = (r >= 2) | (s >= 2) | ((r == 1) & (s == 1) & (F.col("release_splits") != F.col("section_splits")))
    return both.where(listed)


def compression_ratios(articles: DataFrame) -> DataFrame:
    """Per release file: rows, mean, exact median and max of abstract/body token ratios."""
    abstract = join_sentences(F.transform("abstract_text", clean_sentence))
    ratio = led_rule(abstract) / led_rule(join_sentences("article_text"))
    rows = articles.select("origin", ratio.alias("ratio"))
    summary = rows.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("ratio").alias("avg_ratio"), F.max("ratio").alias("max_ratio")
    )
    # Ratios are distinct per row, so the median uses bounded-memory selection.
    medians = exact_median(rows, ["origin"], "ratio").withColumnRenamed("median", "median_ratio")
    return summary.join(medians, "origin", "left").select("origin", "rows", "avg_ratio", "median_ratio", "max_ratio")


def annotation_gaps(articles: DataFrame, log: DataFrame, origin: str = "orig_train.txt") -> DataFrame:
    """Training ids without a complete log row: 'failed' if logged with a null count, else 'never'."""
    ids = articles.where(F.col("origin") == origin).select("article_id").distinct()
    per_id = log.groupBy(F.col("article_id").alias("_lid")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("led_tokens").isNotNull() & F.col("px_tokens").isNotNull()).alias("_complete"),
    )
    joined = ids.join(per_id, ids["article_id"] == per_id["_lid"], "left")
    gaps = joined.where(F.coalesce(F.col("_complete"), F.lit(0)) == 0)
    return gaps.select(
        "article_id",
        F.when(F.col("_lid").isNotNull(), "failed").otherwise("never").alias("reason"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"),
    )


def annotation_drift(log: DataFrame) -> DataFrame:
    """Ids counted completely by two or more runs, with count ranges and relative led spread."""
    complete = log.where(F.col("led_tokens").isNotNull() & F.col("px_tokens").isNotNull())
    agg = complete.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("led_tokens").cast("bigint").alias("led_min"),
        F.max("led_tokens").cast("bigint").alias("led_max"),
        F.min("px_tokens").cast("bigint").alias("px_min"),
        F.max("px_tokens").cast("bigint").alias("px_max"),
    )
    spread = F.try_divide((F.col("led_max") - F.col("led_min")).cast("double"), F.col("led_min").cast("double"))
    return agg.where(F.col("runs") >= 2).withColumn("led_spread", spread)
