"""Section-level views of the corpus: one row per heading or per section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from summcorpus.functions.sections import KEYWORDS, CORE_TYPES, section_type
from summcorpus.functions.text import heading_words, normalize_heading


def heading_rows(articles: DataFrame) -> DataFrame:
    """One row per element of section_names: article_id, 1-based position, raw heading, section_type."""
    exploded = articles.select("article_id", F.posexplode("section_names").alias("_pos", "heading"))
    return exploded.select(
        "article_id", (F.col("_pos") + 1).cast("int").alias("position"), "heading", section_type("heading").alias("section_type")
    )


def explode_sections(articles: DataFrame, other: str = "o") -> DataFrame:
    """One row per section with its heading, keyword type ('o' if none) and sentences."""
    exploded = articles.select("article_id", "section_names", "abstract_text", F.posexplode("sections").alias("_pos", "section_text"))
    position = (F.col("_pos") + 1).cast("int")
    heading = F.try_element_at(F.col("section_names"), position)
    return exploded.select(
        "article_id",
        position.alias("position"),
        heading.alias("heading"),
        F.coalesce(section_type(heading), F.lit(other)).alias("section_type"),
        "section_text",
        F.col("abstract_text").alias("summary"),
    )


def heading_type_counts(articles: DataFrame) -> DataFrame:
    """Headings and distinct articles per section type, null type included."""
    rows = heading_rows(articles)
    return rows.groupBy("section_type").agg(
        F.count(F.lit(1)).alias("headings"), F.count_distinct("article_id").alias("articles")
    )


def normalized_headings(articles: DataFrame) -> DataFrame:
    """(article_id, heading, section_type) for every non-null heading, normalized, empty ones dropped."""
    rows = articles.select("article_id", F.explode("section_names").alias("raw")).where(F.col("raw").isNotNull())
    rows = rows.select("article_id", normalize_heading("raw").alias("heading"), section_type("raw").alias("section_type"))
    return rows.where(F.length("heading") > 0)


def unmatched_headings(articles: DataFrame, top: int = 50) -> DataFrame:
    """The most frequent normalized headings no keyword recognises, ranked 1..top."""
    rows = normalized_headings(articles).where(F.col("section_type").isNull())
    counted = rows.groupBy("heading").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("article_id").alias("articles")
    )
    order = [F.col("occurrences").desc(), F.col("heading").asc()]
    top_rows = counted.orderBy(*order).limit(top)
    from pyspark.sql import Window

    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "heading", "occurrences", "articles"
    )


def keyword_hits(articles: DataFrame, keywords: dict[str, str] | None = None) -> DataFrame:
    """Per dictionary keyword: distinct articles and headings whose cleaned words contain it; zeros kept."""
    kw = KEYWORDS if keywords is None else keywords
    spark = articles.sparkSession
    dictionary = spark.createDataFrame(list(kw.items()), "keyword string, section_type string")
    words = articles.select("article_id", F.explode("section_names").alias("h")).where(F.col("h").isNotNull())
    words = words.select("article_id", F.explode(F.array_distinct(heading_words("h"))).alias("keyword"))
    words = words.where(F.col("keyword").isin(list(kw)))
    hits = words.groupBy("keyword").agg(
        F.count_distinct("article_id").alias("articles"), F.count(F.lit(1)).alias("headings")
    )
    out = F.broadcast(dictionary).join(hits, "keyword", "left")
    return out.select(
        "keyword", "section_type",
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce("headings", F.lit(0)).cast("bigint").alias("headings"),
    )


def type_coverage(section_rows: DataFrame, core=CORE_TYPES) -> DataFrame:
    """Per article: lowest split, sorted distinct types, whether all core types are present, row count."""
    agg = section_rows.groupBy("article_id").agg(
        F.min("split").alias("split"),
        F.array_sort(F.collect_set("section_id")).alias("types"),
        F.count(F.lit(1)).alias("sections"),
    )
    has_core = F.forall(F.array(*[F.lit(t) for t in core]), lambda t: F.array_contains(F.col("types"), t))
    return agg.select("article_id", "split", "types", has_core.alias("has_core"), "sections")


def type_mix(section_rows: DataFrame) -> DataFrame:
    """Per split and section type: rows, share of the split's rows, distinct articles."""
    from pyspark.sql import Window

    counted = section_rows.groupBy("split", "section_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("article_id").alias("articles")
    )
    total = F.sum("rows").over(Window.partitionBy("split"))
    return counted.select("split", "section_id", "rows", (F.col("rows") / total).alias("share"), "articles")
