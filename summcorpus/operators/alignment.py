"""Pair abstract sentences with the body section they summarize best.

Section-wise summarizers train on (section, summary) pairs. Each cleaned
abstract sentence goes to the section of the same record that shares the most
distinct words with it (letter/digit runs, lower-cased), the earliest section
winning ties. All that a sentence is held against stands in its own row, so
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from summcorpus.functions.sections import section_type
from summcorpus.functions.text import clean_abstract, is_blank, join_sentences

WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """All words of a text, repeats included; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0), F.array().cast("array<string>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value worked out once however often use names it or loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def align_sections(articles: DataFrame, other: str = "o", carried: Sequence[str] = ()) -> DataFrame:
    """One row per section of every record, with the abstract sentences assigned to it.

    Columns: article_id, position, heading, section_type, section_text,
    summary (assigned sentences in abstract order, possibly empty). A sentence
    that shares no word with any section stays unassigned; repeated records
    are aligned as often as they occur. Columns named in carried follow article_id.
    """
    sentences = F.filter(clean_abstract("abstract_text"), lambda s: s.isNotNull() & ~is_blank(s))

    def best(words: Column, bodies: Column) -> Column:
        scores = F.transform(bodies, lambda b, i: F.struct(F.size(F.array_intersect(b, words)), -i)).cast("array<struct<shared:int,early:int>>")
        return _once(F.array_max(scores), lambda top: F.when(top["shared"] > 0, -top["early"]))

    def assign(abstract: Column) -> Column:
        # Only words of the abstract can be shared: each section keeps just those, before any sentence is held against it.
        bodies = _once(_words(join_sentences(abstract)), lambda asked: F.transform("sections", lambda s: F.array_intersect(_words(join_sentences(s)), asked)))
        pair = lambda s, found: F.struct(s, _once(_words(s), lambda words: best(words, found))).cast("struct<sentence:string,section:int>")
        return _once(bodies, lambda found: F.transform(abstract, lambda s: pair(s, found)))

    assigned = _once(sentences, assign)
    out = articles.select("article_id", *carried, "section_names", assigned.alias("_assigned"), F.posexplode("sections").alias("_at", "section_text"))
    position = (F.col("_at") + 1).cast("int")
    heading = F.try_element_at(F.col("section_names"), position)
    own = F.transform(F.filter("_assigned", lambda a: a["section"] == F.col("_at")), lambda a: a["sentence"])
    return out.select(
        "article_id",
        *carried,
        position.alias("position"),
        heading.alias("heading"),
        F.coalesce(section_type(heading), F.lit(other)).alias("section_type"),
        "section_text",
        F.coalesce(own, F.array().cast("array<string>")).alias("summary"),
    )
