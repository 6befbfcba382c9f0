"""Section types from heading keywords.

A heading is cleaned, lower-cased and split on whitespace; each word is looked
up whole in the keyword dictionary and the type of the last word that hits is
the heading's type. The dictionary follows the section scheme used for
section-wise summarization (introduction, methods, results, conclusion);
literature ('l') and limitation ('d') words are deliberately left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from summcorpus.functions.text import _col, heading_words

#: Active keyword dictionary: word -> section type
#: (i intro, m method, r result, c conclusion).
KEYWORDS = {
    "introduction": "i",
    "case": "i",
    "purpose": "i",
    "objective": "i",
    "objectives": "i",
    "aim": "i",
    "summary": "i",
    "background": "i",
    "background/aims": "i",
    "methods": "m",
    "method": "m",
    "techniques": "m",
    "methodology": "m",
    "results": "r",
    "result": "r",
    "experiment": "r",
    "experiments": "r",
    "experimental": "r",
    "discussion": "c",
    "conclusion": "c",
    "conclusions": "c",
    "concluding": "c",
}

#: Words of the same section scheme that selection leaves out on purpose:
#: literature ('l') and limitation ('d') headings. Only models use them, as hints.
DISABLED_KEYWORDS = {
    "findings": "l",
    "literature": "l",
    "studies": "l",
    "related": "l",
    "limitations": "d",
}

#: Keyword dictionaries for one section type each, beside the default of all active keywords.
TYPE_DICTIONARIES = {"default": KEYWORDS} | {
    t: {w: c for w, c in (KEYWORDS | DISABLED_KEYWORDS).items() if c == t} for t in ["i", "m", "r", "c", "l", "d"]
}

#: Types the section-wise summarizer trains on; the test split leaves out 'l'.
TRAINED_TYPES = ["i", "m", "r", "l", "c"]
TRAINED_TYPES_TEST = ["i", "m", "r", "c"]
CORE_TYPES = ["i", "m", "r", "c"]


def keyword_map(keywords: dict[str, str] | None = None) -> Column:
    kw = KEYWORDS if keywords is None else keywords
    return F.create_map(*[F.lit(x) for pair in kw.items() for x in pair])


def section_type(heading, keywords: dict[str, str] | None = None) -> Column:
    """Type of the last word of the heading found in the dictionary; null if none."""
    lookup = keyword_map(keywords)
    hits = F.filter(
        F.transform(heading_words(heading), lambda w: F.try_element_at(lookup, w)),
        lambda t: t.isNotNull(),
    )
    return F.try_element_at(hits, F.lit(-1))


def heading_matches(heading, keywords: dict[str, str] | None = None) -> Column:
    """True if some word of the cleaned, lower-cased heading is a keyword."""
    kw = KEYWORDS if keywords is None else keywords
    words = F.array(*[F.lit(w) for w in kw])
    return F.coalesce(F.exists(heading_words(heading), lambda w: F.array_contains(words, w)), F.lit(False))


def has_known_section(headings, keywords: dict[str, str] | None = None) -> Column:
    """True if any heading of the list matches; null and empty lists never match."""
    return F.coalesce(
        F.exists(_col(headings), lambda h: heading_matches(h, keywords)), F.lit(False)
    )


def matching_dictionaries(headings, dictionaries: list[dict[str, str]]) -> Column:
    """For each dictionary, whether any heading of the list matches it; the headings are split into words once."""
    words = F.flatten(F.transform(F.filter(_col(headings), lambda h: h.isNotNull()), heading_words))
    known = F.coalesce(F.array_distinct(words), F.array().cast("array<string>"))
    return F.transform(F.array(*(F.array(*map(F.lit, d)) for d in dictionaries)), lambda keys: F.arrays_overlap(known, keys))
