"""Text rules for headings, abstracts and sentence lists, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The whitespace that Python's str.split() splits on: tab to carriage return,
#: U+001C to U+0020, U+0085 and the Unicode space separators.
WS_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
WS_RUN = WS_CLASS + "+"
NON_WS_RUN = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"

#: The sixteen punctuation marks that heading cleaning turns into spaces:
#: full stop, comma, semicolon, colon, exclamation mark, question mark,
#: asterisk, ampersand, round, square and curly brackets, vertical bar and
#: double quote.
HEADING_MARKS = '.,;:!?*&()[]{}|"'

#: Deletions applied to every abstract sentence, in this order, each to every
#: occurrence before the next starts: sentence tags and citation and math
#: placeholders, first with the space beside them, then bare.
ABSTRACT_DELETIONS = [
    "<S> ",
    " </S>",
    " @xcite",
    r" @xmath\p{Nd}+",
    "<S>",
    "</S>",
    "@xcite",
    r"@xmath\p{Nd}+",
]

SENTENCE_TAG = "</?S>"
XMATH = r"@xmath\p{Nd}+"
XCITE = "@xcite"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_heading(heading) -> Column:
    """Turn each of the sixteen heading marks into one space; nothing else changes."""
    return F.translate(_col(heading), HEADING_MARKS, " " * len(HEADING_MARKS))


def clean_headings(headings) -> Column:
    """clean_heading over a heading list; null lists and elements stay null."""
    return F.transform(_col(headings), clean_heading)


def strip_ws(text) -> Column:
    """Remove leading and trailing whitespace of the WS_CLASS kind."""
    return F.regexp_replace(_col(text), f"^{WS_RUN}|{WS_RUN}$", "")


def is_blank(text) -> Column:
    """True for an empty or whitespace-only string, null for null."""
    return F.regexp_like(_col(text), F.lit(f"^{WS_CLASS}*$"))


def normalize_heading(heading) -> Column:
    """Cleaned, lower-cased heading with whitespace runs made one space and trimmed."""
    collapsed = F.regexp_replace(F.lower(clean_heading(heading)), WS_RUN, " ")
    return strip_ws(collapsed)


def heading_words(heading) -> Column:
    """Words of a cleaned, lower-cased heading, split on whitespace runs."""
    return F.split(F.lower(clean_heading(heading)), WS_RUN)


def clean_sentence(sentence) -> Column:
    """Apply the eight abstract deletions to one sentence."""
    out = _col(sentence)
    for pattern in ABSTRACT_DELETIONS:
        out = F.regexp_replace(out, pattern, "")
    return out


def clean_abstract(sentences) -> Column:
    """clean_sentence over an abstract; emptied sentences and nulls stay."""
    return F.transform(_col(sentences), clean_sentence)


def join_sentences(sentences) -> Column:
    """Non-null elements joined by single spaces; '' for a null list."""
    return F.concat_ws(" ", _col(sentences))


def flatten_tagged(sentences) -> Column:
    """Join a sentence list, then drop the sentence tags but keep the spaces beside them."""
    return F.regexp_replace(join_sentences(sentences), SENTENCE_TAG, "")


def count_matches(text, pattern: str) -> Column:
    """Number of non-overlapping matches of a Java regex; 0 for null text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(pattern)), F.lit(0)).cast("int")


def word_count(text) -> Column:
    """Whitespace-separated words of a text."""
    return count_matches(text, NON_WS_RUN)


def count_where(array, predicate) -> Column:
    """Number of elements of an array that satisfy a predicate; 0 for a null list."""
    return F.coalesce(F.array_size(F.filter(_col(array), predicate)), F.lit(0)).cast("int")
