"""Words of a text as a Spark column: small letters, digits and non-ASCII characters in runs."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """text with A to Z, and no other capitals, in lower case and null as empty.

    One pass per letter is many times faster than translate, which looks every character up.
    """
    text = F.coalesce(text, F.lit(""))
    one_by_one = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(c.lower())), string.ascii_uppercase, text)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(one_by_one)


def word_list(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS, -1), "")


def word_keys(text: Column) -> Column:
    """Words in capitals, which equal words share; a few different ones, such as "é" and "É", do as well.

    Many times cheaper than word_list for texts with non-ASCII characters, and with the same places.
    """
    return F.array_remove(F.split(F.upper(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1), "")


def count_words(text: Column) -> Column:
    """The number of words; splitting is several times faster than regexp_count."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS, -1), "")).cast("long")
