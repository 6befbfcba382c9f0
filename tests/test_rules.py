"""Golden cases for the text, section and counting rules, on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from summcorpus.functions.sections import has_known_section, section_type
from summcorpus.functions.text import clean_abstract, clean_heading, clean_sentence, flatten_tagged, join_sentences


def one(spark, value, ddl, expr):
    df = spark.createDataFrame([(value,)], f"x {ddl}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("heading, want", [
    ("1. Introduction:", "1  Introduction "),
    ("Results&Discussion", "Results Discussion"),
    ("a\\b/c-d's", "a\\b/c-d's"),
    ('x.,;:!?*&()[]{}|"y', "x" + " " * 16 + "y"),
    (None, None),
])
def test_clean_heading(spark, heading, want):
    assert one(spark, heading, "string", clean_heading) == want


@pytest.mark.parametrize("heading, want", [
    ("summary and conclusions", "c"),
    ("2 METHODS", "m"),
    ("aims", None),
    ("introduction:", "i"),
    ("methods/results", None),
    ("related work", None),
    ("limitations", None),
    ("background/aims", "i"),
    ("　Results ", "r"),
    ("", None),
    (None, None),
])
def test_section_type(spark, heading, want):
    assert one(spark, heading, "string", section_type) == want


@pytest.mark.parametrize("headings, want", [
    (["methods", "notation"], True),
    (["related studies", "limitations"], False),
    (["introduction:"], True),
    ([], False),
    (None, False),
    ([None, "Conclusions"], True),
])
def test_has_known_section(spark, headings, want):
    assert one(spark, headings, "array<string>", has_known_section) is want


@pytest.mark.parametrize("sentence, want", [
    ("<S> we study @xmath12 stars @xcite . </S>", "we study stars ."),
    ("<S>tight</S>", "tight"),
    ("<S> @xcite first </S>", " first"),
    ("a <S> @xcite b", "a b"),
    ("@xmath1 @xcite2", ""),
    ("x@xmath3y @xmath z", "xy @xmath z"),
    ("q @xmath٣", "q"),
    ("<s> low </s>", "<s> low </s>"),
])
def test_clean_sentence(spark, sentence, want):
    assert one(spark, sentence, "string", clean_sentence) == want


def test_clean_abstract_keeps_nulls_and_empties(spark):
    assert one(spark, ["<S> a </S>", None, "<S></S>"], "array<string>", clean_abstract) == ["a", None, ""]
    assert one(spark, None, "array<string>", clean_abstract) is None


@pytest.mark.parametrize("sentences, want", [
    (["a", None, "b"], "a b"),
    (["a", "", "b"], "a  b"),
    (None, ""),
    ([None], ""),
])
def test_join_sentences(spark, sentences, want):
    assert one(spark, sentences, "array<string>", join_sentences) == want


def test_flatten_tagged_keeps_spaces_and_placeholders(spark):
    assert one(spark, ["<S> a </S>", "<S> b @xcite </S>"], "array<string>", flatten_tagged) == " a   b @xcite "
