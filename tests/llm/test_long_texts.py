"""Texts that patterns and joins could choke on, each made up for the test."""

import time

import pytest

from summcorpus.llm.decontamination import contamination
from summcorpus.llm.surrogates import replace_personal_data


@pytest.mark.parametrize("text, kept", [
    ("write to a@" + "b." * 5000 + "com now", None),
    ("Mr Smith" + " Smith" * 20_000, None),
    ("x" * 200_000 + " 1", True),
    ("a." * 50_000 + "@ 1", True),
])
def test_personal_data_of_long_texts(spark, text, kept):
    start = time.monotonic()
    got = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    assert time.monotonic() - start < 60
    assert (got.text == text) if kept else "Smith" not in got.text


def test_a_word_that_fills_a_text_and_is_a_benchmark_item(spark):
    docs = spark.createDataFrame([(1, "yes " * 40_000), (2, "no"), (3, "b c d e f g h i j k l m")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), ("b", "yes " * 12), ("c", "a b c d e f g h i j k")], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination(docs, items).collect()}
    assert got == {1: (40_000, 40_000, 2), 2: (1, 0, 0), 3: (12, 10, 1)}


@pytest.mark.parametrize("text", ["Mr John Fitzgerald Kennedy spoke.", "Mrs Anna-Maria Berg-Larsen came.", "Mr O'Brien left.", "Dr. J. Smith called."])
def test_no_part_of_a_titled_name_stays(spark, text):
    got = replace_personal_data(spark.createDataFrame([(text + " The Monday Report is out.",)], "text string"), "key").first().text
    assert got.endswith(" The Monday Report is out.") and got.split()[0] == text.split()[0]
    assert not any(part in got for part in ["John", "Fitz", "Kennedy", "Anna", "Maria", "Berg", "Larsen", "Brien", "Smith"])
