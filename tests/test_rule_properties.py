"""Text rules against plain-Python versions on random Unicode text."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from summcorpus.functions.sections import KEYWORDS, section_type
from summcorpus.functions.text import  flatten_tagged, join_sentences

PIECES = ["a", "Z", "é", "İ", "٣", "7", " ", " ", "　", " ", "\t", "\n", "\x1c", "\x85", ".", ":", "&", "(", '"',
          "\\", "/", "-", "'", "😀", "<S>", "</S>", " @xcite", "@xmath12", "@xmath", "introduction", "Methods", "RESULTS"]
text = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)
sentences = st.one_of(st.none(), st.lists(st.one_of(st.none(), text), max_size=5))

WS = r"[\t-\r\x1c-\x20\x85\p{Z}]"
MARKS = '.,;:!?*&()[]{}|"'


def py_clean_heading(h):
    return None if h is None else "".join(" " if c in MARKS else c for c in h)


def py_clean_sentence(s):
    for p in ["<S> ", " </S>", " @xcite", r" @xmath\d+", "<S>", "</S>", "@xcite", r"@xmath\d+"]:
        s = regex.sub(p, "", s)
    return s


def py_section_type(h):
    if h is None:
        return None
    hits = [KEYWORDS[w] for w in regex.split(WS + "+", py_clean_heading(h).lower()) if w in KEYWORDS]
    return hits[-1] if hits else None


def evaluate(spark, values, ddl, exprs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {ddl}")
    rows = df.select("i", *[e(F.col("x")).alias(f"y{j}") for j, e in enumerate(exprs)]).collect()
    return {r["i"]: [r[f"y{j}"] for j in range(len(exprs))] for r in rows}


@settings(max_examples=10, deadline=None)
@given(st.lists(sentences, min_size=1, max_size=20))
def test_joining_matches_python(spark, values):
    got = evaluate(spark, values, "array<string>", [join_sentences, flatten_tagged])
    for i, v in enumerate(values):
        joined = " ".join(s for s in (v or []) if s is not None)
        assert got[i] == [joined, regex.sub("</?S>", "", joined)]
