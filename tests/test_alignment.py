"""Sentence-to-section alignment against a brute-force pairing on rows the tests build."""

import re

from summcorpus.operators.alignment import align_sections

SCHEMA = ("article_id string, origin string, article_text array<string>, abstract_text array<string>, labels string, "
          "section_names array<string>, sections array<array<string>>")

# Made-up records; 'b' is repeated and its second section shares every word with the first.
ROWS = [
    ("a", "orig_train.txt", [], ["<S> we model stars @xcite . </S>", "<S> the results agree . </S>", "<S> @xmath1 </S>"],
     None, ["Introduction", "Results"], [["we build a model of stars ."], ["the results agree with data ."]]),
    ("b", "orig_train.txt", [], ["<S> spin waves decay . </S>"], None, ["Methods", "Appendix", None],
     [["spin waves"], ["spin waves"], ["decay"]]),
    ("b", "orig_train.txt", [], ["<S> spin waves decay . </S>"], None, ["Methods", "Appendix", None],
     [["spin waves"], ["spin waves"], ["decay"]]),
    ("c", "orig_val.txt", [], ["<S> one section only . </S>"], None, ["Body"], [["only one section here ."]]),
    ("d", "orig_val.txt", [], ["<S> shared words . </S>"], None, ["A", "B"], [["words shared"], ["shared words too"]]),
]


def brute_force(rows):
    words = lambda t: set(re.findall(r"[^\W_]+", t.lower()))
    out = {}
    for aid, _, _, abstract, _, names, sections in rows:
        for si, s in enumerate(abstract):
            for pattern in ["<S> ", " </S>", " @xcite", r" @xmath\d+", "<S>", "</S>", "@xcite", r"@xmath\d+"]:
                s = re.sub(pattern, "", s)
            if not s.strip():
                continue
            scores = [len(words(s) & words(" ".join(sec))) for sec in sections]
            best = max(range(len(sections)), key=lambda i: (scores[i], -i))
            if scores[best] > 0:
                out.setdefault((aid, best + 1), []).append(s)
    return out


def test_alignment_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["article_id"], r["position"]): r["summary"] for r in align_sections(df).collect()}
    want = brute_force([r for i, r in enumerate(ROWS) if i != 2])
    assert {k: v for k, v in got.items() if v} == want
    assert len(got) == 8


def test_repeated_words_count_once(spark):
    # Made-up record: the first section repeats one word of the sentence, the second has two of them.
    row = ("a", "orig_val.txt", [], ["<S> spin waves spin . </S>", None], None, ["A", "B", "C"], [["spin spin", "spin spin"], ["waves spin"], None])
    got = align_sections(spark.createDataFrame([row], SCHEMA)).collect()
    assert {r.position: r.summary for r in got} == {1: [], 2: ["spin waves spin ."], 3: []}
