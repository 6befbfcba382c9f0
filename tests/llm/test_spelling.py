"""Spelling variants against trying every one-letter change; the words are made up for the test."""

import random
from collections import Counter

import pytest

from summcorpus.llm.spelling import one_letter_apart, spelling_variants, word_counts


def apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def made_up_words(n):
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randrange(7, 10))) for _ in range(n)}
    return sorted(words | {"a" * 7, "a" * 8, "a" * 9, "z" * 5000, "z" * 5001, "ÿ" * 7})


def test_bitsets_equal_comparing_all_pairs():
    words = made_up_words(150)
    got = sorted(zip(*(x.tolist() for x in one_letter_apart(words))))
    assert got == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if apart(a, b)]


@pytest.mark.parametrize("size", [1024, 16])
def test_forms_roots_and_counts(spark, size):
    rng = random.Random(9)
    n = {w: rng.choice([2, 3, 20, 25, 300, 4000]) for w in made_up_words(250)}
    form = {}
    for w in n:
        near = sorted((v for v in n if apart(v, w)), key=lambda v: (-n[v], v))
        form[w] = (near[0] if near and n[near[0]] >= 10 * n[w] else None, len(near))

    def root(w):
        return root(form[w][0]) if form[w][0] else w

    want = {(w, f, root(w), n[w], near, n[f] if f else None) for w, (f, near) in form.items()}
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    got = [tuple(r) for r in spelling_variants(words, size=size).collect()]
    assert len(got) == len(want) and set(got) == want
    assert spelling_variants(words.limit(0)).collect() == []


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straßen STRASSEN strassen straßen", "Élégante élégante ÉLÉGANTE", "don't overdone-overdone1overdone", "lettersİletters", "x" * 100_000 + " " + "x" * 100_000]
    docs = spark.createDataFrame([(t, 5, "x") for t in texts], "text string, n int, word string")
    got = {r.word: r.n for r in word_counts(docs).collect()}
    assert got == {"straßen": 2, "strassen": 2, "overdone": 3, "letters": 2, "x" * 100_000: 2} | {w: c for w, c in Counter(["Élégante", "élégante", "ÉlÉgante"]).items() if c > 1}
