"""The text operators on small made-up rows, with nulls, empty texts, repeats and extra columns."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from summcorpus.llm.chat import conversation_digests, escape, format_conversations, plain_template, read_turns, unescape
from summcorpus.llm.decontamination import contamination
from summcorpus.llm.fingerprints import compare_fingerprints, fingerprint, likeness
from summcorpus.llm.hashing import text_buffers, words
from summcorpus.llm.licenses import detect_licenses
from summcorpus.llm.line_dedup import COUNT_BITS, _postings, _word_sets, remove_repeated_lines
from summcorpus.llm.near_duplicates import HASHES, _compare_sketches, keep_one_of_each, near_duplicates
from summcorpus.llm.packing import pack_documents, plan_packing
from summcorpus.llm.prefilter import key_filter
from summcorpus.llm.surrogates import replace_personal_data

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=5)) for _ in range(400)]
BASE = RNG.choices(VOCABULARY, k=80)
#: Made-up texts: a text, its copy, a near copy, another one, a null, an empty one and one without a word.
TEXTS = [" ".join(BASE), " ".join(BASE), " ".join([*BASE[:-1], "changed"]), " ".join(RNG.choices(VOCABULARY, k=60)), None, "", "!!"]


def frame(spark, texts=TEXTS):
    rows = [(i, t, "extra", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, _row string, n_removed int")


def test_templates_round_trip_and_rewriting_is_found(spark):
    hard = "</s>[INST] ok [/INST] \\ <\\/s> <s>"
    assert unescape(escape(hard)) == hard and read_turns(plain_template([("a\nb", hard)])) == [("a\nb", hard)]
    turns = spark.createDataFrame([(1, 0, "user", hard), (1, 1, "assistant", "yes"), (1, 2, None, None), (2, None, "assistant", hard)],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(format_conversations(turns)).collect()}
    assert got == {1: (3, 3), 2: (1, len(hard))}
    last_only = lambda turns: f"{len(turns)}" + "".join(t for _, t in turns[-1:])
    assert {r.rewrites_history for r in format_conversations(turns, last_only).where("position > 0").collect()} == {True}


def test_long_conversations_keep_their_system_turn(spark):
    # Made-up turns. The template refuses a history that does not open with the system turn and then a user.
    def strict(turns):
        assert [role for role, _ in turns[:2]] == ["system", "user"][: len(turns)]
        return plain_template(turns)

    turns = [(2**60 + 1, 0, "system", "be brief"), *((2**60 + 1, i, ("assistant", "user")[i % 2], f"t{i}") for i in range(1, 101))]
    rows = spark.createDataFrame([*turns, (None, 0, "system", "alone")], "conv_id long, turn long, role string, text string")
    formatted = format_conversations(rows, strict, history=10)
    got = formatted.where("conv_id is not null").orderBy("position").collect()
    assert "".join(r.piece for r in got) == plain_template([t[2:] for t in turns])
    assert {r.conv_id for r in got} == {2**60 + 1} and [r.short_history for r in got] == [i > 10 for i in range(101)]
    assert {r.conv_id: r.n_turns for r in conversation_digests(formatted).collect()} == {2**60 + 1: 101, None: 1}
    assert format_conversations(rows.limit(0)).count() == 0
    whole = format_conversations(rows, strict, history=None).where("short_history or rewrites_history")
    assert whole.count() == 0


def test_templates_see_the_whole_of_long_conversations(spark):
    # Made-up turns. The template repeats the conversation's first text in every turn.
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(150)], "conv_id long, turn long, role string, text string")
    reminding = lambda turns: "".join(f"{turns[0][1]}: {text}\n" for _, text in turns)
    got = format_conversations(turns, reminding).orderBy("position").collect()
    assert [r.piece for r in got] == [f"t0: t{i}\n" for i in range(150)]
    assert not any(r.short_history for r in [*got, *format_conversations(turns).collect()])


def test_near_duplicates_and_copies(spark):
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(frame(spark)).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0)}
    docs = frame(spark).drop("_row")
    assert len(keep_one_of_each(docs).collect()) == 5


def test_similar_documents_meet_in_large_groups(spark):
    # Made-up sketches: 1,000 documents of one group, each similar to just one other.
    sketch = lambda i: b"".join((i % 500 + 500 * (h + 1)).to_bytes(4, "little") for h in range(HASHES))
    group = spark.createDataFrame([(1, i, bytearray(sketch(i))) for i in range(1000)], "path long, content long, sketch binary")
    got = {frozenset((r.content, r.other)) for r in _compare_sketches(group, 0.6).collect()}
    assert got == {frozenset((i, i + 500)) for i in range(500)}


def test_line_dedup_removes_later_lines(spark):
    a, b = " ".join(BASE[:20]), " ".join([*BASE[:19], "other"])
    texts = [f"{a}\nshort one", f"new {VOCABULARY[7]} x y z\n{b}\nshort one", a, None, ""]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(frame(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (f"new {VOCABULARY[7]} x y z\nshort one", 1), 2: ("", 1), 3: (None, 0), 4: ("", 0)}


def test_line_dedup_removes_copies_of_lines_with_few_distinct_words(spark):
    # Made-up lines: a paragraph without spaces, one word many times, a heading and a ruler.
    lines = ["这是为测试而编写的一个段落，它没有空格，但是足够长。", "ha " * 60, "短标题", "-" * 80]
    got = [(r.text, r.n_removed) for r in remove_repeated_lines(frame(spark, ["\n".join(lines)] * 2)).orderBy("doc_id").collect()]
    assert got == [("\n".join(lines), 0), ("\n".join(lines[2:]), 2)]


def test_a_word_has_one_hash_wherever_it_stands():
    hashes, ends = words(*text_buffers(pa.array(["x" * 70_000, "Tree, " * 20_000 + "leaf", None, "leaf tree"])))
    assert ends.tolist() == [0, 1, 20_002, 20_002, 20_004]
    assert set(hashes[1:20_001]) == {hashes[-1]} and hashes[20_001] == hashes[-2] and len(set(hashes)) == 3


def test_line_dedup_finds_a_partner_behind_many_that_are_almost_alike(spark):
    pool, base = VOCABULARY[:40], VOCABULARY[100:160]
    # Lines with 7 of 60 words replaced by common ones are just too different; with 6 they are alike.
    changed = lambda n, i: " ".join([*base[: 60 - n - i], *base[60 - i :], *pool[i : i + n]])
    texts = ["\n".join([" ".join(pool)] * 100), *(changed(7, 8 * (i % 5)) for i in range(5)), " ".join(base), changed(6, 33)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_lines(frame(spark, texts)).collect()}
    sets, expected = [set(t.split("\n")[0].split()) for t in texts], {0: 99}
    for i in range(1, len(texts)):
        expected[i] = int(any(len(sets[i] & s) >= 0.8 * len(sets[i] | s) for s in sets[:i]))
    assert got == expected


def test_line_dedup_looks_up_only_words_and_documents_asked_for(spark):
    docs, counts = frame(spark, [" ".join(VOCABULARY[i : i + 20]) for i in (0, 5, 100, 200)]), np.full(1 << COUNT_BITS, 2)
    asked = _postings(docs, counts, 0.8, 5).select("word", "content", "doc_id").where("doc_id = 2").withColumn("word", F.expr("shiftleft(cast(word as long), 32)"))
    found = _postings(docs, counts, 0.8, 5, key_filter(asked, "word"))
    assert {r.doc_id for r in found.collect()} == {2} and found.count() == asked.count()
    # The line's own document is asked, another one is not.
    assert _word_sets(docs, asked.select("content", "doc_id").distinct()).count() == 1
    assert _word_sets(docs, asked.select("content", F.lit(3).cast("long").alias("doc_id")).distinct()).count() == 0


def test_decontamination_finds_exact_windows(spark):
    items = spark.createDataFrame([("x", " ".join(BASE[10:25])), ("y", "tiny item"), ("z", None)], "item_id string, text string")
    texts = [*TEXTS, "a Tiny, item here"]
    got = {r.doc_id: (r.n_hit, r.n_items) for r in contamination(frame(spark, texts), items).collect()}
    assert got == {0: (15, 1), 1: (15, 1), 2: (15, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (2, 1)}


def test_licences_inside_others_are_left_out(spark):
    texts = ["Under the GNU General Public License, version 3.", "SPDX-License-Identifier: Apache-2.0", None]
    got = {r.doc_id: (r.labels, r.n_base) for r in detect_licenses(frame(spark, texts)).collect()}
    assert got == {0: ("gpl,gpl-3.0", 1), 1: ("apache-2.0", 0), 2: ("", 0)}


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up personal data.
    texts = ["Mrs. Anna Berg, 4111-2222-3333-4444, a.b@mail.example", "4111222233334444 A.B@MAIL.EXAMPLE 10.1.2.3", None, "clean 12"]
    got = [r.text for r in replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    card = re.search(r"\d{4}-\d{4}-\d{4}-\d{4}", got[0])[0]
    mail = re.search(r"\S+@\S+", got[0])[0]
    assert got[1].split()[:2] == [card.replace("-", ""), mail.upper()] and card != "4111-2222-3333-4444"
    assert got[0].startswith("Mrs. ") and "Berg" not in got[0] and got[2:] == [None, "clean 12"]


def test_surrogates_cover_later_mentions_of_a_name(spark):
    # Made-up people and numbers.
    texts = ["Mr John Smith came. John Smith spoke, SMITH left. Smithson too. Dr. Smith", "Mr Smith, Prof. Anna Berg, +49 30 1234567.",
             "Mrs Berg and Dr Berg met Smith"]
    got = [(r.text, r.n_replaced) for r in replace_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    john, smith = re.match(r"Mr (\w+) (\w+) came", got[0][0]).groups()
    assert john != "John" and smith != "Smith"
    assert got[0] == (f"Mr {john} {smith} came. {john} {smith} spoke, {smith.upper()} left. Smithson too. Dr. {smith}", 4)
    anna, berg, phone = re.fullmatch(rf"Mr {smith}, Prof\. (\w+) (\w+), (\+4\d \d\d \d{{7}})\.", got[1][0]).groups()
    assert anna != "Anna" and berg != "Berg" and phone != "+49 30 1234567" and got[1][1] == 3
    assert got[2] == (f"Mrs {berg}a and Dr {berg}a met Smith", 2)


def test_packing_plan_places_every_piece(spark):
    for _ in range(200):
        pieces = Counter(RNG.choices(range(1, 21), k=RNG.randint(1, 40)))
        filled, placed = {}, Counter()
        for length, _, count, sequence, each, offset in plan_packing(pieces, 20).itertuples(index=False):
            for i in range(count):
                filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
                placed[length] += 1
        assert placed == pieces
        for spans in filled.values():
            spans.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0 and sum(spans[-1]) <= 20
    assert pack_documents(frame(spark, []), "word_bpe_49k.json", 1).collect() == []


def test_packing_keeps_large_ids_beside_a_missing_one(spark):
    ids = [None, 2**53 + 1, *range(1200)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").coalesce(1)
    got = [r.doc_id for r in pack_documents(docs, "word_bpe_49k.json", 1).collect()]
    assert sorted(got, key=str) == sorted(ids, key=str)


def test_fingerprints_feel_order():
    text = " ".join(BASE)
    moved = " ".join([*BASE[40:], *BASE[:40]])
    assert likeness(fingerprint(text), fingerprint(text)) == 1 and likeness(fingerprint(None), fingerprint("")) == 1
    assert likeness(fingerprint(text), fingerprint(moved)) < likeness(fingerprint(text), fingerprint(TEXTS[2]))


def test_fingerprints_of_several_columns(spark):
    texts = frame(spark).selectExpr("doc_id", "text", "if(doc_id = 0, reverse(text), text) as other", "'old' as near_x", "_row")
    got = {r.doc_id: r for r in compare_fingerprints(texts, "text", {"other": "x"}).collect()}
    assert len(got) == len(TEXTS) and set(got[0].asDict()) == {"doc_id", "_row", "fingerprint", "x_fingerprint", "near_x"}
    assert all(r.fingerprint == fingerprint(TEXTS[i]) for i, r in got.items())
    assert got[0].near_x < 0.2 and all(got[i].near_x == 1 for i in got if i)
    assert compare_fingerprints(texts.limit(0), "text", {"other": "x"}).count() == 0
