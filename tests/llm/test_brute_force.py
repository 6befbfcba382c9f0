"""The text operators against plain Python that follows their definitions step by step."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from summcorpus.llm.decontamination import contamination
from summcorpus.llm.licenses import detect_licenses
from summcorpus.llm.line_dedup import remove_repeated_lines
from summcorpus.llm.near_duplicates import near_duplicates
from summcorpus.llm.packing import pack_documents
from summcorpus.llm.token_files import read_token_files, token_checksums, write_token_files
from summcorpus.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Documents with nulls, repeated rows and repeated ids, and some made up for control strings and length."""
    given = read_table(spark, f"{data_dir}/odd", "documents").select("doc_id", "text")
    made = [(-1, "a<|endoftext|>b"), (-2, "word " * 9000), (-3, ""), (-4, None), (-5, "MIT license, CC BY; Apache\nLicense")]
    return given.unionByName(spark.createDataFrame(made, given.schema)).cache()


def encoder(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_files(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "tokens"), "byte_bpe_50k.json", 2)
    got = sorted(token_checksums(read_token_files(spark, str(tmp_path / "tokens"))).collect(), key=lambda r: r.start)
    encode = encoder("byte_bpe_50k.json").encode
    ids = [(r.doc_id, [*encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    key = lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=key) == sorted(((d, len(x), checksum(x)) for d, x in ids), key=key)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:])) and got[0].start == 0
    order = [key((r.doc_id,)) for r in got]
    assert order == sorted(order)


def test_packing(docs):
    got = pack_documents(docs, "word_bpe_49k.json", 1, 4096).collect()
    encode, pieces = encoder("word_bpe_49k.json").encode, []
    for r in docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 1]
        pieces += [(str(r.doc_id), at // 4096, at, len(ids[at : at + 4096]), checksum(ids[at : at + 4096])) for at in range(0, len(ids), 4096)]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(pieces)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in map(sorted, sequences.values()):
        assert spans[0][0] == 0 and sum(spans[-1]) <= 4096 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    # First fit by falling length, which is never far from the best, needs no fewer.
    room = []
    for length in sorted((p[3] for p in pieces), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        room[at:] = [*([4096] if at == len(room) else []), *room[at:]]
        room[at] -= length
    assert len(sequences) <= len(room)


def test_lines(spark):
    # Made-up lines of 5 to 90 words: new ones, copies and copies with some words changed.
    rng, vocabulary = random.Random(7), [f"w{i}" for i in range(300)]
    lines = []
    for _ in range(900):
        if lines and rng.random() < 0.5:
            line = list(rng.choice(lines))
            for _ in range(rng.randint(0, 1 + len(line) // 6)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
        else:
            line = rng.choices(vocabulary[: rng.choice([30, 300])], k=rng.randint(7, 90))
        lines.append(line)
    lines = [line for line in lines if len(set(line)) >= 5]
    texts = ["\n".join(map(" ".join, lines[at : at + 9])) for at in range(0, len(lines), 9)]
    sets = [set(line) for line in lines]
    repeat = [any(len(a & b) >= 0.8 * len(a | b) - 1e-9 for b in sets[:i]) for i, a in enumerate(sets)]
    expected = ["\n".join(" ".join(w) for w, gone in zip(lines[at : at + 9], repeat[at : at + 9]) if not gone) for at in range(0, len(lines), 9)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert 100 < sum(repeat) < len(lines) - 100
    assert [r.text for r in remove_repeated_lines(frame).orderBy("doc_id").collect()] == expected
    assert remove_repeated_lines(frame.limit(0)).collect() == []


def test_benchmark_windows(spark, data_dir, docs):
    items = read_table(spark, f"{data_dir}/odd", "benchmark")
    windows = defaultdict(set)
    for r in items.collect():
        w = words(r.text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[i : i + 10])].add(r.item_id)
    sizes, expected = {len(w) for w in windows}, []
    for r in docs.collect():
        w, hit, found = words(r.text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if at := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= at
        found = sorted(str(i) for i in found if i is not None)
        expected.append((str(r.doc_id), len(w), len(hit), len(found), hashlib.sha256(",".join(found).encode()).hexdigest(), bool(hit)))
    got = contamination(docs, items).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected) and any(e[-1] for e in expected)
    assert contamination(docs.limit(0), items).count() == 0


def test_licence_phrases(docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    expected = []
    for r in docs.collect():
        w = words(r.text)
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at] or [None]
        expected.append((str(r.doc_id), len(w), len(at), str(min(starts)), str(max(starts)), ",".join(sorted({label for _, label in at}))))
    got = detect_licenses(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_base, str(r.first_word), str(r.last_word), r.base_labels) for r in got) == sorted(expected)
    assert detect_licenses(docs.limit(0)).count() == 0


def test_near_duplicate_links(spark):
    # Made-up texts: families of a first text, copies, and versions with more and more words changed.
    rng, vocabulary, texts = random.Random(11), [f"v{i}" for i in range(2000)], []
    for _ in range(60):
        first = rng.choices(vocabulary, k=rng.randint(40, 400))
        for version in range(8):
            text = list(first)
            for _ in range(version * len(text) // 150):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    links = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a & b) >= 0.8 * len(a | b) - 1e-9}
    got = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    found = sum(r.n_links for r in got) / 2
    assert len(links) > 200 and 0.97 * len(links) <= found <= len(links)
