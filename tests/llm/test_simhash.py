"""SimHash near-duplicates against a comparison of all pairs; every text here is made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from summcorpus.llm.simhash import fingerprint_links, simhash, simhash_duplicates, tree_links

RNG = random.Random(11)
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def plain_simhash(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, radius=4):
    """Least place reachable from each place, over all pairs."""
    least = list(range(len(points)))
    while True:
        new = [min(least[j] for j in range(len(points)) if bin(points[i] ^ points[j]).count("1") <= radius) for i in range(len(points))]
        if new == least:
            return least
        least = new


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c", "A b c D", "ÄÖ ß a b c d e", "yes " * 200_000, "x y z w " * 3 + "ende"])
def test_fingerprint_of_odd_texts(text):
    assert simhash(None if text is None else text.encode()) == plain_simhash(text[:4000] if text and len(text) > 9000 else text)


def test_components_equal_a_comparison_of_all_pairs(spark):
    base = ["".join(RNG.choices(LETTERS, k=5)) for _ in range(300)]
    texts = [None, "", "one", "ONE", " ".join(base), " ".join(base)]
    for i in range(60):  # near copies that drift further and further away
        base[RNG.randrange(300)] = f"changed{i}"
        texts.append(" ".join(base))
    texts += [" ".join(RNG.choices(base, k=50)) for _ in range(20)]
    docs = spark.createDataFrame([(i * 3, t, "extra", 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string, node int")
    points = [plain_simhash(t) for t in texts]
    want = {i * 3: (f"{p:016x}", 3 * c) for i, (p, c) in enumerate(zip(points, components(points)))}
    for size in (8192, 5):
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_duplicates(docs, size=size).collect()} == want
    assert simhash_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("blocks", [5, 6, 7])
def test_links_of_dense_and_scattered_fingerprints(spark, blocks):
    def near(p, bits):
        return p ^ sum(1 << b for b in RNG.sample(range(64), bits))

    points = {RNG.getrandbits(64) for _ in range(100)}
    for p in list(points)[:20]:
        points |= {near(p, RNG.randrange(1, 7)) for _ in range(12)}
    points = sorted(points)
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = fingerprint_links(frame, blocks=blocks, size=20).distinct().collect()
    parent = {p: p for p in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for node, link in links:
        parent[root(node)] = root(link)
    want = components(points)
    got = [root(p) for p in signed]
    assert all((got[i] == got[j]) == (want[i] == want[j]) for i in range(len(points)) for j in range(i))


def test_tree_of_two_distant_clusters_is_pruned_without_loss():
    a = np.array([RNG.getrandbits(6) for _ in range(60)], np.uint64)
    points = np.unique(np.concatenate([a, a ^ np.uint64(2**64 - 1)]))
    parent = {int(p): int(p) for p in points}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for found, start in tree_links(points):
        for x, y in zip(found.tolist(), start.tolist()):
            parent[root(x)] = root(y)
    assert len({root(int(p)) for p in points}) == 2
