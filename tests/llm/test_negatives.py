"""Hard negatives against a plain search over all rows; the vectors are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from summcorpus.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows):
    rows = {k: (label, [math.floor(256 * x) for x in v]) for k, v, label, _ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (k for k in rows if k % 10 == 0):
        score = {k: sum(x * y for x, y in zip(v, rows[a][1])) for k, (_, v) in rows.items()}
        order = sorted(rows, key=lambda k: (-score[k], k))
        for p in [k for k in order if k != a and rows[k][0] == rows[a][0]][:5]:
            fits = [k for k in order if rows[k][0] != rows[a][0] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            out += [(a, p, i + 1, k, score[p], score[k]) for i, k in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [{}, {"anchor_block": 3, "row_block": 40}])
def test_equals_a_plain_search(spark, blocks):
    rng = random.Random(5)
    # Few distinct values give many equal scores, zero among them.
    rows = [(i, [float(rng.choice([-0.5, 0, 0, 0.25, 0.5])) for _ in range(4)], rng.randrange(3), "extra") for i in range(-20, 300)]
    rows += [(400, None, 1, ""), (401, [0.5] * 4, None, ""), (410, [0.5, None, 0.5, 0.5], 1, ""), (420, [0.5, float("nan"), 0.5, 0.5], 1, ""),
             (430, [0.5, float("inf"), 0.5, 0.5], 1, ""), (440, [0.5, 0.5], 1, ""), (450, [], 2, ""), (460, [0.5] * 4, 9, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    repeated = df.unionByName(df.where("vec_id < 50"))
    got = sorted(map(tuple, hard_negatives(repeated, F.col("vec_id") % 10 == 0, **blocks).collect()))
    assert got == plain(rows) and got


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") % 10 == 0).collect() == []
