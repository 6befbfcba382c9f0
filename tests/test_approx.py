"""Approximate overviews hold their error bounds against exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from summcorpus.operators import sections
from summcorpus.plans import queries as q
from summcorpus.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ids_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r["source"], r["grp"]): r["estimate"] for r in q.approx_distinct_ids(spark, folder).collect()}
    exact = {("articles", r[0]): r[1] for r in read_table(spark, folder, "articles").groupBy("origin").agg(F.count_distinct("article_id")).collect()}
    exact.update({("section_rows", r[0]): r[1] for r in read_table(spark, folder, "section_rows").groupBy("split").agg(F.count_distinct("article_id")).collect()})
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_heading_estimates_bound_the_exact_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = Counter(r["heading"] for r in sections.normalized_headings(read_table(spark, folder, "articles")).collect())
    n = sum(exact.values())
    got = {r["heading"]: r["estimate"] for r in q.approx_heading_frequencies(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    for h, e in got.items():
        assert exact[h] <= e <= exact[h] + 0.001 * n
    least = min(got.values())
    assert all(c <= least + 0.001 * n for h, c in exact.items() if h not in got)
