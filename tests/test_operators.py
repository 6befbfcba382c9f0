"""Selection, split and statistics operators on small rows the tests build."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from summcorpus.operators import selection, splitting, stats
from summcorpus.plans import queries
from summcorpus.plans import stages

SIZES = {0: (0, 0, 0), 1: (1, 0, 0), 2: (2, 0, 0), 3: (2, 0, 1), 5: (4, 0, 1), 10: (8, 1, 1), 13: (10, 2, 1),
         25: (20, 2, 3), 35: (28, 4, 3), 5000: (4000, 500, 500)}


@pytest.mark.parametrize("n", sorted(SIZES))
def test_exact_split_sizes(spark, n):
    ids = spark.createDataFrame([(f"id{i}",) for i in range(n)], "article_id string")
    out = splitting.exact_split(ids, "article_id").groupBy("split").count().collect()
    got = {r["split"]: r["count"] for r in out}
    assert (got.get("train", 0), got.get("val", 0), got.get("test", 0)) == SIZES[n]


def test_exact_split_is_partitioning_independent(spark):
    ids = spark.createDataFrame([(f"{i:04d}.{i % 7}",) for i in range(500)], "article_id string")
    a = {r[0]: r[1] for r in splitting.exact_split(ids.repartition(1), "article_id").collect()}
    b = {r[0]: r[1] for r in splitting.exact_split(ids.repartition(13).orderBy(F.rand(3)), "article_id").collect()}
    assert a == b
    c = {r[0]: r[1] for r in splitting.exact_split(ids, "article_id", seed=7).collect()}
    assert a != c


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([f"a{i}" for i in range(40)]), max_size=80))
def test_shuffle_positions_are_a_permutation(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "article_id string")
    rows = splitting.shuffle_positions(df, "article_id", buckets=8).collect()
    assert sorted(r["article_id"] for r in rows) == sorted(set(keys))
    assert sorted(r["position"] for r in rows) == list(range(1, len(set(keys)) + 1))


def test_assign_splits_keeps_repeated_ids_together(spark):
    rows = [(f"id{i % 30}", i) for i in range(120)]
    df = spark.createDataFrame(rows, "article_id string, v int")
    out = splitting.assign_splits(df, "article_id").collect()
    assert len(out) == 120
    per_id = {}
    for r in out:
        per_id.setdefault(r["article_id"], set()).add(r["split"])
    assert all(len(s) == 1 for s in per_id.values())


def test_top_k_order_and_ties(spark):
    df = spark.createDataFrame([("a", 10, 1), ("b", 10, 5), ("c", 9, 99)], "article_id string, led_tokens int, px_tokens int")
    got = [r["article_id"] for r in selection.ranked_top_k(df, 2).orderBy("rank").collect()]
    assert got == ["b", "a"]


def test_top_k_rows_cuts_repeated_rows_exactly(spark):
    rows = [("a", 10, 1)] * 3 + [("b", 10, 5)] * 2 + [("c", 9, 99)]
    df = spark.createDataFrame(rows, "article_id string, led_tokens int, px_tokens int")
    for k, want in [(1, ["b"]), (3, ["a", "b", "b"]), (4, ["a", "a", "b", "b"]), (9, ["a", "a", "a", "b", "b", "c"])]:
        out = selection.top_k_rows(df, selection.longest_first(), ["led_tokens", "px_tokens", "article_id"], k)
        assert sorted(r["article_id"] for r in out.collect()) == want


def test_budget_is_inclusive_and_null_fails(spark):
    rows = [("ok", 16384, 16384), ("led", 16385, 1), ("px", 1, 16385), ("null", None, 1)]
    df = spark.createDataFrame(rows, "article_id string, led_tokens int, px_tokens int")
    kept = selection.within_budget(df, {"led_tokens": 16384, "px_tokens": 16384}).collect()
    assert [r["article_id"] for r in kept] == ["ok"]


def test_funnel_never_rises(spark):
    rows = [("a", 1, 1, ["Methods"]), ("b", 1, 1, ["notation"]), ("c", 20000, 1, ["Results"]), ("d", None, 1, None)]
    df = spark.createDataFrame(rows, "article_id string, led_tokens int, px_tokens int, section_names array<string>")
    r = selection.selection_funnel(df).first()
    assert (r["n_rows"], r["n_within_budget"], r["n_with_heading"]) == (4, 2, 1)
    log = stages.filter_log(df).orderBy("position").collect()
    assert [x["line"] for x in log] == [
        "Total number of articles in countedTokens: 4",
        "Number of articles <= 16384 tokens: 2",
        "Number of articles with DANCER section match: 1",
    ]


def test_section_type_filter_by_split(spark):
    rows = [("train", "l"), ("validation", "l"), ("test", "l"), ("test", "c"), ("train", "d"), ("train", "o"),
            ("train", None), ("train", "I")]
    df = spark.createDataFrame(rows, "split string, section_id string")
    kept = sorted((r["split"], r["section_id"]) for r in stages.keep_section_types(df).collect())
    assert kept == [("test", "c"), ("train", "l"), ("validation", "l")]


def test_counts_and_group_sizes(spark):
    df = spark.createDataFrame([("s", "a"), ("s", "a"), ("s", "a"), ("s", "b"), ("s", None)], "split string, article_id string")
    c = stats.corpus_counts(df).first()
    assert (c["entries"], c["distinct_ids"]) == (4, 2)
    g = stats.group_size_stats(df).first()
    assert (g["avg"], round(g["stddev"], 6), g["min"], g["max"]) == (2.0, 1.414214, 1, 3)


def test_length_stats_median_and_single_row(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("x", 10), ("y", 5)], "g string, v int")
    out = {r["g"]: r for r in stats.length_stats(df, ["g"], {("v",): F.col("v")}, ["name"]).collect()}
    x = out["x"]
    assert (x["avg"], x["median"], round(x["stddev"], 6), x["min"], x["max"]) == (4.0, 2.5, 4.082483, 1, 10)
    assert out["y"]["stddev"] is None


def test_report_number_format(spark):
    df = spark.createDataFrame([(2.5,), (4.0,), (None,), (1 / 3,)], "v double")
    got = [r[0] for r in df.select(stats.format_number(F.col("v"))).collect()]
    assert got == ["2.5", "4.0", "nan", "0.3333333333333333"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]),
                          st.one_of(st.none(), st.sampled_from([0.0, 1.5, 2.0, 2.0, -3.25, 1e9]), st.floats(-100, 100))),
                min_size=1, max_size=60))
def test_exact_median_matches_sorting_with_tiny_candidate_bound(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in stats.exact_median(df, ["g"], "v", buckets=4).collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if vals:
            n = len(vals)
            want[g] = (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.none(), st.integers(0, 6)),
                               st.integers(0, 3)), max_size=40),
       k=st.integers(1, 12))
def test_prefiltered_top_k_equals_sorting(spark, rows, k):
    df = spark.createDataFrame(rows, "article_id string, led_tokens int, px_tokens int")
    key = lambda r: (r[1] is None, -(r[1] or 0), -r[2], r[0])
    out = selection.top_k_rows(df, selection.longest_first(), ["led_tokens", "px_tokens", "article_id"], k,
                               leading_desc="led_tokens").collect()
    ranked_rows = selection.ranked_top_k(df, k).orderBy("rank").collect()
    assert Counter(tuple(r) for r in out) == Counter(sorted(rows, key=key)[:k])
    ranked = [tuple(r)[1:] for r in ranked_rows]
    assert ranked == [(r[0], r[1], r[2]) for r in sorted(rows, key=key)[:k]]


def test_all_rows_of_an_article_share_a_partition(spark, data_dir):
    rows = queries.key_repartition(spark, f"{data_dir}/odd", 50)
    per_id = rows.groupBy("article_id").agg(F.count_distinct("partition").alias("n"))
    assert rows.count() == spark.read.parquet(f"{data_dir}/odd/articles.parquet").count()
    assert per_id.where("n > 1").isEmpty() and rows.where("partition not between 0 and 49").isEmpty()
    assert rows.select("partition").distinct().count() > 25


def test_exact_median_of_infinite_and_close_values(spark):
    close = [1.0, 1.0000000000000002, 1.0000000000000004]
    rows = [("a", v) for v in [float("-inf"), *close, float("inf")]] + [("b", 1e308), ("b", -1e308), (None, 2.0), (None, 4.0), ("c", None)]
    got = {r.g: r["median"] for r in stats.exact_median(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert got == {"a": close[1], "b": 0.0, None: 3.0}
