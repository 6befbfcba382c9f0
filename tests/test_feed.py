"""Parsing, validating and merging delivered lines; batch and streaming agree."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from summcorpus.operators import deliveries as feed
from summcorpus.plans import queries
from summcorpus.plans.ingest import run_ingest
from summcorpus.schemas import CORPUS_SCHEMA, DELIVERY_SCHEMA
from summcorpus.sources import merging
from summcorpus.sources.deliveries import parse_lines
from summcorpus.streaming import feed as stream
from tests.compare import assert_same, spark_rows

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Delivered lines made up for the test, one per validity rule.
LINES = [
    ("f1", 1, '{"article_id": " 0704.0001 ", "article_text": ["a .", null], "sections": [["a ."]], "doi": "x"}', None),
    ("f1", 2, '{"article_id": 704, "article_text": ["a ."]}', "bad_id"),
    ("f1", 3, '[{"article_id": "0704.0002"}]', "not_object"),
    ("f1", 4, '{"article_id": "0704.0003", "article_text": "one string"}', "bad_type"),
    ("f1", 5, '{"article_id": "0704.0004", "sections": ["flat", "list"]}', "bad_type"),
    ("f1", 6, '{"article_id": "0704.0005", "article_text": [', "not_object"),
    ("f1", 7, "   ", "blank"),
    ("f1", 8, "<html><body>502 Bad Gateway</body></html>", "not_object"),
    ("f1", 9, '{"article_text": ["no id"]}', "bad_id"),
    ("f1", 10, '{"article_id": "  "}', "bad_id"),
    ("f1", 11, '{"article_id": "0704.0006"} {"article_id": "x"}', "not_object"),
    ("f1", 21, '{"article_id": "0704.0007"}] junk', "not_object"),
    ("f1", 22, '{"article_id": "0704.0007"}, {"article_id": "x"}', "not_object"),
    ("f1", 23, '{"article_id": "0704.0007"}, "end"] junk', "not_object"),
    ("f1", 12, '{"labels": null, "article_id": "0704.0007", "abstract_text": [], "section_names": [null]}', None),
]


def deliveries(spark, lines=LINES, file_times=None):
    rows = []
    for i, (f, n, line, _) in enumerate(lines):
        t = T0 + dt.timedelta(minutes=i)
        rows.append((f, n, t - dt.timedelta(minutes=5), t, line))
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def test_reasons(spark):
    parsed = {r["line_no"]: r for r in parse_lines(deliveries(spark)).collect()}
    for f, n, line, want in LINES:
        r = parsed[n]
        if want == "blank":
            assert r["blank"] and r["reason"] is None
        else:
            assert r["reason"] == want, (n, line, r["reason"])


def test_valid_records_are_trimmed_and_typed(spark):
    rows = {r["line_no"]: r for r in feed.ingest_records(deliveries(spark)).collect()}
    assert sorted(rows) == [1, 12]
    assert rows[1]["article_id"] == "0704.0001"
    assert rows[1]["article_text"] == ["a .", None]
    assert rows[12]["abstract_text"] == [] and rows[12]["section_names"] == [None]


def test_scan_keeps_raw_id_and_corrupt_lines(spark):
    rows = {r["line_no"]: r for r in feed.scan_lines(deliveries(spark)).collect()}
    assert 7 not in rows
    assert rows[1]["article_id"] == " 0704.0001 " and rows[1]["corrupt_record"] is None
    assert rows[10]["article_id"] == "  " and rows[10]["corrupt_record"] is None
    assert rows[2]["article_id"] is None and rows[2]["corrupt_record"] == LINES[1][2]


def test_winner_prefers_later_sent_at_over_later_arrival(spark):
    old = '{"article_id": "a", "abstract_text": ["old"]}'
    new = '{"article_id": "a", "abstract_text": ["new"]}'
    rows = [("f2", 1, T0, T0 + dt.timedelta(hours=1), new),
            ("f3", 1, T0 - dt.timedelta(days=5), T0 + dt.timedelta(days=1), old),
            ("f3", 1, T0 - dt.timedelta(days=5), T0 + dt.timedelta(days=1), old)]
    d = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    corpus = spark.createDataFrame([("a", "orig_train.txt", None, ["first"], None, None, None),
                                    ("a", "orig_train.txt", None, ["first"], None, None, None),
                                    ("b", "orig_val.txt", None, None, None, None, None)],
                                   "article_id string, origin string, article_text array<string>, abstract_text array<string>, "
                                   "labels string, section_names array<string>, sections array<array<string>>")
    out = {r["article_id"]: r for r in feed.upsert(corpus, feed.ingest_records(d)).collect()}
    assert out["a"]["abstract_text"] == ["new"] and out["a"]["origin"] == "f2"
    assert out["b"]["origin"] == "orig_val.txt"
    again = feed.upsert(feed.upsert(corpus, feed.ingest_records(d)), feed.ingest_records(d))
    assert sorted(r["article_id"] for r in again.collect()) == ["a", "b"]
    latest = feed.latest_delivery(feed.ingest_records(d).join(feed.distinct_lines(d).select("source_file", "line_no", "line"),
                                                              ["source_file", "line_no"])).first()
    assert (latest["source_file"], latest["n_deliveries"], latest["n_versions"]) == ("f2", 2, 2)


def test_ingest_rerun_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    d = deliveries(spark)
    first = run_ingest(spark, d, f"{out}/corpus", f"{out}/quarantine").count()
    second = run_ingest(spark, d, f"{out}/corpus", f"{out}/quarantine").count()
    assert first == second == 2
    assert spark.read.parquet(f"{out}/quarantine").count() == 12


def _stage_in_batches(spark, table, folder, batches=4):
    """Write the delivered rows as several Parquet files in received_at order."""
    ordered = table.withColumn("_b", F.ntile(batches).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "source_file", "line_no")))
    for b in range(1, batches + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{b:03d}")
    return [f"{folder}/part{b:03d}" for b in range(1, batches + 1)]


def _feed_folder(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="feed-")
    table = spark.read.parquet(f"{data_dir}/sf0.01/deliveries.parquet")
    parts = _stage_in_batches(spark, table, folder)
    return table, folder, parts


def _run_with_restart(spark, parts, start, out):
    """Run a stream over the first half of the files, stop, then restart over all of them."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for p in parts[: len(parts) // 2]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    q = start(stream.delivery_stream(spark, landing + "/*", None, 1), out)
    q.awaitTermination()
    for p in parts[len(parts) // 2:]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    q = start(stream.delivery_stream(spark, landing + "/*", None, 1), out)
    q.awaitTermination()


def test_stream_ingest_equals_batch_after_restart(spark, data_dir):
    table, folder, parts = _feed_folder(spark, data_dir)
    out = tempfile.mkdtemp(prefix="stream-ingest-")
    _run_with_restart(spark, parts, stream.start_ingest, out)
    cols, got = spark_rows(stream.read_ingested(spark, out).select(*feed.ingest_records(table).columns))
    _, want = spark_rows(feed.ingest_records(table))
    assert_same(got, want, "stream ingest")
    _, gotq = spark_rows(stream.read_ingested(spark, out, "quarantine"))
    _, wantq = spark_rows(feed.malformed_lines(table))
    assert_same(gotq, wantq, "stream quarantine")


def test_stream_upsert_equals_batch_after_restart(spark, data_dir):
    table, folder, parts = _feed_folder(spark, data_dir)
    out = tempfile.mkdtemp(prefix="stream-upsert-")
    articles = spark.read.parquet(f"{data_dir}/sf0.01/articles.parquet")
    _run_with_restart(spark, parts, lambda lines, out: stream.start_upsert(lines, out, articles), out)
    _, got = spark_rows(stream.upserted_corpus(spark, out))
    _, want = spark_rows(feed.upsert(articles, feed.ingest_records(table)))
    assert_same(got, want, "stream upsert")


def test_stream_counts_equal_batch_after_restart(spark, data_dir):
    table, folder, parts = _feed_folder(spark, data_dir)
    out = tempfile.mkdtemp(prefix="stream-hourly-")
    _run_with_restart(spark, parts, stream.start_hourly_counts, out)
    _, got = spark_rows(stream.hourly_counts(spark, out).select("window_start", "lines", "valid", "invalid", "blank"))
    parsed = parse_lines(feed.distinct_lines(table))
    want_df = parsed.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"), F.count_if(F.col("blank")).alias("blank"))
    _, want = spark_rows(want_df)
    assert_same(got, want, "stream hourly counts")


def test_late_and_repeated_lines_are_kept_once(spark, tmp_path):
    # Lines made up for the test: the second batch repeats one and brings another that is six days late.
    old = [("f1", 1, T0, T0, '{"article_id": "a"}'), ("f1", 2, T0, T0, '{"article_id": "b"}')]
    late = T0 - dt.timedelta(days=6)
    batches = [old, [old[0], old[0], ("f0", 1, late, late, '{"article_id": "c"}')], old]
    sizes = []
    for i, rows in enumerate(batches):
        new = stream.first_seen(spark.createDataFrame(rows, DELIVERY_SCHEMA), f"{tmp_path}/seen", i)
        sizes.append(sorted((r.source_file, r.line_no) for r in new.collect()))
    assert sizes == [[("f1", 1), ("f1", 2)], [("f0", 1)], []]
    # The last batch again, as after a stop: what it found before is found again.
    again = stream.first_seen(spark.createDataFrame(batches[1], DELIVERY_SCHEMA), f"{tmp_path}/seen", 1)
    assert [(r.source_file, r.line_no) for r in again.collect()] == [("f0", 1)]


def test_merged_table_changes_once_per_version_and_in_touched_buckets(spark, tmp_path):
    root, add = str(tmp_path), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    merge = lambda ks, version: merging.merge_batch(spark, root, spark.createDataFrame([(k, 1) for k in ks], "k string, n long"), ["k"], add, version, 8)
    assert merge([], 0) and merging.read_merged(spark, root).count() == 0
    assert merge(["a", "b", "a"], 1) and merge(["a"], 2)
    assert not merge(["a"], 2) and not merge(["a"], 1)
    assert {(r.k, r.n) for r in merging.read_merged(spark, root).collect()} == {("a", 3), ("b", 1)}
    assert len(glob.glob(f"{root}/data/version=2/bucket=*")) == 1
    # A batch that was stopped before its commit is not seen, and runs again.
    os.remove(f"{root}/commits/version=2/_SUCCESS")
    assert {(r.k, r.n) for r in merging.read_merged(spark, root).collect()} == {("a", 2), ("b", 1)}
    assert merge(["a"], 2) and {r.n for r in merging.read_merged(spark, root).collect()} == {3, 1}


def test_composition_follows_revisions_over_a_restart(spark, data_dir, tmp_path):
    table, folder, parts = _feed_folder(spark, data_dir)
    articles = spark.read.parquet(f"{data_dir}/sf0.01/articles.parquet")
    _run_with_restart(spark, parts, lambda lines, out: stream.start_composition(lines, out, articles), str(tmp_path))
    _, got = spark_rows(stream.corpus_composition(spark, str(tmp_path)).select("origin", "n_rows"))
    _, want = spark_rows(feed.upsert(articles, feed.ingest_records(table)).groupBy("origin").count())
    assert_same(got, want, "composition")


def test_upsert_writes_a_new_version_each_run(spark):
    from summcorpus.plans.ingest import run_upsert, versions

    out = tempfile.mkdtemp(prefix="upsert-")
    d = deliveries(spark)
    corpus = spark.createDataFrame([("0704.0001", "orig_train.txt", None, None, None, None, None)],
                                   "article_id string, origin string, article_text array<string>, abstract_text array<string>, "
                                   "labels string, section_names array<string>, sections array<array<string>>")
    first = run_upsert(spark, corpus, feed.ingest_records(d), out)
    second = run_upsert(spark, first, feed.ingest_records(d), out)
    assert versions(spark, out) == [1, 2]
    assert sorted(r["article_id"] for r in second.collect()) == ["0704.0001", "0704.0007"]


DAY = T0.date()
#: What each stream makes of the made-up lines: columns to compare and their rows.
STREAMED = {
    "stream_annotate": (["line_no", "article_id"], {(1, "0704.0001"), (12, "0704.0007")}),
    "stream_daily_sent_counts": (["day", "records", "articles", "late"], {(DAY, 2, 2, 0)}),
    "stream_dedup_deliveries": (["line_no", "article_id", "copies"], {(1, "0704.0001", 1), (12, "0704.0007", 1)}),
    "stream_delivery_counts": (["lines", "valid", "invalid", "blank"], {(15, 2, 12, 1)}),
    "stream_funnel": (["day", "records", "within_budget", "with_heading"], {(DAY, 2, 2, 0)}),
    "stream_ingest_deliveries": (["line_no", "article_id"], {(1, "0704.0001"), (12, "0704.0007")}),
}


@pytest.mark.parametrize("name", STREAMED)
def test_streams_read_a_table_of_several_files(spark, tmp_path, name):
    columns, want = STREAMED[name]
    deliveries(spark).repartition(3).write.parquet(f"{tmp_path}/deliveries.parquet")
    got = getattr(queries, name)(spark, str(tmp_path)).select(columns).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_streamed_upserts_read_a_table_of_several_files(spark, tmp_path):
    deliveries(spark).repartition(3).write.parquet(f"{tmp_path}/deliveries.parquet")
    spark.createDataFrame([("old", "orig_val.txt", None, None, None, None, None)], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/articles.parquet")
    got = queries.stream_upsert_corpus(spark, str(tmp_path)).select("article_id", "origin").collect()
    assert {tuple(r) for r in got} == {("old", "orig_val.txt"), ("0704.0001", "f1"), ("0704.0007", "f1")}
    counted = queries.stream_corpus_composition(spark, str(tmp_path)).select("origin", "n_rows").collect()
    assert {tuple(r) for r in counted} == {("orig_val.txt", 1), ("f1", 2)}
