"""Stage jobs on the test tables: restarts, exact splits, and the one-job pipeline."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summcorpus.operators import splitting
from summcorpus.plans import stages
from summcorpus.schemas import ARTICLE_SCHEMA, CORPUS_SCHEMA
from summcorpus.sources.jsonl import read_jsonl, write_splits
from summcorpus.sources.tables import read_table
from tests.compare import assert_same, spark_rows


def test_resume_logs_new_counts_and_a_second_restart_reuses_all(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    articles, log = read_table(spark, folder, "articles"), read_table(spark, folder, "annotation_log")
    out = tempfile.mkdtemp(prefix="resume-")
    first = stages.run_resume_annotate(spark, articles, log, f"{out}/a1", f"{out}/log")
    assert first.count() == articles.where(F.col("origin") == "orig_train.txt").count()
    fresh = first.where(~F.col("reused"))
    recount = stages.annotate(stages.train_records(articles)).select("article_id", "led_tokens", "px_tokens")
    _, got = spark_rows(fresh.select("article_id", "led_tokens", "px_tokens"))
    _, want = spark_rows(recount.join(fresh.select("article_id").distinct(), "article_id"))
    assert_same(got, want, "newly counted rows")
    new_log = spark.read.parquet(f"{out}/log")
    assert new_log.where(F.col("run_id").isNull() | F.col("annotated_at").isNull()).count() == 0
    second = stages.run_resume_annotate(spark, articles, log.unionByName(new_log), f"{out}/a2", f"{out}/log2")
    assert second.where(~F.col("reused")).count() == 0
    assert second.count() == first.count()


def test_split_outputs_are_exact_disjoint_and_complete(spark, data_dir):
    articles = read_table(spark, f"{data_dir}/odd", "articles")
    selected = stages.select_samples(stages.annotate(stages.train_records(articles)), budget=16384, k=30)
    out = tempfile.mkdtemp(prefix="split-")
    written = stages.run_split(spark, selected, out)
    assert written.count() == selected.count() == 30
    per_id = written.groupBy("article_id").agg(F.count_distinct("split").alias("n"), F.first("split").alias("split"))
    assert per_id.where(F.col("n") > 1).count() == 0
    n = per_id.count()
    sizes = {r["split"]: r["count"] for r in per_id.groupBy("split").count().collect()}
    train = round(0.8 * n)
    val = round(0.5 * (n - train))
    assert (sizes.get("train", 0), sizes.get("val", 0), sizes.get("test", 0)) == (train, val, n - train - val)
    assert {p.split("split=")[1].split("/")[0] for p in glob.glob(f"{out}/split=*/")} == set(sizes)


def test_exact_split_on_repeated_ids(spark, data_dir):
    articles = read_table(spark, f"{data_dir}/odd", "articles")
    labels = splitting.exact_split(articles, "article_id")
    assert labels.count() == articles.select("article_id").distinct().count()
    positions = [r["position"] for r in splitting.shuffle_positions(articles, "article_id").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))


def test_prepare_equals_the_stages_composed(spark, data_dir):
    articles = read_table(spark, f"{data_dir}/sf0.01", "articles")
    out = tempfile.mkdtemp(prefix="prepare-")
    got_df = stages.run_prepare(spark, articles, out, budget=4096, k=20)
    composed = stages.flatten_splits(stages.split_corpus(stages.select_samples(stages.annotate(stages.train_records(articles)), 4096, 20)))
    cols, got = spark_rows(got_df)
    _, want = spark_rows(composed.select(*cols))
    assert_same(got, want, "prepare")
    log = [r[0] for r in spark.read.text(f"{out}/filter_log").collect()]
    assert log[0].startswith("Total number of articles in countedTokens: ") and len(log) == 3


def test_prepare_follows_its_parameters_and_carries_other_columns(spark, tmp_path):
    rows = [("a", "orig_train.txt", ["one two"], ["s"], None, ["Banana split"], [["one two"]], "10.1/a"),
            ("b", "orig_train.txt", ["one two"], ["s"], None, ["Introduction"], [["one two"]], "10.1/b"),
            ("c", "orig_train.txt", ["word " * 60], ["s"], None, ["Banana"], [["x"]], "10.1/c")]
    articles = spark.createDataFrame(rows, T.StructType([*CORPUS_SCHEMA.fields, T.StructField("doi", T.StringType())]))
    got = stages.run_prepare(spark, articles, str(tmp_path), budget=40, k=5, keywords={"banana": "i"}).collect()
    assert [(r.article_id, r.doi) for r in got] == [("a", "10.1/a")]
    log = [r[0] for r in spark.read.text(f"{tmp_path}/filter_log").collect()]
    assert log == ["Total number of articles in countedTokens: 3", "Number of articles <= 40 tokens: 2",
                   "Number of articles with DANCER section match: 1"]


def test_release_is_compared_with_what_was_read_back(spark, data_dir, tmp_path, monkeypatch):
    rows = stages.release_splits(read_table(spark, f"{data_dir}/odd", "articles"))
    assert stages.run_release(spark, rows, f"{tmp_path}/whole").count() == rows.count()
    monkeypatch.setattr(stages, "write_splits", lambda df, out: write_splits(df.limit(5), out))
    with pytest.raises(ValueError, match="differ"):
        stages.run_release(spark, rows, f"{tmp_path}/part")


def test_selected_samples_round_trip_as_json_lines(spark, data_dir):
    articles = read_table(spark, f"{data_dir}/odd", "articles")
    annotated = stages.annotate(stages.train_records(articles))
    out = tempfile.mkdtemp(prefix="select-")
    back = stages.run_select(spark, annotated, f"{out}/samples", f"{out}/log", k=25)
    _, got = spark_rows(back)
    _, want = spark_rows(stages.select_samples(annotated, k=25))
    assert_same(got, want, "selected samples")
    assert_same(spark_rows(read_jsonl(spark, f"{out}/samples", ARTICLE_SCHEMA))[1], want, "json")
