"""Releases, refreshed token counts and training files made from the delivery feed."""

import datetime as dt
import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from summcorpus.functions.sections import TYPE_DICTIONARIES
from summcorpus.operators import deliveries as feed
from summcorpus.operators import selection
from summcorpus.plans import queries, releases, stages
from summcorpus.plans.expected_sql import NEXT_RELEASE_KEPT_SPLITS_SQL, PREPARED_DELIVERIES_SQL
from summcorpus.schemas import ARTICLE_FIELDS, CORPUS_SCHEMA, DELIVERY_SCHEMA
from summcorpus.sources.tables import read_table
from tests.compare import assert_same, duck, duck_rows, spark_rows


def sizes(n):
    train = round(0.8 * n)
    return [train, round(0.5 * (n - train)), n - train - round(0.5 * (n - train))]


def split_of(rows):
    found = {(r.article_id, r.split) for r in rows.select("article_id", "split").collect()}
    assert len({i for i, _ in found}) == len(found), "an id spans two splits"
    return dict(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_release_rows_and_exact_new_splits(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = queries.next_release(spark, folder)
    assert_same(spark_rows(got.drop("split"))[1], duck_rows(duck(folder), NEXT_RELEASE_KEPT_SPLITS_SQL, got.drop("split").columns), scale)
    assert got.where("released_split is not null and released_split != split").isEmpty()
    new = split_of(got.where("released_split is null"))
    counts = Counter(new.values())
    assert new and [counts[s] for s in releases.SPLITS] == sizes(len(new))


def test_articles_keep_their_split_over_releases(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    corpus, records = read_table(spark, folder, "articles"), feed.ingest_records(read_table(spark, folder, "deliveries")).cache()
    middle = records.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = releases.run_next_release(spark, corpus, records.where(F.col("received_at") <= middle), str(tmp_path))
    before = split_of(first)
    second = split_of(releases.run_next_release(spark, corpus, records, str(tmp_path)))
    assert len(second) > len(before) and before.items() <= second.items()
    added = Counter(s for i, s in second.items() if i not in before)
    assert [added[s] for s in releases.SPLITS] == sizes(len(second) - len(before))
    # From the release before, whose origins are delivered files, with another seed and nothing new.
    merged = feed.upsert(corpus, records)
    assert split_of(releases.run_next_release(spark, merged, records, str(tmp_path), seed=7)) == second
    assert len(glob.glob(f"{tmp_path}/releases/version=*/split=*")) == 9


def test_only_newer_texts_are_counted_again(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    corpus, log = read_table(spark, folder, "articles"), read_table(spark, folder, "annotation_log")
    records = feed.ingest_records(read_table(spark, folder, "deliveries"))
    first = releases.run_refresh(spark, corpus, records, log, f"{tmp_path}/a", f"{tmp_path}/log")
    assert not first.where("not reused").isEmpty()
    log = log.unionByName(spark.read.parquet(f"{tmp_path}/log"))
    assert releases.run_refresh(spark, corpus, records, log, f"{tmp_path}/b", f"{tmp_path}/log").where("not reused").isEmpty()
    # A text made up for the test that arrives after everything was counted.
    later = dt.datetime.now() + dt.timedelta(days=1)
    revised = records.limit(1).withColumns({"sent_at": F.lit(later), "received_at": F.lit(later), "article_text": F.array(F.lit("one two ."))})
    third = releases.run_refresh(spark, corpus, records.unionByName(revised), log, f"{tmp_path}/c", f"{tmp_path}/log")
    assert [(r.article_text, r.led_tokens, r.px_tokens) for r in third.where("not reused").collect()] == [(["one two ."], 5, 3)]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_prepared_deliveries(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = queries.prepare_deliveries(spark, folder)
    assert_same(spark_rows(got.drop("split"))[1], duck_rows(duck(folder), PREPARED_DELIVERIES_SQL, got.drop("split").columns), scale)
    splits = Counter(split_of(got).values())
    assert [splits[s] for s in releases.SPLITS] == sizes(got.count())


def test_unknown_fields_reach_the_split_files(spark, tmp_path):
    # Lines made up for the test: wrong types, a repeated field, a field that no one declared.
    own = {"article_text": ["a b ."], "section_names": ["Introduction"]}
    lines = [{"article_id": "a", "doi": "10.1/a", "version": 3, "funding": {"by": ["x", None]}, "line_no": 9} | own,
             {"article_id": "b", "doi": 7, "version": "3", "funding": None} | own, {"article_id": "c", "version": 1.5} | own]
    texts = [json.dumps(x) for x in lines] + [json.dumps({"article_id": "d"} | own)[:-1] + ', "doi": "old", "doi": "new"}']
    now = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("f", i, now, now, t) for i, t in enumerate(texts)], DELIVERY_SCHEMA)
    got = {r.article_id: (r.doi, r.version) for r in releases.run_prepare_deliveries(spark, df, str(tmp_path)).collect()}
    assert got == {"a": ("10.1/a", 3), "b": (None, None), "c": (None, None), "d": ("new", None)}
    written = [json.loads(x) for p in glob.glob(f"{tmp_path}/flat/split=*/part*") for x in open(p)]
    assert [x["funding"] for x in written if x["article_id"] == "a"] == [{"by": ["x", None]}]
    assert len(spark.read.text(f"{tmp_path}/filter_log").collect()) == 3


def test_each_dictionary_equals_its_own_selection(spark, data_dir, tmp_path):
    annotated = stages.annotate(stages.train_records(read_table(spark, f"{data_dir}/sf0.1", "articles")))
    annotated = annotated.unionByName(annotated.limit(40)).cache()
    counts, kept = selection.select_by_dictionary(annotated, TYPE_DICTIONARIES, k=30)
    for name, words in TYPE_DICTIONARIES.items():
        own = stages.select_top(annotated, k=30, keywords=words).select("article_id", "led_tokens", "px_tokens")
        assert_same(spark_rows(kept.where(F.col("dictionary") == name).drop("dictionary"))[1], spark_rows(own)[1], name)
    stages.run_selections(annotated, str(tmp_path), TYPE_DICTIONARIES, k=30)
    want = [r.line for r in stages.filter_log(annotated, keywords=TYPE_DICTIONARIES["l"]).orderBy("position").collect()]
    assert [r.value for r in spark.read.text(f"{tmp_path}/dictionary=l").collect()] == want


def test_section_corpus_pairs_every_section(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = queries.prepare_section_corpus(spark, folder)
    aligned = queries.align_summary_sections(spark, folder)
    selected = stages.select_samples(stages.annotate(stages.train_records(read_table(spark, folder, "articles"))))
    splits = split_of(stages.split_corpus(selected))
    assert split_of(got).items() <= {i: s.replace("val", "validation") for i, s in splits.items()}.items()
    assert got.count() == selected.select(F.explode("sections")).count()
    text = lambda x: " ".join(s for s in x or [] if s is not None)
    pairs = {(r.article_id, r.position, r.section_type, text(r.section_text), text(r.summary)) for r in aligned.collect()}
    assert {(r.article_id, r.position, r.section_id, r.section_text, r.summary) for r in got.collect()} <= pairs


def test_splits_join_before_old_and_new_articles_are_put_together(spark):
    # Made-up articles: "b" is delivered anew, "c" is new, "d" has no split.
    article = lambda i, *more: (i, *more, None, None, None, None, None)
    corpus = spark.createDataFrame([article(i, "orig_val.txt") for i in "abd"], CORPUS_SCHEMA)
    at = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame([(*article(i), "f1", 1, at, at) for i in "bc"], T.StructType(ARTICLE_FIELDS + [DELIVERY_SCHEMA[c] for c in feed.DELIVERY_META]))
    splits = spark.createDataFrame([("a", "train"), ("b", "test"), ("c", "train")], "article_id string, split string")
    rows = feed.upsert(corpus, records, splits)
    assert {(r.article_id, r.origin, r.split) for r in rows.collect()} == {("a", "orig_val.txt", "train"), ("b", "f1", "test"), ("c", "f1", "train")}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Union")]
