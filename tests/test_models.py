"""Held-out accuracy of the learned helpers."""

from pyspark.sql import functions as F

from summcorpus.functions.text import join_sentences
from summcorpus.operators.models import COUNT_FEATURES, calibrate_counts, count_features, predict_section_types
from summcorpus.plans import stages
from summcorpus.sources.tables import read_table


def test_section_types_on_held_out_splits(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.1", "section_rows")
    out = predict_section_types(rows)
    assert out.count() == rows.where(F.col("split") != "train").count()
    assert out.where(F.col("predicted").isNull()).count() == 0
    acc = {r["split"]: r["acc"] for r in out.where(F.col("section_id").isNotNull()).groupBy("split").agg(
        F.avg((F.col("predicted") == F.col("section_id")).cast("double")).alias("acc")).collect()}
    assert acc["validation"] >= 0.85 and acc["test"] >= 0.85, acc
    again = predict_section_types(rows)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_sections_without_heading_are_told_apart_by_their_text(spark):
    # Made-up sections: the heading is missing in the held-out rows, and one row has no text either.
    types = {"m": "we measure samples", "r": "the table shows gains", "c": "future work remains"}
    rows = [(f"a{i}", "train", t, "heading", [f"{text} {i}"], None) for i in range(30) for t, text in types.items()]
    rows += [(t, "test", None, name, [text], None) for (t, text), name in zip(types.items(), (None, "", "3."))] + [("none", "test", None, None, None, None)]
    frame = spark.createDataFrame(rows, "article_id string, split string, section_id string, section_name string, section_text array<string>, summary array<string>")
    got = {r.article_id: r.predicted for r in predict_section_types(frame).collect()}
    assert got.pop("none") in types and got == {t: t for t in types}


def test_calibration_on_held_out_fifth(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    arts = read_table(spark, folder, "articles")
    logged = stages.logged_counts(read_table(spark, folder, "annotation_log")).select(
        F.col("_log_id").alias("article_id"), F.col("_led").alias("led_tokens"), F.col("_px").alias("px_tokens"))
    features = count_features(arts.select("article_id", join_sentences("article_text").alias("body")))
    features = features.groupBy("article_id").agg(*[F.first(c).alias(c) for c in COUNT_FEATURES])
    logged = logged.join(features.select("article_id"), "article_id", "left_semi")
    fold = F.pmod(F.xxhash64("article_id"), F.lit(5))
    est = calibrate_counts(features, logged.where(fold != 0))
    held = logged.where(fold == 0).join(est.select("article_id", F.col("led_tokens").alias("el"), F.col("px_tokens").alias("ep")), "article_id")
    r = held.agg(F.median(F.abs(F.col("el") - F.col("led_tokens")) / F.col("led_tokens")).alias("led"),
                 F.median(F.abs(F.col("ep") - F.col("px_tokens")) / F.col("px_tokens")).alias("px"),
                 F.count(F.lit(1)).alias("n")).first()
    assert r["n"] >= 20
    assert r["led"] <= 0.05 and r["px"] <= 0.05, r
