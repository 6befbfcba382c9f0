"""The command line runs the stages over JSON Lines files, one after another."""

import glob

from pyspark.sql import functions as F

from summcorpus.__main__ import main
from summcorpus.schemas import ARTICLE_COLUMNS, FLAT_SCHEMA
from summcorpus.sources.jsonl import read_splits
from summcorpus.sources.tables import read_table


def test_stages_from_the_command_line(spark, data_dir, tmp_path):
    raw = read_table(spark, f"{data_dir}/odd", "articles").where(F.col("origin") == "orig_train.txt").select(*ARTICLE_COLUMNS, F.concat(F.lit("10.1/"), "article_id").alias("doi"))
    raw.write.json(f"{tmp_path}/orig_train")
    w = str(tmp_path)
    assert main(["annotate", "--input", f"{w}/orig_train", "--output", f"{w}/counted"], spark) == 0
    assert main(["select", "--input", f"{w}/counted", "--output", f"{w}/selected", "--log", f"{w}/log", "--k", "20"], spark) == 0
    assert main(["split", "--input", f"{w}/selected", "--output", f"{w}/splits"], spark) == 0
    assert main(["flatten", "--input", f"{w}/splits", "--output", f"{w}/flat"], spark) == 0
    assert main(["profile", "--input", f"{w}/flat", "--output", f"{w}/profile"], spark) == 0
    flat = read_splits(spark, f"{w}/flat", FLAT_SCHEMA)
    assert flat.count() == 20
    assert spark.read.json(f"{w}/flat").where("doi = concat('10.1/', article_id)").count() == flat.where("article_id is not null").count()
    assert {r["split"] for r in flat.select("split").distinct().collect()} <= {"train", "validation", "test"}
    assert glob.glob(f"{w}/profile/reports/split=train/*.txt")
    assert len(spark.read.text(f"{w}/log").collect()) == 3
    assert main(["prepare", "--input", f"{w}/orig_train", "--output", f"{w}/prepared", "--k", "20"], spark) == 0
    assert read_splits(spark, f"{w}/prepared/flat", FLAT_SCHEMA).count() == 20
