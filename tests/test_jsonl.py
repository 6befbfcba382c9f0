"""JSON Lines sinks and split readers keep every value, including odd ones."""

import glob
import tempfile

from summcorpus.schemas import ARTICLE_SCHEMA
from summcorpus.sources.jsonl import read_jsonl, read_named_splits, write_jsonl
from tests.compare import assert_same, spark_rows

# Made-up records with the shapes that break naive round trips.
ROWS = [
    ("0704.0001", ["a .", None, ""], [], None, ["Intro:", None], [["a ."], None, []]),
    ("0704.0002", None, None, "x", None, None),
    (" 0704.0003 ", ["ünïcode — 😀", "  spaced  "], ["<S> s </S>"], None, [], [[]]),
]


def test_single_file_output_round_trips(spark):
    out = tempfile.mkdtemp(prefix="jsonl-")
    df = spark.createDataFrame(ROWS, ARTICLE_SCHEMA).repartition(3)
    write_jsonl(df, f"{out}/one", num_files=1)
    assert len(glob.glob(f"{out}/one/part-*")) == 1
    _, got = spark_rows(read_jsonl(spark, f"{out}/one"))
    _, want = spark_rows(df)
    assert_same(got, want, "single file")


def test_named_splits_read_as_one_table(spark):
    out = tempfile.mkdtemp(prefix="named-")
    df = spark.createDataFrame(ROWS, ARTICLE_SCHEMA)
    write_jsonl(df.limit(2), f"{out}/train.json")
    write_jsonl(df, f"{out}/test.json")
    both = read_named_splits(spark, {"train": f"{out}/train.json", "test": f"{out}/test.json"})
    counts = {r["split"]: r["count"] for r in both.groupBy("split").count().collect()}
    assert counts == {"train": 2, "test": 3}
    assert set(both.columns) == set(ARTICLE_SCHEMA.fieldNames()) | {"split"}
