"""Stage 5 report lines: order, labels and number formats; section mode adds four lines."""

import glob

from summcorpus.plans import stages

SCHEMA = ("article_id string, split string, section_id string, section_name string, section_text array<string>, "
          "summary array<string>")


def test_report_lines_layout(spark, tmp_path):
    rows = [("a", "train", "i", "Intro", ["<S> x y </S>"], ["<S> s </S>"]),
            ("a", "train", "m", "Methods", ["z"], ["<S> s </S>"]),
            ("b", "train", "c", "Conclusion", ["q r s t"], None),
            ("c", "test", "l", "Related", ["w"], ["t"])]
    df = spark.createDataFrame(rows, SCHEMA)
    stats_df, lines = stages.run_profile(spark, df, "summary", "section_text", str(tmp_path), by_section=True)
    train = [r["line"] for r in lines.where("split = 'train'").orderBy("position").collect()]
    assert len(train) == 36
    assert train[:6] == [
        "Total entries:3",
        "Distinct article_ids:2",
        "Avg number of sections per article:1.5",
        "Standard deviation of sections per article:0.7071067811865476",
        "Min number of sections per article:1",
        "Max number of sections per article:2",
    ]
    assert train[6] == "LED: Avg Summary Tokens:" + repr((3 + 3 + 2) / 3)
    assert train[7] == "LED: Median Summary Tokens:3.0"
    assert train[11].startswith("LED: Avg Text Tokens:")
    assert train[16].startswith("Pegasus-X: Avg Summary Tokens:")
    assert train[35].startswith("Pegasus: Max Text Tokens:")
    test = [r["line"] for r in lines.where("split = 'test'").orderBy("position").collect()]
    assert len(test) == 36 and test[0] == "Total entries:0" and test[2] == "Avg number of sections per article:nan"
    assert test[5] == "Max number of sections per article:nan" and test[10] == "LED: Max Summary Tokens:nan"
    reports = glob.glob(f"{tmp_path}/reports/split=train/*.txt")
    text = "".join(open(p).read() for p in reports).splitlines()
    assert text == train


def test_plain_report_has_32_lines_and_nan_deviation(spark, tmp_path):
    rows = [("a", "validation", None, None, ["one two"], ["<S> s </S>"])]
    df = spark.createDataFrame(rows, SCHEMA).drop("section_id")
    _, lines = stages.run_profile(spark, df, "summary", "section_text", str(tmp_path))
    got = [r["line"] for r in lines.orderBy("position").collect()]
    assert len(got) == 32
    assert got[4] == "LED: Standard deviation Summary Tokens:nan"
    assert got[5] == "LED: Min Summary Tokens:3"
