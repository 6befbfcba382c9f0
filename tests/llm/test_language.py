"""Language identification on the given documents and on made-up texts without letters."""

from pyspark.sql import functions as F

from summcorpus.llm.language import held_out, identify_languages, train_language_model
from summcorpus.sources.tables import read_table


def test_held_out_documents_and_odd_texts(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = train_language_model(docs)
    found = identify_languages(docs, model).where(held_out() & F.col("lang").isNotNull() & (F.col("lang_pred") != "und"))
    right, all_ = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert all_ > 100 and right >= 0.95 * all_
    odd = [None, "", "12 345", "² ½ ① Ⅷ", "_ !?", "a" * 300_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(rows, model).collect()}
    assert all(got[i] == ("und", 0.0) for i in range(5)) and got[5][0] in model.languages
    assert identify_languages(rows.limit(0), model).collect() == []
