"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder) and returns a DataFrame; run() writes
every stage's result to the shared folder and reads it back for the next one.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from summcorpus.llm.decontamination import contamination
from summcorpus.llm.language import UNDETERMINED, identify_languages, train_language_model
from summcorpus.llm.line_dedup import remove_repeated_lines
from summcorpus.llm.near_duplicates import keep_one_of_each
from summcorpus.llm.packing import pack_documents
from summcorpus.llm.queries import WORD_END, WORD_VOCABULARY
from summcorpus.sources.tables import read_table
from summcorpus.workspace import run_dir

#: A document stays if its likeliest language is at least this probable: below, no language stands out.
MIN_LANGUAGE_SCORE = 0.4


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents teach."""
    found = identify_languages(docs, train_language_model(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; a document that loses all its text goes."""
    cleaned = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return contamination(docs, read_table(spark, folder, "benchmark")).where(~F.col("contaminated")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's pieces stand in sequences of 4,096 tokens."""
    return pack_documents(docs, WORD_VOCABULARY, WORD_END, 4096)


STAGES = [
    ("language", keep_identified_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    path, docs = run_dir(spark, "pipeline"), read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
