"""Named queries over the text tables of a folder: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from summcorpus.llm.decontamination import contamination
from summcorpus.llm.language import held_out, identify_languages, train_language_model
from summcorpus.llm.licenses import detect_licenses
from summcorpus.llm.line_dedup import remove_repeated_lines
from summcorpus.llm.near_duplicates import near_duplicates
from summcorpus.llm.packing import pack_documents
from summcorpus.llm.simhash import simhash_duplicates
from summcorpus.llm.surrogates import replace_personal_data
from summcorpus.llm.token_files import read_token_files, token_checksums, write_token_files
from summcorpus.sources.tables import read_table
from summcorpus.workspace import run_dir

#: Vocabulary files, looked up in TOKENIZER_DIR, and the id that ends a document under each.
BYTE_VOCABULARY, BYTE_END = "byte_bpe_50k.json", 2
WORD_VOCABULARY, WORD_END = "word_bpe_49k.json", 1
#: Surrogates of the named query; a corpus to be published needs a key of its own that is kept secret.
SURROGATE_KEY = "summcorpus"


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return, read back, where each starts, its length and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, BYTE_VOCABULARY, BYTE_END)
    return token_checksums(read_token_files(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), WORD_VOCABULARY, WORD_END, 4096)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    found = detect_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, folder, "documents"), SURROGATE_KEY)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, and whether it was held out when the model was trained."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, train_language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "near_items", "contaminated")


def documents_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document it is linked with."""
    return simhash_duplicates(read_table(spark, folder, "documents"))
