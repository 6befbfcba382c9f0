"""Every named query with expected-result SQL returns the same rows as DuckDB on that SQL."""

import pytest

from summcorpus.plans import queries as q
from summcorpus.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same, duck, duck_rows, spark_rows

QUERIES = {
    "clean_headings": q.clean_headings_query,
    "section_type_lookup": q.section_type_lookup,
    "clean_abstracts": q.clean_abstracts,
    "join_sentences": q.join_sentences_query,
    "flatten_text": q.flatten_text,
    "drop_structure": q.drop_structure,
    "explode_sections": q.explode_sections,
    "annotate_corpus": q.annotate_corpus,
    "refresh_annotated_corpus": q.refresh_annotated_corpus,
    "selection_by_section_type": q.selection_by_section_type,
    "jsonl_roundtrip": q.jsonl_roundtrip,
    "token_budget_filter": q.token_budget_filter,
    "section_keyword_filter": q.section_keyword_filter,
    "filter_funnel": q.filter_funnel,
    "filter_log": q.filter_log,
    "budget_sweep": q.budget_sweep,
    "top_k_longest": q.top_k_longest,
    "budget_for_target_count": q.budget_for_target_count,
    "length_histogram": q.length_histogram,
    "exclude_keys": q.exclude_keys,
    "read_release_splits": q.read_release_splits,
    "write_release_splits": q.write_release_splits,
    "corpus_counts": q.corpus_counts,
    "sections_per_article": q.sections_per_article,
    "section_type_filter": q.section_type_filter,
    "dancer_ready_articles": q.dancer_ready_articles,
    "split_type_mix": q.split_type_mix,
    "section_type_coverage": q.section_type_coverage,
    "abstract_sentence_stats": q.abstract_sentence_stats,
    "empty_abstracts": q.empty_abstracts,
    "validate_articles": q.validate_articles,
    "section_alignment_check": q.section_alignment_check,
    "placeholder_density": q.placeholder_density,
    "duplicate_article_ids": q.duplicate_article_ids,
    "conflicting_duplicates": q.conflicting_duplicates,
    "origin_overlap": q.origin_overlap,
    "split_overlap_audit": q.split_overlap_audit,
    "heading_type_counts": q.heading_type_counts,
    "unmatched_headings": q.unmatched_headings,
    "keyword_hit_counts": q.keyword_hit_counts,
    "compression_ratio_stats": q.compression_ratio_stats,
    "annotation_gaps": q.annotation_gaps,
    "annotation_drift": q.annotation_drift,
    "profile_splits": q.profile_splits,
    "profile_section_splits": q.profile_section_splits,
    "scan_article_lines": q.scan_article_lines,
    "malformed_line_report": q.malformed_line_report,
    "ingest_deliveries": q.ingest_deliveries,
    "stream_ingest_deliveries": q.stream_ingest_deliveries,
    "upsert_corpus": q.upsert_corpus,
    "stream_upsert_corpus": q.stream_upsert_corpus,
    "stream_corpus_composition": q.stream_corpus_composition,
    "delivery_file_stats": q.delivery_file_stats,
    "latest_delivery_per_article": q.latest_delivery_per_article,
    "stream_delivery_counts": q.stream_delivery_counts,
    "stream_daily_sent_counts": q.stream_daily_sent_counts,
    "stream_dedup_deliveries": q.stream_dedup_deliveries,
    "stream_funnel": q.stream_funnel,
    "stream_annotate": q.stream_annotate,
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, got = spark_rows(QUERIES[name](spark, folder))
    want = duck_rows(duck(folder), EXPECTED_SQL[name], cols)
    assert_same(got, want, f"{name} at {scale}")


def test_every_expected_result_has_a_query():
    assert set(EXPECTED_SQL) == set(QUERIES)
