"""Each ready-made query against its DuckDB statement over the same Parquet tables (sf0.001)."""

from __future__ import annotations

import os

import pytest

from collocate.queries import analysis, judgments, language, loads, records, scores, streams, variants
from tests.sqlcheck import assert_same

CASES = [
    (records.ingest_ngrams, records.INGEST_NGRAMS_SQL),
    (records.malformed_line_quarantine, records.MALFORMED_LINE_QUARANTINE_SQL),
    (records.split_bigrams, records.SPLIT_BIGRAMS_SQL),
    (records.record_rule_audit, records.RECORD_RULE_AUDIT_SQL),
    (records.min_length_filter, records.MIN_LENGTH_FILTER_SQL),
    (records.symbol_filter, records.SYMBOL_FILTER_SQL),
    (records.stopword_filter_eng, records.STOPWORD_FILTER_ENG_SQL),
    (records.stopword_filter_heb, records.STOPWORD_FILTER_HEB_SQL),
    (records.decade_bucket, records.DECADE_BUCKET_SQL),
    (records.rule_drop_totals, records.RULE_DROP_TOTALS_SQL),
    (records.stopword_hit_counts, records.STOPWORD_HIT_COUNTS_SQL),
    (records.yearly_totals, records.YEARLY_TOTALS_SQL),
    (scores.pair_counts, scores.PAIR_COUNTS_SQL),
    (scores.first_word_counts, scores.FIRST_WORD_COUNTS_SQL),
    (scores.second_word_counts, scores.SECOND_WORD_COUNTS_SQL),
    (scores.decade_totals, scores.DECADE_TOTALS_SQL),
    (scores.pair_statistics, scores.PAIR_STATISTICS_SQL),
    (scores.pmi_scores, scores.PMI_SCORES_SQL),
    (scores.npmi_scores, scores.NPMI_SCORES_SQL),
    (scores.decade_npmi_sum, scores.DECADE_NPMI_SUM_SQL),
    (scores.relative_npmi_scores, scores.RELATIVE_NPMI_SCORES_SQL),
    (scores.collocation_filter, scores.COLLOCATION_FILTER_SQL),
    (scores.extract_collocations_eng, scores.EXTRACT_COLLOCATIONS_ENG_SQL),
    (scores.extract_collocations_heb, scores.EXTRACT_COLLOCATIONS_HEB_SQL),
    (scores.order_collocations, scores.ORDER_COLLOCATIONS_SQL),
    (scores.distinct_scores, scores.DISTINCT_SCORES_SQL),
    (scores.decade_summary, scores.DECADE_SUMMARY_SQL),
    (scores.top_collocations_per_decade, scores.TOP_COLLOCATIONS_PER_DECADE_SQL),
    (scores.collocations_both_languages, scores.COLLOCATIONS_BOTH_LANGUAGES_SQL),
    (analysis.collocation_decade_span, analysis.COLLOCATION_DECADE_SPAN_SQL),
    (analysis.emerging_collocations, analysis.EMERGING_COLLOCATIONS_SQL),
    (analysis.npmi_change_between_decades, analysis.NPMI_CHANGE_BETWEEN_DECADES_SQL),
    (analysis.collocation_overlap_between_decades, analysis.COLLOCATION_OVERLAP_BETWEEN_DECADES_SQL),
    (analysis.reversed_pair_scores, analysis.REVERSED_PAIR_SCORES_SQL),
    (analysis.collocation_word_chains, analysis.COLLOCATION_WORD_CHAINS_SQL),
    (analysis.top_first_word_collocates, analysis.TOP_FIRST_WORD_COLLOCATES_SQL),
    (analysis.word_frequency_by_decade, analysis.WORD_FREQUENCY_BY_DECADE_SQL),
    (analysis.vocabulary_size_per_decade, analysis.VOCABULARY_SIZE_PER_DECADE_SQL),
    (analysis.dominant_first_words, analysis.DOMINANT_FIRST_WORDS_SQL),
    (analysis.case_variant_words, analysis.CASE_VARIANT_WORDS_SQL),
    (analysis.unicode_variant_words, analysis.UNICODE_VARIANT_WORDS_SQL),
    (analysis.similar_words_per_decade, analysis.SIMILAR_WORDS_PER_DECADE_SQL),
    (loads.load_dedup, loads.LOAD_DEDUP_SQL),
    (loads.load_validation_quarantine, loads.LOAD_VALIDATION_QUARANTINE_SQL),
    (loads.shard_load_audit, loads.SHARD_LOAD_AUDIT_SQL),
    (loads.extract_collocations_from_loads, loads.EXTRACT_COLLOCATIONS_FROM_LOADS_SQL),
    (loads.incremental_pair_count_merge, loads.INCREMENTAL_PAIR_COUNT_MERGE_SQL),
    (judgments.judged_pair_majority, judgments.JUDGED_PAIR_MAJORITY_SQL),
    (judgments.lexicon_precision_recall, judgments.LEXICON_PRECISION_RECALL_SQL),
    (judgments.tune_threshold_against_judgments, judgments.TUNE_THRESHOLD_AGAINST_JUDGMENTS_SQL),
    (judgments.validate_run_requests, judgments.VALIDATE_RUN_REQUESTS_SQL),
    (judgments.collocations_per_run_request, judgments.COLLOCATIONS_PER_RUN_REQUEST_SQL),
    (variants.extract_collocations_by_year, variants.EXTRACT_COLLOCATIONS_BY_YEAR_SQL),
    (variants.extract_collocations_case_folded, variants.EXTRACT_COLLOCATIONS_CASE_FOLDED_SQL),
    (variants.resume_staged_collocations, variants.RESUME_STAGED_COLLOCATIONS_SQL),
    (variants.convert_corpus_to_parquet, variants.CONVERT_CORPUS_TO_PARQUET_SQL),
    (variants.stage_tables_roundtrip, scores.RELATIVE_NPMI_SCORES_SQL),
    (variants.extract_collocations_from_typed, variants.EXTRACT_COLLOCATIONS_FROM_TYPED_SQL),
    (variants.collocation_report_roundtrip, scores.EXTRACT_COLLOCATIONS_ENG_SQL),
    (analysis.word_collocate_shift, analysis.WORD_COLLOCATE_SHIFT_SQL),
    (analysis.pair_frequency_timeline, analysis.PAIR_FREQUENCY_TIMELINE_SQL),
    (language.bigram_language_model, language.BIGRAM_LANGUAGE_MODEL_SQL),
    (language.decade_keywords, language.DECADE_KEYWORDS_SQL),
    (language.likely_misprints, language.LIKELY_MISPRINTS_SQL),
    (language.phrase_variants_per_decade, language.PHRASE_VARIANTS_PER_DECADE_SQL),
    (language.reconcile_corpus_with_loads, language.RECONCILE_CORPUS_WITH_LOADS_SQL),
    (language.compare_association_measures, language.COMPARE_ASSOCIATION_MEASURES_SQL),
    (streams.streaming_pair_counts, streams.STREAMING_PAIR_COUNTS_SQL),
    (streams.streaming_decade_totals, streams.STREAMING_DECADE_TOTALS_SQL),
    (streams.streaming_load_volume_hourly, streams.STREAMING_LOAD_VOLUME_HOURLY_SQL),
    (streams.streaming_invalid_load_counts, streams.STREAMING_INVALID_LOAD_COUNTS_SQL),
    (streams.streaming_collocation_refresh, streams.STREAMING_COLLOCATION_REFRESH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same(query(spark, folder), folder, sql)
