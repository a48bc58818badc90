"""Mapping from built-in jobs to their reference SQL queries, for jobs that have one."""

from termloom.queries import (
    changes,
    changes_sql,
    dumps,
    dumps_sql,
    features,
    features_sql,
    matrices,
    matrices_sql,
    models,
    models_sql,
    records,
    records_sql,
    text,
    text_sql,
)

REFERENCE_SQL = {
    dumps.scan_tagged_records: dumps_sql.TAGGED_RECORDS,
    dumps.skipped_dump_text: dumps_sql.SKIPPED_TEXT,
    dumps.scan_raw_pages: dumps_sql.RAW_PAGES,
    dumps.scan_page_dump: dumps_sql.DUMP_PAGES,
    dumps.multi_revision_pages: dumps_sql.REVISION_COUNTS,
    dumps.audit_dump_files: dumps_sql.FILE_AUDIT,
    dumps.recover_cut_pages: dumps_sql.CUT_PAGES,
    dumps.featurize_all_variants: dumps_sql.VARIANT_FEATURES,
    dumps.dump_to_matrix: dumps_sql.DUMP_MATRIX,
    dumps.split_dump: dumps_sql.SPLIT_PAGES,
    records.resolve_redirects: records_sql.RESOLVED_REDIRECTS,
    matrices.search_documents: matrices_sql.SEARCH_RESULTS,
    records.parse_pages: records_sql.PAGE_FIELDS,
    records.page_id: records_sql.PAGE_IDS,
    records.page_title: records_sql.PAGE_TITLES,
    records.page_author: records_sql.PAGE_AUTHORS,
    records.page_timestamp: records_sql.PAGE_TIMESTAMPS,
    records.page_categories: records_sql.CATEGORY_LINKS,
    records.extract_first_match: records_sql.EDIT_FIELDS,
    records.validate_page_records: records_sql.RECORD_STATUS,
    records.latest_page_versions: records_sql.LATEST_VERSIONS,
    records.author_activity: records_sql.AUTHOR_ACTIVITY,
    records.category_sizes: records_sql.CATEGORY_SIZES,
    records.category_top_terms: records_sql.CATEGORY_TOP_TERMS,
    records.category_cooccurrence: records_sql.CATEGORY_OVERLAP,
    records.category_ancestors: records_sql.CATEGORY_ANCESTORS,
    records.category_rollup: records_sql.TOP_CATEGORIES,
    text.tokenize_default: text_sql.DEFAULT_TOKENS,
    text.tokenize_stem: text_sql.STEMMED_TOKENS,
    text.tokenize_stop: text_sql.CONTENT_TOKENS,
    text.tokenize_stem_stop: text_sql.CONTENT_STEMS,
    text.tokenize_custom: text_sql.WHITESPACE_TOKENS,
    text.distinct_doc_terms: text_sql.DISTINCT_TERMS,
    text.document_frequency: text_sql.DOCUMENT_FREQUENCIES,
    text.prune_rare_terms: text_sql.FREQUENT_TERMS,
    text.assign_term_ids: text_sql.VOCABULARY,
    text.terms_by_frequency: text_sql.TERM_RANKING,
    text.compare_analyzers: text_sql.ANALYZER_SIZES,
    text.stem_groups: text_sql.STEM_GROUPS,
    text.min_df_sweep: text_sql.THRESHOLD_SWEEP,
    features.build_vocabulary: text_sql.VOCABULARY,
    features.fit_and_encode: features_sql.OWN_ENCODING,
    features.encode_documents: features_sql.SAVED_ENCODING,
    features.featurize_custom_analyzer: features_sql.WORD_PAIR_ENCODING,
    features.featurize_body_text: features_sql.BODY_BAGS,
    features.featurize_documents: features_sql.DOCUMENT_TERM_COUNTS,
    features.scan_dictionary: features_sql.SAVED_VOCABULARY,
    features.write_dictionary: features_sql.CLEAN_LINES,
    features.df_by_term_id: features_sql.FREQUENCIES_BY_ID,
    features.drop_unknown_tokens: features_sql.KNOWN_TOKENS,
    features.decode_documents: features_sql.DECODED_DOCUMENTS,
    features.vocabulary_drift: features_sql.VOCABULARY_DRIFT,
    features.extend_dictionary: features_sql.EXTENDED_DICTIONARY,
    matrices.scan_encoded: matrices_sql.ENCODED_DOCUMENTS,
    matrices.write_encoded: matrices_sql.ENCODED_DOCUMENTS,
    matrices.scan_bags: matrices_sql.STORED_BAGS,
    matrices.write_bags: matrices_sql.STORED_BAGS,
    matrices.term_frequency: matrices_sql.TERM_COUNTS,
    matrices.unpack_bags: matrices_sql.STORED_PAIRS,
    matrices.encoded_to_bags: matrices_sql.BAGS_OF_ENCODED,
    matrices.feature_matrix: matrices_sql.MATRIX_ROWS,
    matrices.matrix_size: matrices_sql.MATRIX_SIZE,
    matrices.last_bag_per_doc: matrices_sql.COMPACTED_BAGS,
    matrices.replaced_bags: matrices_sql.REPLACED_BAGS,
    matrices.validate_stored_bags: matrices_sql.INVALID_BAGS,
    matrices.recode_matrix: matrices_sql.REMAPPED_BAGS,
    matrices.stem_matrix: matrices_sql.STEMMED_BAGS,
    matrices.migrate_bags: matrices_sql.MIGRATED_BAGS,
    matrices.inverted_index: matrices_sql.INVERTED_INDEX,
    matrices.export_sparse_matrix: matrices_sql.MATRIX_TRIPLES,
    matrices.tfidf_weights: matrices_sql.TFIDF_WEIGHTS,
    matrices.top_terms_per_document: matrices_sql.DOCUMENT_TOP_TERMS,
    matrices.term_cooccurrence: matrices_sql.TERM_PAIRS,
    matrices.select_terms: matrices_sql.INDICATIVE_TERMS,
    matrices.sort_vectors: matrices_sql.VECTOR_ORDER,
    matrices.distinct_vectors: matrices_sql.VECTOR_GROUPS,
    changes.merge_page_updates: changes_sql.MERGED_PAGES,
    changes.update_document_frequency: changes_sql.FREQUENCY_CHANGES,
    changes.refresh_bags: changes_sql.REFRESHED_BAGS,
    changes.stream_dump_ingest: changes_sql.INGESTED_PAGES,
    changes.stream_vocabulary: changes_sql.PUBLISHED_TERMS,
    changes.stream_encode_bags: changes_sql.UPDATE_BAGS,
    changes.stream_feature_matrix: changes_sql.CURRENT_MATRIX,
    changes.stream_daily_coverage: changes_sql.DAILY_COVERAGE,
    changes.stream_cluster_assignment: changes_sql.UPDATE_ASSIGNMENTS,
    models.assign_clusters: models_sql.ASSIGNMENTS,
    models.kmeans_from_start: models_sql.REFINED_ASSIGNMENTS,
    models.cluster_top_terms: models_sql.CLUSTER_TOP_TERMS,
    models.cluster_exemplars: models_sql.CLUSTER_EXEMPLARS,
    models.cluster_category_agreement: models_sql.CLUSTER_CATEGORY_AGREEMENT,
    models.naive_bayes_categories: models_sql.NAIVE_BAYES_PREDICTIONS,
    models.held_out_categories: models_sql.HELD_OUT_PREDICTIONS,
}
