"""Compare every exact-result query with its DuckDB reference on sample, edge-case and empty tables."""

import pytest

from cardsift.queries import (
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    sampling,
    sampling_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    ingestion.read_raw_csv: ingestion_sql.TYPED_CSV_ROWS,
    ingestion.load_raw_table: ingestion_sql.LOAD_TOTALS_BY_OBJECT,
    ingestion.raw_file_column_check: ingestion_sql.HEADER_CHECK,
    ingestion.infer_csv_types: ingestion_sql.INFERRED_TYPES,
    ingestion.merge_landed_txns: ingestion_sql.MERGED_HISTORY,
    ingestion.export_processed_csv: ingestion_sql.EXPORTED_FEATURE_ROWS,
    ingestion.export_raw_csv: ingestion_sql.CSV_ROUND_TRIP_TRANSACTIONS,
    quality.dedup_full_rows: quality_sql.DISTINCT_TRANSACTIONS,
    quality.dedup_ignoring_row_number: quality_sql.TRANSACTIONS_WITHOUT_REEXPORTS,
    quality.duplicate_profile: quality_sql.DUPLICATE_PROFILE,
    quality.training_input_profile: quality_sql.INPUT_PROFILE,
    quality.unusable_transactions: quality_sql.UNUSABLE_TRANSACTIONS,
    quality.class_counts: quality_sql.CLASS_COUNTS,
    quality.processed_split_audit: quality_sql.SPLIT_AUDIT,
    quality.train_serve_encoding_gaps: quality_sql.ENCODING_MISMATCHES,
    quality.validate_requests: quality_sql.REQUEST_VIOLATIONS,
    quality.payload_signature_check: quality_sql.SIGNATURE_CHECK,
    features.scaler_fit: features_sql.FITTED_SCALER,
    features.scaler_daily_refit: features_sql.DAILY_SCALERS,
    features.scaler_drift_by_month: features_sql.MONTHLY_DRIFT,
    features.standardize_holdout: features_sql.STANDARDIZED_HOLDOUT,
    features.category_vocabulary: features_sql.CATEGORY_VOCABULARY,
    features.onehot_learned_vocabulary: features_sql.HOLDOUT_INDICATORS,
    features.encode_training_features: features_sql.TRAINING_FEATURES,
    features.serving_features: features_sql.SERVING_FEATURES,
    features.enforce_feature_schema: features_sql.FEATURES_IN_SIGNATURE,
    features.enforce_payload_schema: inputs_sql.PAYLOAD_FEATURES,
    sampling.stratified_rank: sampling_sql.SHUFFLE_RANKS,
    sampling.stratified_folds: sampling_sql.FOLDS,
    sampling.minority_neighbours: sampling_sql.MINORITY_NEIGHBOURS,
    training.register_best_runs: training_sql.NEWLY_REGISTERED_RUNS,
    training.deploy_latest_model: training_sql.SERVING_RECORD,
    scoring.batch_score: scoring_sql.HOLDOUT_SCORES,
    scoring.forest_score: scoring_sql.FOREST_SCORES,
    scoring.score_as_of_version: scoring_sql.SCORES_AS_OF_REQUEST,
    scoring.score_payloads: scoring_sql.PAYLOAD_RESPONSES,
    scoring.rescore_after_deploy: scoring_sql.RESCORED_HOLDOUT,
    scoring.compare_model_versions: scoring_sql.VERSION_COMPARISON,
    scoring.evaluate_raw_files: scoring_sql.METRICS_BY_TEST_FILE,
    scoring.evaluate_test_split: scoring_sql.METRICS_BY_HELD_OUT_SPLIT,
    reporting.batch_inference_report: reporting_sql.SUMMARY_METRICS,
    reporting.classification_metrics: reporting_sql.FORMATTED_METRICS,
    reporting.confusion_matrix: reporting_sql.CONFUSION_MATRIX,
    reporting.predicted_label_share: reporting_sql.LABEL_DISTRIBUTION,
    reporting.fraud_by_category: reporting_sql.FRAUD_BY_CATEGORY,
    reporting.amount_box_stats: reporting_sql.BOX_STATISTICS,
    reporting.amount_outliers: reporting_sql.AMOUNT_OUTLIERS,
    reporting.metrics_by_category: reporting_sql.METRICS_BY_CATEGORY,
    reporting.metrics_by_day: reporting_sql.METRICS_BY_DAY,
    reporting.metrics_by_card: reporting_sql.METRICS_BY_CARD,
    reporting.threshold_sweep: reporting_sql.THRESHOLD_SWEEP,
    streams.stream_load_raw_files: streams_sql.LOAD_TOTALS_BY_DAY,
    streams.stream_dedup_txns: quality_sql.DISTINCT_TRANSACTIONS,
    streams.stream_scaler_stats: features_sql.FITTED_SCALER,
    streams.stream_score_requests: streams_sql.REQUEST_PREDICTIONS,
    streams.stream_daily_fraud_by_category: streams_sql.DAILY_FRAUD_BY_CATEGORY,
    streams.stream_card_alerts: streams_sql.CARD_ALERTS,
    streams.stream_running_metrics: streams_sql.METRICS_AFTER_CORRECTIONS,
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_QUERIES[query])
