"""Check that every built-in query expressible in plain SQL returns the same rows as its DuckDB reference query."""

import pytest

from flowlens.plans import (
    cleaning,
    cleaning_sql,
    csv_files,
    csv_files_sql,
    features,
    features_sql,
    messages,
    messages_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from flowlens.session import temporary_conf
from tests.support import assert_same_rows, run_sql

BATCH_QUERIES = {
    csv_files.csv_scan_flows: csv_files_sql.CSV_SCAN_FLOWS_SQL,
    csv_files.csv_excluded_line_counts: csv_files_sql.CSV_EXCLUDED_LINE_COUNTS_SQL,
    csv_files.csv_infer_schema: csv_files_sql.CSV_INFER_SCHEMA_SQL,
    csv_files.column_roles: csv_files_sql.COLUMN_ROLES_SQL,
    csv_files.check_required_columns: csv_files_sql.CHECK_REQUIRED_COLUMNS_SQL,
    csv_files.flow_export: csv_files_sql.FLOW_EXPORT_SQL,
    messages.json_decode_flows: messages_sql.JSON_DECODE_FLOWS_SQL,
    messages.fill_defaults: messages_sql.FILL_DEFAULTS_SQL,
    cleaning.find_missing_rows: cleaning_sql.MISSING_ROWS_SQL,
    cleaning.drop_missing: cleaning_sql.DROP_MISSING_SQL,
    cleaning.complete_rows: cleaning_sql.COMPLETE_ROWS_SQL,
    cleaning.missing_by_column: cleaning_sql.MISSING_BY_COLUMN_SQL,
    cleaning.cleaning_row_counts: cleaning_sql.CLEANING_ROW_COUNTS_SQL,
    cleaning.binarize_label: cleaning_sql.BINARIZE_LABEL_SQL,
    profiles.class_counts: profiles_sql.CLASS_COUNTS_SQL,
    profiles.relabelled_class_counts: profiles_sql.RELABELLED_CLASS_COUNTS_SQL,
    profiles.binary_class_counts: profiles_sql.BINARY_CLASS_COUNTS_SQL,
    profiles.application_counts: profiles_sql.APPLICATION_COUNTS_SQL,
    profiles.preview_flows: profiles_sql.PREVIEW_FLOWS_SQL,
    profiles.box_stats: profiles_sql.BOX_STATS_SQL,
    profiles.box_stats_scaled: profiles_sql.BOX_STATS_SCALED_SQL,
    features.string_index: features_sql.STRING_INDEX_SQL,
    features.string_index_keep: features_sql.STRING_INDEX_KEEP_SQL,
    features.label_index: features_sql.LABEL_INDEX_SQL,
    features.assemble_features: features_sql.ASSEMBLE_FEATURES_SQL,
    features.scaler_statistics: features_sql.SCALER_STATISTICS_SQL,
    features.standard_scale: features_sql.STANDARD_SCALE_SQL,
    scoring.score_flows: scoring_sql.SCORE_FLOWS_SQL,
    scoring.export_detectors: scoring_sql.EXPORT_DETECTORS_SQL,
    scoring.anomalies_by_application: scoring_sql.ANOMALIES_BY_APPLICATION_SQL,
    scoring.detector_accuracy: scoring_sql.DETECTOR_ACCURACY_SQL,
    scoring.detector_weighted_f1: scoring_sql.DETECTOR_WEIGHTED_F1_SQL,
    scoring.detection_by_attack_type: scoring_sql.DETECTION_BY_ATTACK_TYPE_SQL,
    scoring.missing_statistics_impact: scoring_sql.MISSING_STATISTICS_IMPACT_SQL,
    scoring.train_serve_feature_shift: scoring_sql.TRAIN_SERVE_FEATURE_SHIFT_SQL,
}
STREAMING_QUERIES = {
    streams.stream_flow_features: streams_sql.STREAM_FLOW_FEATURES_SQL,
    streams.stream_detect_from_packets: streams_sql.STREAM_DETECT_FROM_PACKETS_SQL,
    streams.stream_ingest: streams_sql.STREAM_INGEST_SQL,
    streams.stream_archive_flows: streams_sql.STREAM_ARCHIVE_FLOWS_SQL,
    streams.stream_score: streams_sql.STREAM_SCORE_SQL,
    streams.stream_score_to_console: streams_sql.STREAM_SCORE_SQL,
    streams.stream_score_from_latest: streams_sql.STREAM_SCORE_FROM_LATEST_SQL,
    streams.stream_score_model_rollover: streams_sql.STREAM_SCORE_MODEL_ROLLOVER_SQL,
    streams.stream_verdict_counts: streams_sql.STREAM_VERDICT_COUNTS_SQL,
    streams.stream_detector_metrics: streams_sql.STREAM_DETECTOR_METRICS_SQL,
    streams.stream_fill_counts: streams_sql.STREAM_FILL_COUNTS_SQL,
}


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_batch_query_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(BATCH_QUERIES[query], data_dir))


@pytest.mark.parametrize("query", BATCH_QUERIES | STREAMING_QUERIES)
def test_query_matches_sql_on_tables_with_nulls_and_duplicates(spark, odd_dir, query):
    assert_same_rows(
        query(spark, odd_dir),
        run_sql((BATCH_QUERIES | STREAMING_QUERIES)[query], odd_dir),
    )


@pytest.mark.parametrize("query", STREAMING_QUERIES)
def test_stream_matches_sql_across_restarts_in_any_time_zone(spark, data_dir, query):
    with temporary_conf(spark, "spark.sql.session.timeZone", "Asia/Kathmandu"):
        assert_same_rows(
            query(spark, data_dir, deliveries=3),
            run_sql(STREAMING_QUERIES[query], data_dir),
        )
