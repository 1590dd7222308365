"""Tests that each deterministic query returns the same rows as its reference SQL."""

import pytest

from riskloom.queries import (
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    monitoring,
    monitoring_sql,
    operations,
    operations_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
    training_sets,
    training_sets_sql,
)
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    preparation.binarise_target: preparation_sql.DEFAULT_LABELS,
    preparation.fill_missing_features: preparation_sql.FILLED_FEATURES,
    preparation.text_features_to_numbers: preparation_sql.PARSED_TEXT_FEATURES,
    preparation.assemble_feature_vectors: preparation_sql.FEATURE_VECTORS,
    sampling.systematic_sample: sampling_sql.EVERY_TENTH_LOAN,
    profiling.table_shapes: profiling_sql.TABLE_SHAPES,
    profiling.first_loans: profiling_sql.FIRST_LOANS,
    profiling.column_kinds: profiling_sql.COLUMN_KINDS,
    profiling.column_counts: profiling_sql.COLUMN_COUNTS,
    profiling.target_value_counts: profiling_sql.LOSS_COUNTS,
    profiling.default_rates: profiling_sql.DEFAULT_RATES,
    profiling.discrete_value_counts: profiling_sql.DISCRETE_VALUE_COUNTS,
    profiling.production_feature_summary: profiling_sql.PRODUCTION_FEATURE_SUMMARY,
    profiling.single_feature_auc_top30: profiling_sql.TOP_FEATURES_BY_AUC,
    evaluation.roc_auc: evaluation_sql.AUC_BY_MODEL,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.score_histogram: evaluation_sql.SCORE_HISTOGRAMS,
    evaluation.prediction_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.auc_with_late_labels: evaluation_sql.LOGGED_AND_REVISED_AUC,
    evaluation.batch_auc_by_model: evaluation_sql.BATCH_QUALITY_BY_MODEL,
    evaluation.batch_roc_curves: evaluation_sql.BATCH_ROC_POINTS,
    evaluation.saved_model_importance: evaluation_sql.FEATURE_ABLATION_AUC,
    evaluation.staged_auc_best_iteration: evaluation_sql.STAGED_AUC,
    monitoring.quality_alerts: monitoring_sql.QUALITY_ALERTS,
    monitoring.model_ageing: monitoring_sql.MODEL_AGEING,
    monitoring.feature_shift_t_test: monitoring_sql.MEAN_SHIFT_TESTS,
    monitoring.batch_feature_shift: monitoring_sql.DAILY_FEATURE_SHIFT,
    monitoring.leak_report: monitoring_sql.LEAKAGE_REPORT,
    monitoring.auc_first_seen_vs_repeated: monitoring_sql.FIRST_SEEN_AND_REPEAT_AUC,
    deliveries.load_batch_files: deliveries_sql.ACCEPTED_LINES,
    deliveries.validate_batch_files: deliveries_sql.REJECTED_LINES,
    deliveries.infer_batch_schema: deliveries_sql.INFERRED_SCHEMA,
    training_sets.enrich_training_set: training_sets_sql.ENRICHED_ROWS,
    training_sets.upsert_training_set: training_sets_sql.MERGED_LOANS,
    training_sets.attach_labels: training_sets_sql.LABELLED_DELIVERIES,
    training_sets.unseen_batch_loans: training_sets_sql.UNSEEN_LOANS,
    operations.score_daily_batches: operations_sql.BATCH_PREDICTIONS,
    operations.backfill_run_log: operations_sql.BACKFILLED_LOG,
    streams.stream_score_loans: streams_sql.INFERENCE_TABLE,
    streams.stream_load_batch_files: streams_sql.FILE_ROW_COUNTS,
    streams.stream_upsert_training_set: streams_sql.TRAINING_TABLE,
    streams.stream_batch_arrivals: streams_sql.ARRIVAL_REPORT,
    streams.stream_attach_labels: streams_sql.LABELLED_LOANS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(query(spark, tables.folder), tables.sql(SQL_BY_QUERY[query]))
