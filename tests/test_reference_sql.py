"""Each job with reference SQL returns what the SQL states, on the small
tables and on the smallest ones."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from voxscreen.plans import evaluation, features, quality, splits, uploads

CASES = [
    (uploads.submission_check, uploads.SUBMISSION_STATUS_SQL),
    (uploads.verdict_label, uploads.LINE_VERDICTS_SQL),
    (uploads.first_row_verdict, uploads.FIRST_ROW_VERDICTS_SQL),
    (uploads.prediction_coverage, uploads.PREDICTION_COVERAGE_SQL),
    (uploads.first_row_disagreement, uploads.FIRST_ROW_DISAGREEMENT_SQL),
    (uploads.person_verdicts, uploads.PERSON_VERDICTS_SQL),
    (uploads.predictions_by_file_name, uploads.PREDICTIONS_BY_NAME_SQL),
    (evaluation.roc_auc, evaluation.PAIRWISE_AUC_SQL),
    (evaluation.weighted_f1, evaluation.WEIGHTED_F1_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.log_loss, evaluation.LOG_LOSS_SQL),
    (evaluation.metrics_by_model, evaluation.MEASURES_BY_MODEL_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.roc_curve, evaluation.ROC_POINTS_SQL),
    (quality.dedupe_recordings, quality.RECORDING_COPIES_SQL),
    (quality.subject_label_conflicts, quality.SUBJECT_LABEL_CONFLICTS_SQL),
    (quality.split_leakage_check, quality.SPLIT_LEAKAGE_SQL),
    (quality.class_balance_by_split, quality.CLASS_BALANCE_SQL),
    (quality.hand_edited_rows, quality.HAND_EDITED_SQL),
    (splits.subject_split, splits.SUBJECT_SIDES_SQL),
    (splits.fold_assign, splits.TRAINING_FOLDS_SQL),
    (splits.materialize_split, splits.KEYED_SPLIT_SQL),
    (features.features_except_label, features.FEATURE_COLUMNS_SQL),
    (features.label_cast, features.LABEL_CAST_SQL),
    (features.string_index, features.SITE_RANKS_SQL),
    (features.polynomial_expand, features.BASELINE_POLYNOMIAL_SQL),
    (features.minmax_fit, features.FEATURE_BOUNDS_SQL),
    (features.constant_features, features.CONSTANT_FEATURES_SQL),
    (features.one_hot, features.SITE_VECTORS_SQL),
    (features.encode_categoricals, features.CATEGORICAL_INDICATORS_SQL),
    (features.encode_columns, features.PART_INDICATORS_SQL),
    (features.assemble_features, features.ASSEMBLED_ROWS_SQL),
    (features.features_by_name, features.EXPORT_LIST_ENTRIES_SQL),
    (features.minmax_scale, features.SCALED_LINES_SQL),
    (quality.measurement_null_audit, quality.MEASUREMENT_NULLS_SQL),
    (quality.quarantine_invalid_rows, quality.INVALID_RECORDINGS_SQL),
    (uploads.intake_uploads, uploads.INTAKE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)

CASES_ADDED = [(uploads.field_accuracy, uploads.FIELD_ACCURACY_SQL),
               (evaluation.calibration_by_model, evaluation.CALIBRATION_SQL),
               (features.upload_drift, features.UPLOAD_DRIFT_SQL)]


@pytest.mark.parametrize("job,sql", CASES_ADDED, ids=[c[0].__name__ for c in CASES_ADDED])
def test_added_job_matches_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same(job(spark, folder), duck(folder), sql)
