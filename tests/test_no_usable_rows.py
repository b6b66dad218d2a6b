"""Jobs on tables where no recording can be fitted (every row misses a
measurement) return empty or null results instead of failing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from voxscreen.plans import evaluation, features, quality, training, uploads


@pytest.fixture(scope="module")
def unusable_folder(spark, tmp_path_factory):
    source = data_dir("sf0.01")
    target = str(tmp_path_factory.mktemp("unusable"))
    for name in ("voice_train", "upload_rows"):
        # Made-up damage for the test: one measurement blanked in every row.
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        df.withColumn("ppe", F.lit(None).cast("double")).write.parquet(os.path.join(target, f"{name}.parquet"))
    for name in ("uploads", "tuning_grid", "feature_lists", "row_predictions", "test_scores"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(
            os.path.join(target, f"{name}.parquet"))
    return target


def test_reports_have_zero_counts(spark, unusable_folder):
    report = training.holdout_report(spark, unusable_folder).first()
    assert report["n_test"] == 0 and report["auc"] is None
    trained = training.train_logistic(spark, unusable_folder).first()
    assert (trained["n_train"], trained["n_test"], trained["test_auc"]) == (0, 0, None)


def test_fits_without_rows_are_empty(spark, unusable_folder):
    assert features.pca_fit(spark, unusable_folder).count() == 0
    assert features.pca_project(spark, unusable_folder).count() == 0
    assert training.logistic_fit(spark, unusable_folder).count() == 0


def test_scoring_without_a_model(spark, unusable_folder):
    assert uploads.batch_score(spark, unusable_folder).count() == 0
    verdicts = uploads.score_upload_verdicts(spark, unusable_folder).collect()
    assert verdicts and all(r["probability"] is None and r["verdict"] is None for r in verdicts)
    assert evaluation.evaluate_saved(spark, unusable_folder).first()["n"] == 0


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    source = data_dir("sf0.01")
    target = str(tmp_path_factory.mktemp("empty"))
    for name in ("voice_train", "upload_rows", "uploads"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).where(F.lit(False)).write.parquet(
            os.path.join(target, f"{name}.parquet"))
    return target


def test_partitioned_outputs_of_empty_tables(spark, empty_folder):
    assert features.assemble_features(spark, empty_folder).count() == 0
    assert quality.quarantine_invalid_rows(spark, empty_folder).count() == 0
    assert uploads.intake_uploads(spark, empty_folder).count() == 0
