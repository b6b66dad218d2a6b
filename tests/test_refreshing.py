"""Retraining: what is released, and what changes for uploads."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import data_dir
from voxscreen.operators.training import holdout_auc
from voxscreen.plans import refreshing, training
from voxscreen.plans.common import voice, voice_features
from voxscreen.sources.models import load_model, model_in_service, release_model


def test_report(spark):
    folder = data_dir("sf0.1")
    r = refreshing.refresh_model(spark, folder).first()
    rows = training.training_rows(spark, folder)
    counts = {s["side"]: s["count"] for s in rows.groupBy("side").count().collect()}
    early = duck(folder).sql("SELECT DISTINCT recording_id FROM voice_train WHERE recorded_at < '2026-06-01'").df()["recording_id"].tolist()
    assert (r.n_new, r.n_test) == (counts["train"], counts["test"])
    assert r.n_old == rows.where("side = 'train'").where(F.col("recording_id").isin(early)).count() < r.n_new
    assert r.old_auc >= 0.75 and r.new_auc >= 0.75 and r.published == (r.new_auc >= r.old_auc)
    assert 0 <= r.n_changed <= r.n_uploads / 4 and r.n_uploads > 10


def test_a_worse_model_stays_out_of_service(spark, scratch_dir):
    folder = data_dir("sf0.1")
    features, settings, service = voice_features(voice(spark, folder)), training.logistic_settings(spark, folder), f"{scratch_dir}/service"
    rows = training.training_rows(spark, folder)
    train, test = rows.where("side = 'train'"), rows.where("side = 'test'")
    # made-up labels: the opposite of the diagnosis gives a model that is surely worse
    label = rows.schema["label"].metadata
    wrong = train.withColumn("label", (1 - F.col("label")).alias("label", metadata=label))
    assert model_in_service(spark, service) is None
    refreshing.train_model(train, features, settings, f"{scratch_dir}/good")
    release_model(spark, service, f"{scratch_dir}/good")
    worse = refreshing.refresh(service, wrong, test, features, settings, f"{scratch_dir}/bad")
    assert worse.new_auc < 0.5 < worse.old_auc and not worse.published
    assert model_in_service(spark, service) == f"{scratch_dir}/good"
    same = refreshing.refresh(service, train, test, features, settings, f"{scratch_dir}/again")
    assert same.published and same.new_auc == pytest.approx(same.old_auc)
    assert model_in_service(spark, service) == f"{scratch_dir}/again"
    none = refreshing.refresh(service, train.limit(0), test, features, settings, f"{scratch_dir}/none")
    assert none.new is None and not none.published and model_in_service(spark, service) == f"{scratch_dir}/again"
    assert holdout_auc(PipelineModel(stages=load_model(f"{scratch_dir}/bad").stages[1:]), test) == pytest.approx(worse.new_auc)

    lines, uploads = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("upload_rows", "uploads"))
    found = refreshing.first_line_verdicts(lines, uploads, features, same.old, worse.new).collect()
    assert len({r.upload_id for r in found}) == len(found) > 10
    assert {r.old_verdict for r in found} | {r.new_verdict for r in found} <= {"negative", "positive"}
    assert any(r.old_verdict != r.new_verdict for r in found)
