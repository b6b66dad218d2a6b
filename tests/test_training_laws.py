"""Laws of the training and export jobs, checked on the small tables:
a brute-force NumPy export, exact model round trips, speaker-wise splits,
fold scores against their means, and the choice of the best family."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from voxscreen.columns import LINE_KEY
from voxscreen.functions.checks import all_present
from voxscreen.operators import features as feat
from voxscreen.operators.training import training_frame
from voxscreen.plans import features, training
from voxscreen.plans.common import voice, voice_features
from voxscreen.sources.tables import read_table


def test_export_distinct_matches_numpy(spark, sf001):
    entries = (read_table(spark, sf001, "feature_lists").where(F.col("list_name") == "component_export")
               .orderBy("position").collect())
    names = []
    for r in entries:
        if r["feature_name"] not in names:
            names.append(r["feature_name"])
    df = voice(spark, sf001)
    used = [(r["recording_id"], r["a"]) for r in df.where(all_present(names))
            .select("recording_id", feat.double_array(names).alias("a")).collect()]
    rows = np.array([a for _, a in used])
    lo, hi = rows.min(axis=0), rows.max(axis=0)
    scaled = np.where(hi > lo, (rows - lo) / np.where(hi > lo, hi - lo, 1.0), 0.5)
    values, vectors = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(values)[::-1]
    vectors = vectors[:, order]
    vectors = vectors * feat.axis_signs(vectors)
    expected = {rid: scaled[i] @ vectors[:, :78] for i, (rid, _) in enumerate(used)}

    got = features.export_components_distinct(spark, sf001).collect()
    assert len(names) == 103
    assert len(got) == len(used)
    for r in got:
        np.testing.assert_allclose(np.array(r["components"]), expected[r["recording_id"]], atol=1e-6)


def test_model_roundtrip_is_exact(spark, sf001):
    out = training.model_roundtrip(spark, sf001).collect()
    features_ = voice_features(voice(spark, sf001))
    lines = (read_table(spark, sf001, "upload_rows").where(all_present(features_))
             .select(*LINE_KEY).distinct().count())
    assert len(out) == lines > 0
    assert all(r["probability_before"] == r["probability_after"] for r in out)


def test_subject_split_keeps_speakers_whole(spark, sf001):
    row = training.subject_split_train(spark, sf001).first()
    df = voice(spark, sf001)
    usable = df.where(F.col("class").isin(0, 1) & all_present(voice_features(df))).count()
    assert row["shared_subjects"] == 0
    assert row["n_train"] + row["n_test"] == usable
    assert row["n_test"] > 0 and 0.0 <= row["test_auc"] <= 1.0


def test_fold_scores_agree_with_grid_means(spark, sf001):
    folds = training.cv_fold_scores(spark, sf001).collect()
    grid = {r["candidate_id"]: r["mean_auc"] for r in training.grid_search_cv(spark, sf001).collect()}
    df = voice(spark, sf001)
    n_train = training_frame(df, voice_features(df)).where(F.col("side") == "train").count()
    by: dict[int, dict[int, float]] = {}
    for r in folds:
        assert r["n_fit"] + r["n_validate"] == n_train
        by.setdefault(r["candidate_id"], {})[r["fold"]] = r["auc"]
    assert set(by) == set(grid)
    for cid, aucs in by.items():
        assert set(aucs) == {0, 1, 2}
        assert abs(sum(aucs.values()) / 3 - grid[cid]) < 1e-12


def test_compare_models_marks_one_best(spark, sf001):
    rows = sorted(training.compare_models(spark, sf001).collect(), key=lambda r: r["family"])
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    top = max(r["test_auc"] for r in rows)
    assert best[0]["family"] == min(r["family"] for r in rows if r["test_auc"] == top)
