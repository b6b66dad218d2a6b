"""Training and model selection: the logistic minimiser, keyed folds, the
candidate rule, saved models."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxscreen.columns import LABEL
from voxscreen.functions.checks import all_present
from voxscreen.functions.keys import keyed_side
from voxscreen.operators.features import double_array
from voxscreen.operators.training import (
    PRESETS,
    Candidate,
    best_candidate,
    chain,
    cross_validate,
    mean_scores,
    scoring_model,
    training_frame,
)
from voxscreen.plans import training
from voxscreen.plans.common import voice, voice_features
from voxscreen.sources.models import load_model, model_exists, publish, save_model
from voxscreen.sources.sinks import write_parquet


def _newton_logistic(x, y, reg):
    """Minimise mean log loss + reg/2 * sum (w_j s_j)^2 (intercept free)."""
    n, d = x.shape
    s2 = x.var(axis=0, ddof=1)
    active = s2 > 0
    xa = np.hstack([x[:, active], np.ones((n, 1))])
    pen = np.append(reg * s2[active], 0.0)
    w = np.zeros(xa.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) / n + pen * w
        hess = (xa * (p * (1 - p))[:, None]).T @ xa / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    full = np.zeros(d)
    full[active] = w[:-1]
    return full, w[-1]


def test_logistic_weights_are_the_minimiser(spark, sf001):
    df = voice(spark, sf001)
    features = voice_features(df)
    rows = df.where(F.col(LABEL).isin(0, 1) & all_present(features)).select(
        double_array(features).alias("x"), F.col(LABEL).alias("y")).collect()
    x = np.array([r["x"] for r in rows])
    y = np.array([r["y"] for r in rows], dtype=float)
    lo, hi = x.min(axis=0), x.max(axis=0)
    scaled = np.where(hi > lo, (x - lo) / np.where(hi > lo, hi - lo, 1), 0.5)
    w, b = _newton_logistic(scaled, y, 0.1)
    got = {r["term"]: r["weight"] for r in training.logistic_fit(spark, sf001).collect()}
    mine = np.array([got[f] for f in features])
    assert np.allclose(mine, w, rtol=1e-3, atol=1e-4)
    assert got["(intercept)"] == pytest.approx(b, rel=1e-3, abs=1e-4)


def test_cross_validation_folds_and_rule(spark, sf001):
    df = voice(spark, sf001)
    data = training_frame(df, voice_features(df))
    train = data.where(F.col("side") == "train")
    logistic = PRESETS[0]
    smaller = Candidate(99, "logistic", 10, max_iter=20, reg_param=0.1)
    scores = cross_validate(train, [logistic, smaller], parallelism=4)
    n_train = train.count()
    assert len(scores) == 6
    for s in scores:
        assert s.n_fit + s.n_validate == n_train
        assert s.auc is None or 0.0 <= s.auc <= 1.0
    means = mean_scores(scores)
    assert set(means) == {1, 99}
    tie = {1: 0.8, 99: 0.8}
    assert best_candidate([smaller, logistic], tie).candidate_id == 1


def test_saved_model_scores_identically(spark, sf001, scratch_dir):
    df = voice(spark, sf001)
    features = voice_features(df)
    data = training_frame(df, features)
    model = scoring_model(features, chain(Candidate(1, "logistic", 5, max_iter=10, reg_param=0.1)).fit(data))
    path = os.path.join(scratch_dir, "model")
    save_model(model, path)
    with pytest.raises(Exception):
        save_model(model, path)
    save_model(model, path, overwrite=True)
    loaded = load_model(path)
    rows = df.where(all_present(features)).limit(20)
    a = [r["probability"][1] for r in model.transform(rows).orderBy("recording_id").collect()]
    b = [r["probability"][1] for r in loaded.transform(rows).orderBy("recording_id").collect()]
    assert a == b


def test_publish_keeps_the_first_model(spark, sf001, scratch_dir):
    df = voice(spark, sf001)
    features = voice_features(df)
    data = training_frame(df, features)
    first = chain(Candidate(1, "logistic", 3, max_iter=5, reg_param=0.1)).fit(data)
    second = chain(Candidate(2, "logistic", 4, max_iter=5, reg_param=0.1)).fit(data)
    path = os.path.join(scratch_dir, "registry", "logistic")
    assert not model_exists(spark, path)
    publish(first, path)
    assert model_exists(spark, path)
    publish(second, path)
    assert load_model(path).stages[1].getK() == 3


def test_missing_feature_column_is_an_error(spark, sf001):
    df = voice(spark, sf001)
    features = voice_features(df)
    model = scoring_model(features, chain(Candidate(1, "logistic", 3, max_iter=5, reg_param=0.1)).fit(
        training_frame(df, features)))
    with pytest.raises(Exception):
        model.transform(df.drop("ppe")).collect()


def test_tree_fits_report(spark, sf001):
    forest = training.forest_fit(spark, sf001).first()
    assert forest["num_trees"] == 50 and 1 <= forest["max_depth_seen"] <= 5
    assert forest["n_train"] + forest["n_test"] == voice(spark, sf001).where(
        F.col(LABEL).isin(0, 1) & all_present(voice_features(voice(spark, sf001)))).count()


def test_chain_has_four_stages_every_call(spark, sf001):
    for _ in range(2):
        stages = training.chain_fit(spark, sf001).orderBy("stage_no").collect()
        assert [r["stage"] for r in stages] == ["assemble", "scale", "components", "classifier"]
        assert [r["output_width"] for r in stages] == [753, 753, 69, 2]


def test_concurrent_cross_validation_is_deterministic(spark, sf001):
    df = voice(spark, sf001)
    train = training_frame(df, voice_features(df)).where(F.col("side") == "train").persist()
    candidates = [PRESETS[0], Candidate(50, "forest", 50, max_depth=3, num_trees=10)]
    try:
        first = cross_validate(train, candidates, parallelism=8)
        second = cross_validate(train, candidates, parallelism=8)
    finally:
        train.unpersist()
    assert first == second


def test_fit_ignores_held_out_rows(spark, sf001):
    df = voice(spark, sf001)
    features = voice_features(df)
    held_out = keyed_side("recording_id") == "test"
    # Held-out rows get made-up measurements far outside the labelled range.
    altered = df.select(*[F.when(held_out & (F.col(c).cast("double") == F.col(c)), F.col(c) * 1000 + 7)
                          .otherwise(F.col(c)).alias(c) if c in features[1:] else F.col(c) for c in df.columns])
    candidate = Candidate(1, "logistic", 5, max_iter=10, reg_param=0.1)

    def fitted(table):
        train = training_frame(table, features).where(F.col("side") == "train")
        return chain(candidate).fit(train).stages[-1].coefficients.toArray()

    np.testing.assert_array_equal(fitted(df), fitted(altered))


def test_parquet_sink_refuses_an_existing_path(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception):
        write_parquet(spark.range(5), path)
    write_parquet(spark.range(5), path, overwrite=True)
    assert spark.read.parquet(path).count() == 5
